"""Column functions: text folding, lenient integers, paths, key-value reports, dates."""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from curato.functions.kvreport import parse_kv_report
from curato.functions.numeric import lenient_int
from curato.functions.paths import path_app, path_segment
from curato.functions.text import normalize_text, transliterate_udf


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_text_examples(spark):
    values = ["Ótima função!", "Straße", "", None, "Æsir œuvre Łódź þorn đak", "“quote” – dash — x y",
              "emoji 😀 Сбой ελλάδα 中文", "café"]
    assert one_column(spark, values, normalize_text) == [
        "OTIMA FUNCAO!", "STRASSE", "", None, "AESIR OEUVRE LODZ THORN DAK", '"QUOTE" - DASH - X Y',
        "EMOJI    ", "CAFE",
    ]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FFF), max_size=30))
def test_normalize_text_laws(spark, text):
    nfc, nfd = unicodedata.normalize("NFC", text), unicodedata.normalize("NFD", text)
    df = spark.createDataFrame([(nfc, nfd)], "a string, b string")
    once = df.select(normalize_text("a").alias("x"), normalize_text("b").alias("y"))
    row = once.select("x", "y", normalize_text("x").alias("z")).first()
    assert row.x == row.y
    assert row.x == row.z
    assert all(ord(c) < 128 for c in row.x)


def test_lenient_int_table(spark):
    values = ["5.0", "4.7", "-4.7", " 4 ", ".5", ".", "1e2", "NaN", "4,5", "", "3000000000", "n/a", None, "+3", "007"]
    assert one_column(spark, values, lenient_int) == [5, 4, -4, 4, 0, 0, None, None, None, None, None, None, None,
                                                      3, 7]


def test_path_lineage(spark):
    paths = [
        "hdfs://nn/lake/bronze/reviews/shop_pf/odate=20240101/part-0.parquet",
        "hdfs://nn/lake/bronze/reviews/my_shop_pj/odate=20240101/part-0.parquet",
        "/x/loja%20virtual_pf/odate=20240102/p.parquet",
        "/x/noseg/odate=20240102/p.parquet",
        "/x/a+b_pj/odate=20240102/p.parquet",
        "/x/no/partition/here.parquet",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [(r.a, r.s) for r in df.select(path_app("p").alias("a"), path_segment("p").alias("s")).collect()]
    assert got == [("shop_pf", "pf"), ("my_shop_pj", "pj"), ("loja virtual_pf", "pf"), ("noseg", ""),
                   ("a+b_pj", "pj"), ("", "")]


def test_parse_kv_report(spark):
    text = "Scheduling mode = FIFO\r\n\na => 1\nb = 2\r\na => 3\nx = y = z\n  c =>  4 ms  \n"
    got = one_column(spark, [text, None], parse_kv_report)
    assert got[0] == {"a": "3", "b": "2", "c": "4 ms"}
    assert got[1] is None


def test_transliterate_udf(spark):
    values = ["Ótima", "\u0421\u0431\u043e\u0439", None, "é ok 😀", "ASCII"]
    # The last letter decomposes to U+0438 plus a combining breve, which the default removes.
    assert one_column(spark, values, transliterate_udf()) == ["Otima", "\u0421\u0431\u043e\u0438", None, "e ok 😀", "ASCII"]
    assert one_column(spark, ["abc", None], transliterate_udf(str.upper)) == ["ABC", None]


def test_conform_schema_rejects_missing_column(spark):
    from pyspark.sql import types as T

    from curato.operators.standardize import conform_schema

    df = spark.createDataFrame([("a", 4.7, 12)], "id string, rating double, votes_count bigint")
    schema = T.StructType([T.StructField("rating", T.IntegerType()), T.StructField("votes_count", T.StringType()),
                           T.StructField("id", T.StringType())])
    assert conform_schema(df, schema).collect()[0].asDict() == {"rating": 4, "votes_count": "12", "id": "a"}
    missing = T.StructType(schema.fields + [T.StructField("comment", T.StringType())])
    try:
        conform_schema(df, missing)
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_scan_optional_absent_day_is_empty_and_typed(spark, sf001):
    from curato.plans import ingest

    absent = ingest.scan_optional(spark, sf001, "20231231", "pj")
    assert absent.count() == 0
    assert [f.name for f in absent.schema.fields][-2:] == ["file_path", "found"]
    present = ingest.scan_optional(spark, sf001, "20240331", "pj").collect()
    assert present and all(r.found for r in present)

"""Texts of numbers, times and JSON at their edges."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import types as T
from curato.functions.numeric import rating_text
from curato.operators.monitoring import approx_distinct_customers
from curato.operators.runlog import is_json
from curato.operators.standardize import conform_schema


def test_ratings_have_no_exponent(spark):
    rows = spark.createDataFrame([(v,) for v in (5.0, 4.7, 1e7, 0.0005, -12345678.5, float("nan"), None)], "rating double")
    assert [r[0] for r in rows.select(rating_text("rating")).collect()] == ["5.0", "4.7", "10000000.0", "0.0005", "-12345678.5", "NaN", None]
    schema = T.StructType([T.StructField("rating", T.IntegerType())])
    assert [r[0] for r in conform_schema(rows, schema).collect()] == [5, 4, 10000000, 0, -12345678, None, None]


def test_whole_text_must_be_json(spark):
    texts = ['{"a":1}', '{"a":1,"a":2}', "[]", '{"a":1} trailing', '{"a":1}}', '{"a":1},{"b":2}', '{"a"', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "body string")
    assert [r[0] for r in rows.select(is_json("body")).collect()] == [True, True, True] + [False] * 6


def test_empty_key_is_a_customer(spark):
    rows = spark.createDataFrame([(c, "20240101", "/b/a_pf/odate=20240101/p") for c in ("", "1", "2", "2", None)], "cpf string, odate string, file_path string")
    assert approx_distinct_customers(rows).first().est_customers == 3

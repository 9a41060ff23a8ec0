"""Copies of the curated table: one restated to today's rules, one without the customers' identities."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.numeric import lenient_int
from curato.functions.paths import folder_segment, url_decoded
from curato.functions.text import normalize_text
from curato.schemas import HISTORY_TYPE, SILVER_COLUMNS, SNAPSHOT_FIELDS

# A taxpayer number as customers write it: eleven digits, or in its dotted form.
TAXPAYER_NUMBER = r"(?<![0-9])([0-9]{11}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![0-9])"


def _with_fields(snapshot: Column, changed: dict[str, Column]) -> Column:
    """A history snapshot with some fields replaced; NULL stays NULL."""
    fields = [changed.get(f, snapshot[f]).alias(f) for f in SNAPSHOT_FIELDS]
    return F.when(snapshot.isNotNull(), F.struct(*fields))


def restate(silver: DataFrame) -> DataFrame:
    """Curated rows of any age under one set of rules, with whole-number ratings.

    Apps lose their URL escapes, segments follow from the apps, comments are
    folded and ratings that read as no number are NULL.  Histories are treated
    alike and keep their order; a NULL history becomes an empty one.
    """
    def restated(row: Callable[[str], Column]) -> dict[str, Column]:
        return {"app": url_decoded(row("app")), "comment": normalize_text(row("comment")), "rating": lenient_int(row("rating"))}

    rows = silver.withColumns({**restated(F.col), "segmento": folder_segment(url_decoded("app"))})
    history = F.transform("historical_data", lambda s: _with_fields(s, {**restated(lambda f: s[f]), "segmento": F.col("segmento")}))
    empty = F.array().cast(HISTORY_TYPE.simpleString().replace("rating:string", "rating:int"))
    return rows.withColumn("historical_data", F.coalesce(history, empty)).select(*SILVER_COLUMNS, "odate")


def pseudonymise(spark: SparkSession, silver: DataFrame, secret: str) -> DataFrame:
    """Curated rows with customer numbers and keys replaced by keyed digests, and taxpayer numbers in comments masked.

    Equal keys get equal digests in rows and histories, so the copy still joins
    on them.  The secret comes from a one-row table, not from a constant, because
    Spark writes the constants of a plan to its logs.
    """
    key = spark.createDataFrame([(secret,)], "secret string").scalar()

    def hidden(row: Callable[[str], Column]) -> dict[str, Column]:
        digests = {c: F.sha2(F.concat("_secret", row(c)), 256) for c in ("customer_id", "cpf")}
        return {**digests, "comment": F.regexp_replace(row("comment"), TAXPAYER_NUMBER, "***")}

    rows = silver.withColumn("_secret", key)
    history = F.transform("historical_data", lambda s: _with_fields(s, hidden(lambda f: s[f])))
    return rows.withColumns({**hidden(F.col), "historical_data": history}).select(*SILVER_COLUMNS, "odate")

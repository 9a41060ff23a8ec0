"""Compare what the curation makes of all load days with what was published on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.operators.quality import curate
from curato.schemas import SILVER_COLUMNS, SNAPSHOT_FIELDS

COMPARED = [c for c in SILVER_COLUMNS if c != "id"]


def curate_days(batches: DataFrame, silver: DataFrame) -> DataFrame:
    """The valid rows that have an id, with their ``odate``, of every load day in ``batches``.

    ``batches`` holds standardised rows with their ``odate``.  The history of each
    day is ``silver`` from before it.
    """
    flagged = curate(batches.where(F.col("id").isNotNull()), silver, day="odate")
    return flagged.where("valid").select(*SILVER_COLUMNS, "odate")


def _set_digest(history: Column) -> Column:
    """SHA-256 of a history as a set of snapshots; NULL for NULL."""
    # With its length in front, no value can be taken for parts of others.
    value = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    text = lambda s: F.when(s.isNull(), "none").otherwise(F.concat(*[value(s[f]) for f in SNAPSHOT_FIELDS]))
    return F.unhex(F.sha2(F.array_join(F.array_sort(F.array_distinct(F.transform(history, text))), ""), 256))


def column_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per load day of ``old`` and column, in how many reviews the two tables differ, and how many only one of them has.

    Both hold one row, or equal copies of it, per ``odate`` and ``id``.  NULL equals
    only NULL.  Histories are compared as sets of snapshots, by digests: they are
    many times larger than the reviews and stay where they are.
    """
    def rows(table: DataFrame, name: str) -> DataFrame:
        values = table.withColumn("historical_data", _set_digest(F.col("historical_data")))
        return values.where(F.col("id").isNotNull()).select("odate", "id", F.struct(*COMPARED).alias(name)).dropDuplicates(["odate", "id"])

    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    counts = rows(old, "old").join(rows(new, "new"), ["odate", "id"], "full").groupBy("odate").agg(
        F.count_if(both).alias("n_both"), F.count_if(F.col("new").isNull()).alias("n_only_old"), F.count_if(F.col("old").isNull()).alias("n_only_new"),
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count_if(both & ~F.col("old")[c].eqNullSafe(F.col("new")[c])).alias("n_different"))
            for c in COMPARED
        ]).alias("columns"),
    )
    none = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(0).cast("long").alias("n_different")) for c in COMPARED])
    days = old.select("odate").distinct().join(counts, "odate", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return days.select("odate", zero("n_both"), zero("n_only_old"), zero("n_only_new"), F.inline(F.coalesce("columns", none))).select(
        "odate", "column_name", "n_both", "n_different", "n_only_old", "n_only_new"
    )

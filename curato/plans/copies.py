"""Jobs that write copies of the curated table to roots of their own."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.operators import copies, verification
from curato.plans import tables
from curato.sources.silver import read_partitioned
from curato.sources.workspace import fresh_folder


def _written(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """The rows, written by load day and read back; a large day is spread over several tasks."""
    root = fresh_folder(spark, label)
    rows.repartitionByRange("odate", "id").write.partitionBy("odate").parquet(root)
    return read_partitioned(spark, root, rows.schema)


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Load days whose number of rows differs between two tables."""
    signed = before.select("odate", F.lit(1).alias("n")).unionAll(after.select("odate", F.lit(-1).alias("n")))
    return signed.groupBy("odate").agg(F.sum("n").alias("missing")).where("missing != 0")


def restate_silver(spark: SparkSession, folder: str) -> DataFrame:
    """All curated load days rewritten into one uniform table; fails if a day lost or gained rows."""
    silver = tables.silver_snapshots(spark, folder)
    result = _written(spark, copies.restate(silver), "silver-restated")
    wrong = changed_days(silver, result).orderBy("odate").limit(5).collect()
    if wrong:
        raise ValueError(f"the number of rows changed on load days such as {[r.odate for r in wrong]}")
    return result


def pseudonymised_silver(spark: SparkSession, folder: str, secret: str = "example") -> DataFrame:
    """The curated reviews for analysts who must not see who the customers are."""
    return _written(spark, copies.pseudonymise(spark, tables.silver_snapshots(spark, folder), secret), "silver-pseudonymised")


class CopyCheck(NamedTuple):
    """What a comparison found: load days and ranges of ids that differ, and the rows behind them."""

    days: DataFrame
    ranges: DataFrame
    rows: DataFrame


def verify_copy(spark: SparkSession, source: DataFrame, copy: DataFrame) -> CopyCheck:
    """Digest both tables once, store the digests, and read again only the ranges in which they differ."""
    digests = []
    for name, side in (("source", source), ("copy", copy)):
        path = fresh_folder(spark, f"digests-of-{name}")
        verification.range_digests(side.select(*source.columns)).write.parquet(path)
        digests.append(spark.read.parquet(path))
    path = fresh_folder(spark, "differing-ranges")
    verification.differing_nodes(*digests, ["odate", "id_range"]).write.parquet(path)
    ranges = spark.read.parquet(path)
    rows = [verification.rows_in(side.select(*source.columns), ranges) for side in (source, copy)]
    return CopyCheck(verification.differing_nodes(*digests, ["odate"]), ranges, verification.differing_rows(*rows))

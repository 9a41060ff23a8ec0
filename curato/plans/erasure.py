"""Erasing customers from the stored tables, as privacy law demands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.operators.erasure import mark_customers
from curato.schemas import SILVER_PARTITIONED_SCHEMA
from curato.sources.silver import read_partitioned
from curato.sources.sinks import write_daily_partition
from curato.sources.workspace import fresh_folder


def _erase(spark: SparkSession, root: str, schema, customers: DataFrame) -> tuple[int, int]:
    """Rewrite the load days of a table that hold any of the customers; returns how many rows and snapshots went."""
    marked = mark_customers(read_partitioned(spark, root, schema), customers)
    found = marked.groupBy("odate").agg(
        F.count_if("gone").alias("rows"), F.sum("n_snapshots_gone").alias("snapshots"), F.count_if(~F.col("gone")).alias("kept"),
    ).where("rows > 0 or snapshots > 0")
    # One row per load day.
    days = found.collect()
    if not days:
        return 0, 0
    # A day can't be read while it is replaced.
    staged = fresh_folder(spark, "erasure")
    marked.where(F.col("odate").isin([d.odate for d in days]) & ~F.col("gone")).select(*schema.names).write.partitionBy("odate").parquet(staged)
    kept = read_partitioned(spark, staged, schema)
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("odate").parquet(root)
    # That leaves out days of which nothing remains.
    for day in days:
        if not day.kept:
            write_daily_partition(kept.where(F.lit(False)), root, day.odate)
    return sum(d.rows for d in days), sum(d.snapshots for d in days)


def erase_customers(spark: SparkSession, customers: DataFrame, silver_root: str, raw_roots: dict, receipt_root: str) -> DataFrame:
    """Erase ``customers`` (their ``cpf``, compared as exact text) from curated and raw reviews; returns the receipt.

    All tables are partitioned by ``odate``; ``raw_roots`` gives the schema of each
    raw one.  Load days without these customers aren't touched, and erasing the same
    customers again changes nothing, so a run that was stopped can be repeated.
    The receipt, one row with the numbers of deleted raw rows, silver rows and
    snapshots in rows that stay, is also added to ``receipt_root``.
    """
    # The list may come from the very tables that are rewritten.
    path = fresh_folder(spark, "customers-to-erase")
    customers.select("cpf").where("cpf is not null").distinct().write.parquet(path)
    listed = spark.read.schema("cpf string").parquet(path)
    raw = sum(_erase(spark, root, schema, listed)[0] for root, schema in raw_roots.items())
    silver, snapshots = _erase(spark, silver_root, SILVER_PARTITIONED_SCHEMA, listed)
    receipt = spark.sql("SELECT 1 AS one").select(
        F.current_timestamp().alias("erased_at"),
        *[F.lit(n).cast("long").alias(name) for name, n in (("raw_rows", raw), ("silver_rows", silver), ("snapshots", snapshots))],
    )
    receipt.write.mode("append").json(receipt_root)
    return receipt

"""Loading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curato.sources.bronze import bronze_day_from_log
from curato.sources.silver import scan_prior_snapshots
from curato.operators.standardize import standardize_reviews

DEFAULT_RUN_DATE = "20240331"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "review_drops")


def silver_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "silver_snapshots")


def bronze_day(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    """One load day of raw reviews with app and segment from the file paths."""
    return bronze_day_from_log(raw_deliveries(spark, folder), run_date)


def standardized_batch(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    return standardize_reviews(bronze_day(spark, folder, run_date))


def prior_history(spark: SparkSession, folder: str, run_date: str, keep_odate: bool = False) -> DataFrame:
    return scan_prior_snapshots(silver_snapshots(spark, folder), run_date, keep_odate)

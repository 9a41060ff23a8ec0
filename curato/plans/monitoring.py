"""Monitoring jobs over the raw deliveries and the curated silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.operators import monitoring as mo
from curato.operators import summaries, versions
from curato.operators.copies import restate
from curato.plans import tables
from curato.plans.quality import flagged_rows
from curato.plans.tables import DEFAULT_RUN_DATE
from curato.sources.workspace import fresh_folder


def app_rating_daily(spark: SparkSession, folder: str) -> DataFrame:
    return mo.app_rating_daily(tables.silver_snapshots(spark, folder))


def bronze_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    return mo.bronze_day_profile(tables.raw_deliveries(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return mo.late_arrivals(tables.raw_deliveries(spark, folder))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return mo.redelivery_report(tables.raw_deliveries(spark, folder))


def history_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    return mo.history_depth_profile(tables.silver_snapshots(spark, folder))


def history_explode(spark: SparkSession, folder: str) -> DataFrame:
    return mo.history_explode(tables.silver_snapshots(spark, folder))


def latest_review_state(spark: SparkSession, folder: str) -> DataFrame:
    return mo.latest_review_state(tables.silver_snapshots(spark, folder))


def version_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Whether customers rate an app better or worse once they use another version of it."""
    return mo.version_impact(mo.latest_review_state(tables.silver_snapshots(spark, folder)))


def silver_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return mo.silver_integrity_audit(tables.silver_snapshots(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return mo.reject_reason_counts(flagged_rows(spark, folder, run_date))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return mo.approx_distinct_customers(tables.raw_deliveries(spark, folder))


def approx_comment_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return mo.approx_comment_size_quantiles(tables.raw_deliveries(spark, folder))


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    return mo.heavy_customers(tables.raw_deliveries(spark, folder))


def _kept(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """The rows, written as a table and read back."""
    path = fresh_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def review_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every curated review with the load days on which it was current."""
    silver = restate(tables.silver_snapshots(spark, folder)).drop("historical_data")
    return _kept(spark, versions.review_versions(silver), "review-versions")


def period_drift(spark: SparkSession, folder: str, a: tuple[str, str] = ("20240101", "20240131"),
                 b: tuple[str, str] = ("20240301", "20240331")) -> DataFrame:
    """Summarise every load day once, then compare two ranges of days from the stored summaries alone."""
    stored = _kept(spark, summaries.daily_text_summaries(tables.raw_deliveries(spark, folder)), "daily-summaries")
    return summaries.period_drift(stored, a, b)


def lost_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise every month's customers once, then estimate from the stored summaries who didn't come back."""
    raw = tables.raw_deliveries(spark, folder)
    stored = _kept(spark, summaries.monthly_customers(raw), "monthly-customers")
    last = raw.agg(F.max(F.substring("odate", 1, 6))).first()[0]
    return summaries.lost_customers(stored, last or "")

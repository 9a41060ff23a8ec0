"""Jobs over the run log, the job-run table and the stage-metric reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.operators import runlog as rl
from curato.plans import tables
from curato.sources.sinks import append_run_log
from curato.sources.workspace import fresh_folder


def _docs(spark, folder):
    return tables.table(spark, folder, "run_log_docs")


def _runs(spark, folder):
    return tables.table(spark, folder, "job_runs")


def decode_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    return rl.decode_run_logs(_docs(spark, folder)).drop("logged_at")


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return rl.quality_trend(rl.decode_run_logs(_docs(spark, folder)), _runs(spark, folder))


def failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rl.failure_summary(_docs(spark, folder), _runs(spark, folder))


def run_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return rl.run_log_reconcile(_runs(spark, folder), _docs(spark, folder))


def parse_stage_reports(spark: SparkSession, folder: str) -> DataFrame:
    return rl.parse_stage_reports(tables.table(spark, folder, "stage_reports"))


def stage_metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    metrics = rl.parse_stage_reports(tables.table(spark, folder, "stage_reports"))
    return rl.stage_metric_rollup(metrics, _runs(spark, folder))


def complete_run_reports(spark: SparkSession, folder: str, run_log_root: str | None = None) -> DataFrame:
    """Rebuild the reports of successful runs with their stage metrics, and append them to the run log."""
    root = run_log_root or fresh_folder(spark, "run-log")
    stored = fresh_folder(spark, "complete-reports")
    rl.complete_reports(_runs(spark, folder), _docs(spark, folder), tables.table(spark, folder, "stage_reports")).write.parquet(stored)
    reports = spark.read.parquet(stored)
    docs = reports.where("has_report").select(
        F.lit(None).cast("long").alias("doc_id"), "run_id", F.lit(rl.SUCCESS).alias("kind"), F.lit("run_log").alias("index_name"),
        F.lit(None).cast("string").alias("error"), F.col("report_json").alias("body"), F.current_timestamp().alias("logged_at"),
    )
    append_run_log(rl.validate_run_log_docs(docs).where("accepted"), root)
    return reports

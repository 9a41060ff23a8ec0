"""Jobs over raw deliveries and silver snapshots: reading, lineage, standardising, schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.functions.dates import from_load_date, to_load_date
from curato.functions.numeric import lenient_int as lenient_int_col
from curato.functions.numeric import rating_text
from curato.functions.paths import path_app, path_segment
from curato.functions.text import normalize_text as normalize_text_col
from curato.functions.text import transliterate_udf as transliterate_fn
from curato.operators.reconcile import distinct_rows as distinct_rows_op
from curato.operators.reporting import payload_size as payload_size_op
from curato.operators.standardize import backfill_columns as backfill_op
from curato.operators.standardize import conform_schema as conform_op
from curato.operators.standardize import standardize_reviews as standardize_op
from curato.plans import tables
from curato.plans.tables import DEFAULT_RUN_DATE
from curato.sources.bronze import scan_daily_partition as scan_day_op
from curato.sources.bronze import scan_optional as scan_optional_op

# Schema that conform_schema applies by default.
DEFAULT_DECLARED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("cpf", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("votes_count", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("comment", T.StringType()),
])


def bronze_day_read(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One load day across every app folder of both segments, with app and segmento."""
    return tables.bronze_day(spark, folder, run_date)


def scan_daily_partition(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                         segment: str = "pf") -> DataFrame:
    return scan_day_op(tables.raw_deliveries(spark, folder), run_date, segment)


def scan_optional(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                  segment: str = "pj") -> DataFrame:
    return scan_optional_op(tables.raw_deliveries(spark, folder), run_date, segment)


def path_lineage(spark: SparkSession, folder: str) -> DataFrame:
    paths = tables.raw_deliveries(spark, folder).select("file_path").distinct()
    return paths.select("file_path", path_app("file_path").alias("app"), path_segment("file_path").alias("segmento"))


def distinct_rows(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    day = tables.raw_deliveries(spark, folder).where(F.col("odate") == run_date)
    return distinct_rows_op(day)


def standardize_reviews(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return standardize_op(tables.bronze_day(spark, folder, run_date))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    comments = tables.raw_deliveries(spark, folder).where(F.col("comment").isNotNull()).select("comment").distinct()
    return comments.select("comment", normalize_text_col("comment").alias("normalized"))


def transliterate_udf(spark: SparkSession, folder: str, fn: Callable[[str], str] | None = None) -> DataFrame:
    comments = tables.raw_deliveries(spark, folder).where(F.col("comment").isNotNull()).select("comment").distinct()
    return comments.select("comment", transliterate_fn(fn)("comment").alias("transliterated"))


def lenient_int(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.raw_deliveries(spark, folder).select(rating_text("rating").alias("rating"))
    silver = tables.silver_snapshots(spark, folder).select("rating")
    ratings = raw.unionByName(silver).where(F.col("rating").isNotNull()).distinct()
    return ratings.select("rating", lenient_int_col("rating").alias("rating_int"))


def partition_date(spark: SparkSession, folder: str) -> DataFrame:
    labels = (
        tables.raw_deliveries(spark, folder).select(F.col("odate").alias("label"))
        .unionByName(tables.silver_snapshots(spark, folder).select(F.col("odate").alias("label")))
        .unionByName(tables.table(spark, folder, "job_runs").select(F.col("run_date").alias("label")))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    return labels.select("label", to_load_date("label").alias("load_date")).withColumn(
        "label_again", from_load_date("load_date")
    )


def conform_schema(spark: SparkSession, folder: str, schema: T.StructType = DEFAULT_DECLARED_SCHEMA) -> DataFrame:
    return conform_op(tables.raw_deliveries(spark, folder), schema)


def scan_prior_snapshots(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return tables.prior_history(spark, folder, run_date)


def backfill_columns(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return backfill_op(tables.prior_history(spark, folder, run_date))


def payload_size(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                 max_mib: float = 50.0) -> DataFrame:
    sized = payload_size_op(tables.prior_history(spark, folder, run_date), max_mib)
    return sized.select(F.lit(run_date).alias("run_date"), "n_rows", "payload_bytes", "payload_mib", "fits_broadcast")

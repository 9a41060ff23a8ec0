"""Jobs that check and split a load day's merged reviews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from curato.operators import quality as q
from curato.operators.reconcile import merge_with_history
from curato.plans import tables
from curato.plans.tables import DEFAULT_RUN_DATE
from curato.schemas import SILVER_COLUMNS
from curato.sources.workspace import fresh_folder

log = logging.getLogger(__name__)


def _batch(spark, folder, run_date):
    return tables.standardized_batch(spark, folder, run_date)


def _merged(spark, folder, run_date):
    batch = _batch(spark, folder, run_date)
    return batch, merge_with_history(batch, tables.prior_history(spark, folder, run_date))


def flagged_rows(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                 on_duplicate: str = "reject") -> DataFrame:
    """The rows a daily run publishes or quarantines, flagged, without writing them."""
    batch = _batch(spark, folder, run_date)
    return q.curate(batch, tables.prior_history(spark, folder, run_date), on_duplicate)


def filter_complete(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.filter_complete(_merged(spark, folder, run_date)[1])


def filter_incomplete(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.filter_incomplete(_merged(spark, folder, run_date)[1])


def filter_uncastable(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.filter_uncastable(_merged(spark, folder, run_date)[1])


def duplicate_keys(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.duplicate_keys(_batch(spark, folder, run_date))


def duplicate_rows(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.duplicate_rows(_batch(spark, folder, run_date))


def null_profile(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.null_profile(_merged(spark, folder, run_date)[1])


def union_rejects(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.union_rejects(*reversed(_merged(spark, folder, run_date)))


def subtract_rejects(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.subtract_rejects(*reversed(_merged(spark, folder, run_date)))


def check_duplicates(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.check_duplicates(_batch(spark, folder, run_date))


def check_nulls(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.check_nulls(_merged(spark, folder, run_date)[1])


def check_types(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return q.check_types(_merged(spark, folder, run_date)[1])


def run_checks(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The three check rows of a run, from the same flagged rows the split uses."""
    return q.checks_of(flagged_rows(spark, folder, run_date))


def validated_run(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE, on_duplicate: str = "reject") -> q.Validation:
    """The day's flagged rows and the results of its three checks, from one evaluation of the merge."""
    return q.validate_and_split(_batch(spark, folder, run_date), tables.prior_history(spark, folder, run_date), on_duplicate)


def validate_and_split(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's rows with their reject reasons; the results of the run's checks go to a table of their own and to the log."""
    run = validated_run(spark, folder, run_date)
    path = fresh_folder(spark, "checks")
    run.checks.write.parquet(path)
    for check in spark.read.parquet(path).collect():
        log.info("%s: %s %s", check.check, check.code, check.message)
    return run.rows.select(*SILVER_COLUMNS, "reject_reasons", "valid")


def validate_collapse_duplicates(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return flagged_rows(spark, folder, run_date, "collapse").select(*SILVER_COLUMNS, "reject_reasons", "valid")

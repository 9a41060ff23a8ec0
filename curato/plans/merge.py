"""Jobs that reconcile a load day's reviews with earlier silver rows."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.operators import reconcile as rc
from curato.operators.monitoring import changed_field_profile as changed_field_profile_op
from curato.operators.monitoring import customer_fanout as customer_fanout_op
from curato.operators.standardize import standardize_reviews
from curato.plans import tables
from curato.plans.tables import DEFAULT_RUN_DATE
from curato.schemas import TRACKED_COLUMNS
from curato.sources.bronze import bronze_day_from_log
from curato.sources.customer_store import CustomerStore
from curato.sources.workspace import fresh_folder

log = logging.getLogger(__name__)

PAIR_COLUMNS = ["new_id", "new_cpf", "new_timestamp", "new_rating",
                "old_id", "old_cpf", "old_timestamp", "old_rating", "old_odate"]


def _sides(spark: SparkSession, folder: str, run_date: str, new_cols, old_cols):
    new = tables.standardized_batch(spark, folder, run_date).select(*new_cols)
    old = tables.prior_history(spark, folder, run_date, keep_odate=True).select(*old_cols)
    return new, old


def _pair_sides(spark, folder, run_date):
    return _sides(spark, folder, run_date, ["id", "cpf", "timestamp", "rating"],
                  ["id", "cpf", "timestamp", "rating", "odate"])


def reconcile_join(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    new, old = _pair_sides(spark, folder, run_date)
    return rc.reconcile_join(new, old).select(*PAIR_COLUMNS)


def reconcile_join_broadcast(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                             max_mib: float = 50.0) -> DataFrame:
    new, old = _pair_sides(spark, folder, run_date)
    return rc.reconcile_join_broadcast(new, old, max_mib=max_mib).select(*PAIR_COLUMNS)


def reconcile_join_salted(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                          buckets: int = 10) -> DataFrame:
    new, old = _pair_sides(spark, folder, run_date)
    return rc.reconcile_join_salted(new, old, buckets=buckets).select(*PAIR_COLUMNS)


def matched_pairs(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    """Every (new, old) pair with equal non-NULL cpf, with both sides' tracked columns."""
    cols = ["id", "segmento", *TRACKED_COLUMNS]
    new, old = _sides(spark, folder, run_date, cols, ["id", "odate", *TRACKED_COLUMNS])
    n, o = rc._prefixed(new, rc.NEW), rc._prefixed(old, rc.OLD)
    return n.join(o, rc._key_match(["cpf"]), "inner")


def detect_changes(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    pairs = rc.detect_changes(matched_pairs(spark, folder, run_date))
    return pairs.select("new_id", "new_timestamp", "old_id", "old_odate", "old_timestamp",
                        "changed", "changed_columns")


def snapshot_struct(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    pairs = matched_pairs(spark, folder, run_date).where(rc.any_change())
    return pairs.select("new_id", "old_id", "old_odate", rc.snapshot_struct().alias("snapshot"))


def changed_field_profile(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    columns = TRACKED_COLUMNS
    return changed_field_profile_op(*_sides(spark, folder, run_date, columns, columns))


def _batch_history(spark, folder, run_date, keep_odate=False):
    return (tables.standardized_batch(spark, folder, run_date),
            tables.prior_history(spark, folder, run_date, keep_odate))


def merge_with_history(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return rc.merge_with_history(*_batch_history(spark, folder, run_date))


def merge_match_on_id(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return rc.merge_with_history(*_batch_history(spark, folder, run_date), keys=("id",))


def merge_keep_unmatched(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return rc.merge_keep_unmatched(*_batch_history(spark, folder, run_date, keep_odate=True))


def survivorship_merge(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return rc.survivorship_merge(*_batch_history(spark, folder, run_date))


def collect_history(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return rc.collect_history(*_batch_history(spark, folder, run_date))


def customer_fanout(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    day = tables.raw_deliveries(spark, folder).where(F.col("odate") == run_date).select("cpf")
    return customer_fanout_op(day, tables.prior_history(spark, folder, run_date).select("cpf"))


def hot_key_merge(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE, buckets: int = 16) -> DataFrame:
    """Merge the partner's deliveries, a third of which carry one customer key, with the salted and the adaptive match.

    Both results are stored and must be equal.  The times go to this module's
    log; the first match also pays for starting up.
    """
    batch = standardize_reviews(bronze_day_from_log(tables.table(spark, folder, "partner_drops"), run_date))
    history = tables.prior_history(spark, folder, run_date)
    results = []
    for name, salt in (("salted", buckets), ("adaptive", 1)):
        started, path = time.monotonic(), fresh_folder(spark, f"merge-{name}")
        rc.merge_with_history(batch, history, salt_buckets=salt).write.parquet(path)
        log.info("the %s match took %.1f s", name, time.monotonic() - started)
        results.append(spark.read.parquet(path))
    salted, adaptive = results
    if salted.count() != adaptive.count() or not salted.exceptAll(adaptive).isEmpty():
        raise ValueError("the salted and the adaptive match gave different rows")
    return adaptive


def customer_history_store(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE, buckets: int | None = None) -> DataFrame:
    """Store the curated history by customer, match the day's reviews with it, and return what it holds for the day's customers.

    The last load day comes in by itself, as it does every day.  The match's
    result is stored too; it equals :func:`merge_with_history`.
    """
    history = tables.prior_history(spark, folder, run_date, keep_odate=True)
    last = history.agg(F.max("odate")).first()[0]
    store = CustomerStore(spark, fresh_folder(spark, "customer-store"), buckets)
    if last is not None:
        store.add(history.where(F.col("odate") < last))
        store.add(history.where(F.col("odate") == last))
    batch = tables.standardized_batch(spark, folder, run_date)
    rc.merge_with_history(batch, store.before(run_date)).write.parquet(fresh_folder(spark, "merged-from-store"))
    return store.of_customers(batch, run_date)

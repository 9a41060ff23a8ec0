"""Versions of reviews over time, and the state of any review at a given day.

Daily snapshots repeat a review until it changes.  Here equal neighbours are
folded into one version with the days on which it was current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def review_versions(snapshots: DataFrame) -> DataFrame:
    """One row per version of each review: (id, version, valid_from, valid_to, n_days, values...).

    ``snapshots`` holds at most one row per ``id`` and ``odate``; equal copies of a
    row count once, and rows without an id are left out.  A version lasts while no
    value changes, NULL being equal to NULL; ``valid_to`` is the day the next one
    starts, NULL for the last.  A value that comes back makes a new version.
    """
    values = [c for c in snapshots.columns if c not in ("id", "odate")]
    rows = snapshots.where(F.col("id").isNotNull()).distinct()
    days = Window.partitionBy("id").orderBy("odate")
    state = F.struct(*values)
    changed = rows.select("id", "odate", state.alias("state"), (~F.lag(state).over(days).eqNullSafe(state)).alias("changed"))
    numbered = changed.withColumn("version", F.count_if("changed").over(days.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.min("odate").alias("valid_from"), F.count(F.lit(1)).alias("n_days"), F.min("state").alias("state"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "valid_from", following.alias("valid_to"), "n_days", "state.*")


def is_current(day: Column) -> Column:
    """Whether a version is the one that holds on ``day``."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))


def state_at(versions: DataFrame, moments: DataFrame) -> DataFrame:
    """The version that each moment (``id``, ``day``) finds: the moments' columns, then the versions'.

    Moments before a review's first version, or with a NULL id or day, find
    nothing and are left out.  Repeated moments are answered each.
    """
    asked = moments.select(*[F.col(c).alias("_at_" + c) for c in moments.columns])
    met = asked.join(versions, (F.col("_at_id") == F.col("id")) & is_current(F.col("_at_day")))
    return met.select(*[F.col("_at_" + c).alias(c) for c in moments.columns], *[c for c in versions.columns if c != "id"])

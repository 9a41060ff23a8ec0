"""Merge the batches of many load days with the history before each of them, all at once.

The result is that of :func:`curato.operators.reconcile.merge_with_history` run
for each load day alone, with the history from before that day.  Moved are

* each batch row twice: once to the other rows of its id and load day, once to
  the history of its customer;
* each history row once, however many load days come after it.  Every new
  review takes from its customer's history what is older than its load day.

Only a customer with a large share of the rows or pairs has its reviews spread
over several tasks, each with a copy of the history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.operators.reconcile import HISTORY_PARTS, VERSION_ORDER, changed_snapshots, flat_rows, hot_keys
from curato.schemas import FLAT_SILVER_COLUMNS, HISTORY_TYPE, SILVER_COLUMNS, SNAPSHOT_FIELDS, TRACKED_COLUMNS

# What is kept of a history row: a snapshot without the segment, which comes from the new review.
_KEPT = [f for f in SNAPSHOT_FIELDS if f != "segmento"]


def _same(a: Column, b: Column, fields) -> Column:
    return reduce(lambda x, y: x & y, [a[f].eqNullSafe(b[f]) for f in fields])


def _parts_of_hot_keys(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """In how many parts, ``_parts``, the reviews of a key go that has a large share of all pairs, or of the reviews alone."""
    by_pairs, by_reviews = [hot_keys(new, other, keys, keys, HISTORY_PARTS) for other in (old, new.select(*keys).distinct())]
    return by_pairs.union(by_reviews).groupBy(*[f"_k{i}" for i in range(len(keys))]).agg(F.max("_parts").alias("_parts"))


def _histories(old: DataFrame, hot: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Per key, and per part of a hot key, its history rows as the sorted array ``_history``.

    ``repeated`` marks an entry whose snapshot an entry of the same or an earlier day has too.
    """
    parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    dealt = _with_parts(old, hot, keys).select("*", F.explode(parts).alias("_key_part"))
    entry = F.struct(*_KEPT, day, "id")
    grouped = dealt.groupBy(*[F.col(k).alias("_key_" + k) for k in keys], "_key_part").agg(F.array_sort(F.collect_set(entry)).alias("_entries"))
    marked = F.transform("_entries", lambda s, i: s.withField(
        "repeated", (i > 0) & _same(s, F.get("_entries", i - 1), _KEPT)))
    return grouped.select(*["_key_" + k for k in keys], "_key_part", marked.alias("_history"))


def _with_parts(rows: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    match = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys)])
    return rows.join(F.broadcast(hot), match, "left").drop(*[f"_k{i}" for i in range(len(keys))])


def _with_earlier(rows: DataFrame, histories: DataFrame, hot: DataFrame, keys: list[str], day: str) -> DataFrame:
    """``rows`` with ``_earlier``: the history entries of their key from before their load day, NULL without any history."""
    part = F.pmod(F.xxhash64(day, "id"), F.coalesce("_parts", F.lit(1))).cast("int")
    placed = _with_parts(rows, hot, keys).withColumn("_part", part).drop("_parts")
    match = reduce(lambda a, b: a & b, [F.col(k) == F.col("_key_" + k) for k in keys], F.col("_part") == F.col("_key_part"))
    earlier = F.filter("_history", lambda s: s[day] < F.col(day))
    return placed.join(histories, match, "left").select(*rows.columns, earlier.alias("_earlier"))


def _newest(entries: Column) -> Column:
    # The segment would decide last, between entries that are equal in all that is taken from them.
    return F.array_max(F.transform(entries, lambda s: F.struct(*[s[c].alias(c) for c in VERSION_ORDER if c != "segmento"])))


def _changed(version: Column) -> Column:
    return changed_snapshots(version, F.filter("_earlier", lambda s: ~s["repeated"]))


def merge_load_days(batches: DataFrame, history: DataFrame, day: str = "odate", keys=("cpf",)) -> DataFrame:
    """The silver columns for each load day and non-NULL id of ``batches``, with ``day`` and the number of its batch rows, ``_rows``.

    Both tables have their load day in the column ``day``.
    """
    keys = list(keys)
    new = flat_rows(batches, day).where(F.col("id").isNotNull())
    old = flat_rows(history, day).dropna(subset=keys)
    hot = _parts_of_hot_keys(new, old, keys)
    histories = _histories(old, hot, keys, day)

    versions = F.array_sort(F.collect_set(F.struct(*[c for c in VERSION_ORDER if c != "id"], "id")))
    sides = new.groupBy(day, "id").agg(versions.alias("_versions"), F.count(F.lit(1)).alias("_rows"))
    last = F.element_at("_versions", -1)

    # Few ids have versions with other keys than that of the newest: these find their history on their own.
    others = sides.where(F.col("_rows") > 1).select(day, "id", F.explode(F.filter("_versions", lambda v: ~_same(v, last, keys))).alias("_version"))
    others = _with_earlier(others.select("*", *[F.col("_version")[k].alias(k) for k in keys]), histories, hot, keys, day)
    more = others.groupBy(day, "id").agg(
        F.max(_newest(F.col("_earlier"))).alias("_more_newest"), F.flatten(F.collect_list(_changed(F.col("_version")))).alias("_more"))

    rows = sides.join(more, [day, "id"], "left").select("*", *[last[k].alias(k) for k in keys])
    rows = _with_earlier(rows, histories, hot, keys, day)
    none = F.array().cast(HISTORY_TYPE)
    own = F.flatten(F.transform(F.filter("_versions", lambda v: _same(v, last, keys)), _changed))
    several = F.array_sort(F.array_distinct(F.concat(F.coalesce(own, none), F.coalesce("_more", none))))
    changed = F.when(F.size("_versions") > 1, several).otherwise(F.coalesce(_changed(last), none))
    # An earlier version is looked for only where the newest has a gap to fill.
    gap = reduce(lambda a, b: a | b, [last[c].isNull() for c in TRACKED_COLUMNS])
    filled = rows.withColumn("_old", F.when(gap, F.greatest(_newest(F.col("_earlier")), "_more_newest")))
    values = {c: last[c] if c == "segmento" else F.coalesce(last[c], F.col("_old")[c]) for c in FLAT_SILVER_COLUMNS[1:]}
    merged = F.struct("id", *[v.alias(c) for c, v in values.items()], changed.alias("historical_data"))
    # As elements of an array the values are worked out once; filters on them would otherwise be pushed down and repeat the work.
    return filled.select(day, "_rows", F.inline(F.array(merged))).select(day, *SILVER_COLUMNS, "_rows")

"""Reconciliation of a day's reviews with earlier silver rows.

A new review and an earlier (old) one pair when their match keys (the
customer key ``cpf`` by default) are equal and non-NULL.  From the pairs
the merge takes, per review id, the newest new version, the newest paired
old version for gap filling, and the distinct snapshots of the old
versions that differ from a new one: the nested change history.

Scale notes.  A customer with n new and m old rows makes n x m pairs; one
key can hold a large share of the rows.  The merge therefore never joins
whole rows on the customer key more than it must:

* the batch is collapsed to distinct rows with copy counts (one scan, one
  shuffle spread over all values);
* the old side used for gap filling is reduced to one row per key with a
  map-side-combined ``max`` before it meets the batch rows, so that join
  fans out to nothing, and one aggregate on ``id`` then yields the
  survivor values and the batch row count of each id;
* the snapshots of a key's history are collected once, and every new review
  takes from them those that differ from it: its nested history is made where
  it is written, and no pair is shuffled.  The reviews of one key are dealt to
  up to ``HISTORY_PARTS`` tasks, each with its own copy of the key's snapshots;
* of the history, only rows whose key the batch holds are looked at.

The three explicit join variants (full outer, broadcast, salted) return
the same bag of pairs; the salted one counts the pairs of each key and
splits those of hot keys over as many tasks as their number asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.functions.numeric import is_decimal_numeral
from curato.schemas import (
    FLAT_SILVER_COLUMNS, HISTORY_TYPE, SILVER_COLUMNS, SNAPSHOT_FIELDS, TIE_BREAK_COLUMNS,
    TRACKED_COLUMNS,
)

NEW = "new_"
OLD = "old_"
#: Tasks over which the reviews of one customer are spread at most when they get their histories.
HISTORY_PARTS = 32

# Fields that decide which version of a review is the newest: the
# timestamp, then the remaining flat silver columns in order, NULL lowest.
VERSION_ORDER = ["timestamp"] + TIE_BREAK_COLUMNS


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _key_match(keys, left: str = NEW, right: str = OLD) -> Column:
    return reduce(lambda a, b: a & b, [F.col(left + k) == F.col(right + k) for k in keys])


def _keys_present(keys, prefix: str = "") -> Column:
    return reduce(lambda a, b: a & b, [F.col(prefix + k).isNotNull() for k in keys])


def _null_columns(schema, exclude: set[str]) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in exclude]


def _pairs_plus_unpaired(pairs: DataFrame, n: DataFrame, o: DataFrame, keys) -> DataFrame:
    """Pairs plus each side's rows whose key pairs with nothing, the other side NULL."""
    new_keys = n.select(*[F.col(NEW + k) for k in keys]).where(_keys_present(keys, NEW)).distinct()
    old_keys = o.select(*[F.col(OLD + k) for k in keys]).where(_keys_present(keys, OLD)).distinct()
    new_only = n.join(old_keys, _key_match(keys), "left_anti")
    old_only = o.join(new_keys, _key_match(keys), "left_anti")
    new_only = new_only.select(*new_only.columns, *_null_columns(o.schema, set()))
    old_only = old_only.select(*_null_columns(n.schema, set()), *old_only.columns)
    cols = n.columns + o.columns
    return pairs.select(*cols).unionByName(new_only.select(*cols)).unionByName(old_only.select(*cols))


def reconcile_join(new: DataFrame, old: DataFrame, keys=("cpf",)) -> DataFrame:
    """Full outer many-to-many match on ``keys``; columns prefixed ``new_`` and ``old_``.

    NULL keys never match, so such rows always come out unpaired.  The pairs
    are an inner join, which adaptive execution can split at a hot key; a full
    outer join it cannot.
    """
    n, o = _prefixed(new, NEW), _prefixed(old, OLD)
    return _pairs_plus_unpaired(n.join(o, _key_match(keys), "inner"), n, o, keys)


def reconcile_join_broadcast(new: DataFrame, old: DataFrame, keys=("cpf",), max_mib: float = 50.0) -> DataFrame:
    """The :func:`reconcile_join` bag without shuffling the batch, for a small history.

    The history's text payload is measured first; only when it is at most
    ``max_mib`` is it broadcast (a left join keeps the batch where it is, and
    an anti join adds the unpaired history rows).  A larger history falls
    back to the shuffled full outer join, with the same result.
    """
    from curato.operators.reporting import payload_mib

    if payload_mib(old) > max_mib:
        return reconcile_join(new, old, keys)
    n, o = _prefixed(new, NEW), _prefixed(old, OLD)
    left = n.join(F.broadcast(o), _key_match(keys), "left")
    new_keys = n.select(*[F.col(NEW + k) for k in keys]).where(_keys_present(keys, NEW)).distinct()
    old_only = o.join(new_keys, _key_match(keys), "left_anti")
    old_only = old_only.select(*_null_columns(n.schema, set()), *old_only.columns)
    return left.unionByName(old_only.select(*left.columns))


def hot_keys(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str], pieces: int, keep_left: bool = False) -> DataFrame:
    """Keys that make more than one ``pieces``-th of all pairs: the columns ``_k0, _k1, ...``, then ``_parts`` and ``_split_left``.

    There are fewer than ``pieces`` of them.  ``_parts`` says into how many tasks a
    key's pairs should go, in proportion to their number; ``_split_left`` whether
    the left side has more rows, which are then dealt out while the right side's
    are copied.  With ``keep_left`` keys without a partner count too, and the left
    side is always the one dealt out.
    """
    names = [f"_k{i}" for i in range(len(left_on))]

    def counted(rows: DataFrame, on: list[str], name: str) -> DataFrame:
        keys = rows.select(*[F.col(c).alias(k) for c, k in zip(on, names)]).where(_keys_present(names))
        return keys.groupBy(*names).agg(F.count(F.lit(1)).alias(name))

    both = counted(left, left_on, "_l").join(counted(right, right_on, "_r"), names, "left" if keep_left else "inner")
    pairs = both.withColumn("_pairs", F.col("_l") * F.coalesce("_r", F.lit(1)))
    total = F.broadcast(pairs.agg(F.sum("_pairs").alias("_all")))
    share = F.col("_pairs") * pieces / F.col("_all")
    split = F.lit(True) if keep_left else F.col("_l") >= F.col("_r")
    return pairs.crossJoin(total).where(share > 1).select(*names, F.ceil(share).cast("int").alias("_parts"), split.alias("_split_left"))


def _spread_join(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str], pieces: int, how: str = "inner") -> DataFrame:
    """Join two tables without common column names, each hot key's pairs spread over several tasks; other keys are joined as they are."""
    hot = hot_keys(left, right, left_on, right_on, pieces, keep_left=how == "left")

    def dealt(rows: DataFrame, on: list[str], split: Column, salt: str) -> DataFrame:
        found = rows.join(F.broadcast(hot), reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_k{i}") for i, c in enumerate(on)]), "left")
        own = F.array(F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_parts")).cast("int"))
        every = F.sequence(F.lit(0), F.col("_parts") - 1)
        salts = F.when(F.col("_parts").isNull(), F.array(F.lit(0))).when(split, own).otherwise(every)
        return found.select(*rows.columns, F.explode(salts).alias(salt))

    a = dealt(left, left_on, F.col("_split_left"), "_salt_l")
    b = dealt(right, right_on, ~F.col("_split_left"), "_salt_r")
    match = reduce(lambda x, y: x & y, [F.col(x) == F.col(y) for x, y in zip([*left_on, "_salt_l"], [*right_on, "_salt_r"])])
    return a.join(b, match, how).drop("_salt_l", "_salt_r")


def _salted_pairs(n: DataFrame, o: DataFrame, keys, buckets: int) -> DataFrame:
    """Inner pairs on ``keys``, those of hot keys formed by several tasks."""
    return _spread_join(n, o, [NEW + k for k in keys], [OLD + k for k in keys], buckets)


def _spread_left_join(many: DataFrame, one: DataFrame, keys, buckets: int) -> DataFrame:
    """Left join with a table that has one row per key; the rows of hot keys spread over several tasks."""
    renamed = one.select(*[F.col(k).alias("_one_" + k) for k in keys], *[c for c in one.columns if c not in keys])
    return _spread_join(many, renamed, list(keys), ["_one_" + k for k in keys], buckets, "left").drop(*["_one_" + k for k in keys])


def reconcile_join_salted(new: DataFrame, old: DataFrame, keys=("cpf",), buckets: int = 10) -> DataFrame:
    """The :func:`reconcile_join` bag with the pairs of hot keys spread over several tasks.

    The pairs of each key are counted first.  A key with more than one
    ``buckets``-th of all pairs is split in proportion to its number: the rows of
    its larger side each go to one part, chosen by a hash of their values, and
    those of the smaller side to all parts, so every pair meets exactly once, for
    any bucket count.  Rows of other keys are neither copied nor moved otherwise.
    Unpaired rows of either side come from anti joins against the other
    side's distinct keys and appear once.  The result is the same on every
    run and carries no salt column.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    n, o = _prefixed(new, NEW), _prefixed(old, OLD)
    return _pairs_plus_unpaired(_salted_pairs(n, o, keys, buckets), n, o, keys)


def change_conditions(tracked=TRACKED_COLUMNS, new: str = NEW, old: str = OLD) -> dict[str, Column]:
    """Per tracked column: both sides non-NULL and different.

    Text compares exactly.  Ratings that are decimal numerals on both sides
    compare as numbers, so '5.0' equals '5'.
    """
    return {c: _changed(c, F.col(new + c), F.col(old + c)) for c in tracked}


def _changed(column: str, a: Column, b: Column) -> Column:
    differ = a != b
    if column == "rating":
        numeric = is_decimal_numeral(a) & is_decimal_numeral(b)
        differ = F.when(numeric, a.try_cast("double") != b.try_cast("double")).otherwise(differ)
    return a.isNotNull() & b.isNotNull() & differ


def changed_columns(tracked=TRACKED_COLUMNS, new: str = NEW, old: str = OLD) -> Column:
    """The tracked columns that changed in a pair, in tracked order."""
    conds = change_conditions(tracked, new, old)
    return F.filter(F.array(*[F.when(cond, F.lit(c)) for c, cond in conds.items()]), lambda x: x.isNotNull())


def any_change(tracked=TRACKED_COLUMNS, new: str = NEW, old: str = OLD) -> Column:
    return reduce(lambda a, b: a | b, change_conditions(tracked, new, old).values())


def detect_changes(pairs: DataFrame, tracked=TRACKED_COLUMNS) -> DataFrame:
    """Add ``changed_columns`` and ``changed`` to a frame of matched pairs."""
    return pairs.withColumn("changed_columns", changed_columns(tracked)).withColumn(
        "changed", F.size("changed_columns") > 0
    )


def snapshot_struct(new: str = NEW, old: str = OLD) -> Column:
    """Ten-field record of the old side of a pair; ``segmento`` comes from the new side."""
    fields = []
    for f in SNAPSHOT_FIELDS:
        src = new + f if f == "segmento" else old + f
        fields.append(F.col(src).cast("string").alias(f))
    return F.struct(*fields)


def _versions(df: DataFrame) -> Column:
    return F.max(F.struct(*[F.col(c) for c in VERSION_ORDER]))


def flat_rows(df: DataFrame, *kept: str) -> DataFrame:
    """The flat silver columns as text, after the ``kept`` ones."""
    return df.select(*kept, *[F.col(c).cast("string").alias(c) for c in FLAT_SILVER_COLUMNS])


def collapse_copies(rows: DataFrame, *kept: str) -> DataFrame:
    """Exact repeats of the flat silver columns, and the ``kept`` ones, collapsed into one row with ``_copies``.

    A hash aggregate combined map-side: it shuffles each distinct batch row
    once, spread over all its values (a hot key is not concentrated), and
    carries the row counts the duplicate test needs.  The history is not
    collapsed: its repeats are rare, and the pairs' snapshots are
    de-duplicated while they are collected anyway.
    """
    return flat_rows(rows, *kept).groupBy(*kept, *FLAT_SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def _pair_histories(new: DataFrame, old: DataFrame, keys, salt_buckets: int = 1) -> DataFrame:
    """Per new id the sorted distinct snapshots of its changed pairs, from all pairs of new and old rows."""
    n = _prefixed(new.select("id", "segmento", *TRACKED_COLUMNS), NEW)
    o = _prefixed(old.select("id", *TRACKED_COLUMNS), OLD)
    pairs = _salted_pairs(n, o, keys, salt_buckets) if salt_buckets > 1 else n.join(o, _key_match(keys), "inner")
    return (
        pairs.where(any_change())
        .groupBy(F.col(NEW + "id").alias("id"))
        .agg(F.array_sort(F.collect_set(snapshot_struct())).alias("historical_data"))
    )


def changed_snapshots(version: Column, snapshots: Column) -> Column:
    """The ``snapshots`` that differ from the new ``version``, in their order, with its segment."""
    # The timestamp nearly always tells two versions apart, so it is compared first.
    tracked = sorted(TRACKED_COLUMNS, key=lambda c: (c == "rating", c != "timestamp"))
    differs = lambda s: reduce(lambda rest, c: _changed(c, version[c], s[c]) | rest, reversed(tracked), F.lit(False))
    return F.transform(F.filter(snapshots, differs), lambda s: F.struct(*[
        (version[f] if f == "segmento" else s[f]).alias(f) for f in SNAPSHOT_FIELDS
    ]))


def _with_histories(sides: DataFrame, new: DataFrame, old: DataFrame, keys) -> DataFrame:
    """``sides`` (one row per id, its keyed rows in ``_versions``) with ``historical_data``, NULL or empty if there is none.

    An id's snapshots come from the key of its first version.  Few ids have
    versions with other keys; these are paired row by row, and both lists are joined.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(HISTORY_PARTS)).alias("_part")
    first = F.get("_versions", F.lit(0))
    is_first = lambda v: reduce(lambda a, b: a & b, [v[k] == first[k] for k in keys])
    others = sides.where(F.size("_versions") > 1).select(F.explode(F.filter("_versions", lambda v: ~is_first(v))).alias("v"))
    more = _pair_histories(others.select("v.*"), old, keys).withColumnRenamed("historical_data", "_more")

    wanted = new.select(*keys, part).distinct()
    snapshot = F.struct(*[(F.lit(None).cast("string") if f == "segmento" else F.col(f)).alias(f) for f in SNAPSHOT_FIELDS])
    by_key = old.join(wanted, list(keys)).groupBy(*[F.col(k).alias("_key_" + k) for k in keys], F.col("_part").alias("_key_part")).agg(
        F.array_sort(F.collect_set(snapshot)).alias("_snapshots"))
    match = reduce(lambda a, b: a & b, [F.col("_first_" + k) == F.col("_key_" + k) for k in keys], F.col("_part") == F.col("_key_part"))
    rows = sides.join(more, "id", "left").select("*", part, *[first[k].alias("_first_" + k) for k in keys])
    # Without a number adaptive execution would put these small rows into one task, which then writes all the histories.
    tasks = max(HISTORY_PARTS, int(old.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.repartition(tasks, *["_first_" + k for k in keys], "_part").join(by_key, match, "left")

    one = changed_snapshots(first, F.col("_snapshots"))
    none = F.array().cast(HISTORY_TYPE)
    own = F.flatten(F.transform(F.filter("_versions", is_first), lambda v: changed_snapshots(v, F.col("_snapshots"))))
    several = F.array_sort(F.array_distinct(F.concat(F.coalesce(own, none), F.coalesce("_more", none))))
    return rows.withColumn("historical_data", F.when(F.size("_versions") > 1, several).otherwise(one))


def merge_parts(batch: DataFrame, history: DataFrame, keys=("cpf",), with_history: bool = True,
                new_rows: DataFrame | None = None, salt_buckets: int = 1) -> DataFrame:
    """One row per id: the survivor values, the batch row count ``_rows`` and, ``with_history``, the changed snapshots.

    ``new_rows`` may pass the batch already collapsed by :func:`collapse_copies`.
    With ``salt_buckets`` above 1 the pairs of keys that make more than one such
    part of all pairs are spread over several tasks (see :func:`hot_keys`).
    Otherwise each key's snapshots are collected once (see :func:`_with_histories`).
    """
    keys = list(keys)
    collapsed = new_rows if new_rows is not None else collapse_copies(batch)
    new = collapsed.where(F.col("id").isNotNull())
    old = flat_rows(history)

    keyed_new, keyless_new = new.where(_keys_present(keys)), new.where(~_keys_present(keys))
    # History of other customers is left out before it is aggregated or sorted.
    keyed_old = old.join(keyed_new.select(*keys).distinct(), keys, "left_semi")
    old_best = keyed_old.groupBy(*keys).agg(_versions(old).alias("o"))
    # Each new row meets the best old row of its key (one per key, so no fan-out); one
    # aggregate on id then gives the newest new side, the newest paired old side and the
    # id's batch row count together.
    with_best = _spread_left_join(keyed_new, old_best, keys, salt_buckets) if salt_buckets > 1 else keyed_new.join(old_best, keys, "left")
    with_best = with_best.unionByName(keyless_new.withColumn("o", F.lit(None).cast(old_best.schema["o"].dataType)))
    # The survivor values are computed inside the aggregate, so later filters on them
    # stay above it instead of being pushed into (and multiplied across) the merge.
    newest, best_old = _versions(new), F.max("o")
    survivors = []
    for c in FLAT_SILVER_COLUMNS[1:]:
        value = newest[c] if c == "segmento" else F.coalesce(newest[c], best_old[c])
        survivors.append(value.alias(c))
    versions = F.when(_keys_present(keys), F.struct(*dict.fromkeys([*keys, "id", "segmento", *TRACKED_COLUMNS])))
    collected = [F.array_sort(F.collect_list(versions)).alias("_versions")] if with_history and salt_buckets == 1 else []
    sides = with_best.groupBy("id").agg(*survivors, F.sum("_copies").alias("_rows"), *collected)
    if not with_history:
        return sides
    if salt_buckets > 1:
        return sides.join(_pair_histories(keyed_new, keyed_old, keys, salt_buckets), "id", "left")
    return _with_histories(sides, keyed_new, keyed_old, keys)


def _survivor_columns() -> list[Column]:
    return [F.col(c) for c in FLAT_SILVER_COLUMNS]


def survivorship_merge(batch: DataFrame, history: DataFrame, keys=("cpf",)) -> DataFrame:
    """One row per non-NULL new id: each tracked column from the newest new row, else the newest paired old row."""
    sides = merge_parts(batch, history, keys, with_history=False)
    return sides.select(*_survivor_columns())


def merge_with_history(batch: DataFrame, history: DataFrame, keys=("cpf",), new_rows: DataFrame | None = None,
                       with_row_counts: bool = False, salt_buckets: int = 1) -> DataFrame:
    """The twelve silver columns for each distinct non-NULL id of the standardised batch.

    ``history`` holds earlier silver rows (an ``odate`` column is ignored).
    Old rows paired with no new row give no output; see
    :func:`merge_keep_unmatched` to carry them.  ``with_row_counts`` adds
    ``_rows``, the number of batch rows of each id.
    """
    merged = merge_parts(batch, history, keys, new_rows=new_rows, salt_buckets=salt_buckets)
    empty = F.array().cast(HISTORY_TYPE)
    extra = [F.col("_rows")] if with_row_counts else []
    return merged.select(*_survivor_columns(), F.coalesce(F.col("historical_data"), empty).alias("historical_data"), *extra)


def collect_history(batch: DataFrame, history: DataFrame, keys=("cpf",)) -> DataFrame:
    """Per non-NULL new id: its sorted distinct changed snapshots ([] when none) and their number."""
    merged = merge_with_history(batch, history, keys)
    return merged.select("id", "historical_data", F.size("historical_data").alias("n_snapshots"))


def merge_keep_unmatched(batch: DataFrame, history: DataFrame, keys=("cpf",)) -> DataFrame:
    """:func:`merge_with_history` plus the latest version of each earlier review nobody touched.

    An old id is carried when the key of any of its rows met no new row (a batch
    row with an id) and the batch does not hold the id itself.  The carried row is the id's old row
    with the greatest ``odate``, then timestamp, then the other columns;
    values as stored except that a NULL history becomes [].
    """
    keys = list(keys)
    merged = merge_with_history(batch, history, keys).withColumn("carried", F.lit(False))
    new = batch.where(F.col("id").isNotNull())
    new_ids = new.select("id").distinct()
    new_keys = new.where(_keys_present(keys)).select(*keys).distinct()
    old = history.where(F.col("id").isNotNull())
    unpaired_ids = old.join(new_keys, keys, "left_anti").select("id").distinct()
    carried_ids = unpaired_ids.join(new_ids, "id", "left_anti")
    order = ["odate", "timestamp"] + [c for c in SILVER_COLUMNS if c not in ("id", "timestamp")]
    latest = (
        old.join(carried_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.max(F.struct(*[F.col(c) for c in order])).alias("r"))
    )
    empty = F.array().cast(HISTORY_TYPE)
    carried = latest.select(
        "id",
        *[F.col("r." + c).alias(c) for c in SILVER_COLUMNS[1:-1]],
        F.coalesce(F.col("r.historical_data"), empty).alias("historical_data"),
        F.lit(True).alias("carried"),
    )
    return merged.unionByName(carried)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct whole row with ``n_copies``; NULL equals NULL and NaN equals NaN."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_copies"))

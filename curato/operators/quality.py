"""Data-quality checks and the valid / rejected split of a day's merged reviews.

The three checks of a run are:

* ``duplicate_check``: review ids repeated in the day's batch *before* the
  merge (after it every id is unique, so the check could never fail);
  code 409 with the number of duplicated ids, else 200;
* ``null_check``: NULLs in the critical columns of the merged rows, after
  gap filling; code 400 with the offending columns and counts, else 200;
* ``type_consistency_check``: merged ratings that do not read as integers;
  code 400, else 200.  It rejects no row.

:func:`validate_and_split` flags every row with sorted reasons, and the
check results come from one aggregate over the same flagged rows, so the
merge is evaluated once for the checks and the rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.functions.numeric import lenient_int
from curato.schemas import CRITICAL_COLUMNS, HISTORY_TYPE, REQUIRED_COLUMNS, SILVER_COLUMNS
from curato.sources.workspace import fresh_folder

CHECK_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("status", T.BooleanType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("n_offending", T.LongType()),
    T.StructField("offending", T.MapType(T.StringType(), T.LongType())),
    T.StructField("message", T.StringType()),
])
CHECK_COLUMNS = [f.name for f in CHECK_SCHEMA.fields]

DUPLICATE = "duplicate"
INCOMPLETE = "incomplete"
NULL_ID = "null_id"


def _all_present(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def _missing(columns) -> Column:
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())


def filter_complete(merged: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Rows with every required column non-NULL; empty text counts as present."""
    return merged.where(_all_present(required))


def filter_incomplete(merged: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """The exact complement of :func:`filter_complete`, with the NULL columns listed in ``missing``.

    The filter tests the size of ``missing`` rather than an OR of NULL tests:
    over the merge's many aliased columns, a wide disjunction makes the
    optimizer's constraint inference grow combinatorially.
    """
    return merged.withColumn("missing", _missing(required)).where(F.size("missing") > 0)


def filter_uncastable(merged: DataFrame, column: str = "rating") -> DataFrame:
    """Rows whose rating has no lenient integer reading, NULL ratings included."""
    return merged.select("id", column, lenient_int(column).alias(column + "_int")).where(
        F.col(column + "_int").isNull()
    )


def duplicate_keys(batch: DataFrame, key: str = "id") -> DataFrame:
    """Non-NULL keys occurring in two or more batch rows, with their row count ``n``."""
    return (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def duplicate_rows(batch: DataFrame, key: str = "id") -> DataFrame:
    """Every batch row whose key is duplicated, repeats kept."""
    return batch.join(duplicate_keys(batch, key).select(key), key, "left_semi")


def null_profile(merged: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """One row per column with its NULL count and the row count, from a single pass."""
    counts = merged.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns
    ]))
    return counts.select(stacked.alias("p"), F.col("_rows").alias("n_rows")).select(
        "p.column_name", "p.n_null", "n_rows"
    )


def union_rejects(merged: DataFrame, batch: DataFrame) -> DataFrame:
    """Incomplete merged rows plus merged rows of duplicated ids, by name, with ``source``."""
    incomplete = filter_incomplete(merged).select(*SILVER_COLUMNS).withColumn("source", F.lit(INCOMPLETE))
    dup = merged.join(duplicate_keys(batch).select("id"), "id", "left_semi").select(*SILVER_COLUMNS)
    return incomplete.unionByName(dup.withColumn("source", F.lit(DUPLICATE)))


def subtract_rejects(merged: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct complete rows not equal, over the twelve columns, to any reject."""
    rejects = union_rejects(merged, batch).select(*SILVER_COLUMNS)
    return filter_complete(merged).select(*SILVER_COLUMNS).subtract(rejects)


def _check_row(check: str, failed: Column, fail_code: int, n_offending: Column, offending: Column,
               ok_msg: str, fail_msg: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        (~failed).alias("status"),
        F.when(failed, F.lit(fail_code)).otherwise(F.lit(200)).alias("code"),
        n_offending.cast("long").alias("n_offending"),
        offending.alias("offending"),
        F.when(failed, fail_msg).otherwise(F.lit(ok_msg)).alias("message"),
    )


def _empty_counts() -> Column:
    return F.create_map().cast(T.MapType(T.StringType(), T.LongType()))


def duplicate_check(n_duplicated_ids: Column) -> Column:
    return _check_row(
        "duplicate_check", n_duplicated_ids > 0, 409, n_duplicated_ids, _empty_counts(),
        "No duplicated review ids.",
        F.format_string("Duplicated review ids found: %d ids occur more than once.", n_duplicated_ids),
    )


def null_check(null_counts: Column) -> Column:
    offending = F.map_filter(null_counts, lambda k, v: v > 0)
    names = F.array_join(F.map_keys(offending), ", ")
    return _check_row(
        "null_check", F.size(offending) > 0, 400, F.size(offending), offending,
        "No NULLs in the critical columns.",
        F.concat(F.lit("NULLs found in critical columns: "), names, F.lit(".")),
    )


def type_check(n_uncastable: Column) -> Column:
    return _check_row(
        "type_consistency_check", n_uncastable > 0, 400, n_uncastable, _empty_counts(),
        "All ratings read as integers.",
        F.format_string("%d ratings do not read as integers.", n_uncastable),
    )


def _null_count_map(columns, merged_flag: Column | None = None) -> Column:
    entries = []
    for c in columns:
        cond = F.col(c).isNull() if merged_flag is None else (merged_flag & F.col(c).isNull())
        entries += [F.lit(c), F.count_if(cond).cast("long")]
    return F.create_map(*entries)


def check_duplicates(batch: DataFrame) -> DataFrame:
    n = duplicate_keys(batch).agg(F.count(F.lit(1)).alias("n"))
    return n.select(duplicate_check(F.col("n")).alias("c")).select("c.*")


def check_nulls(merged: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    agg = merged.agg(_null_count_map(columns).alias("m"))
    return agg.select(null_check(F.col("m")).alias("c")).select("c.*")


def check_types(merged: DataFrame, column: str = "rating") -> DataFrame:
    agg = merged.agg(F.count_if(lenient_int(column).isNull()).alias("n"))
    return agg.select(type_check(F.col("n")).alias("c")).select("c.*")


class Validation(NamedTuple):
    rows: DataFrame
    checks: DataFrame


def _with_reasons(rows: DataFrame, on_duplicate: str, required) -> DataFrame:
    if on_duplicate not in ("reject", "collapse"):
        raise ValueError("on_duplicate must be 'reject' or 'collapse'")
    dup_reason = F.col("_dup") if on_duplicate == "reject" else F.lit(False)
    reasons = F.filter(
        F.array(
            F.when(dup_reason, F.lit(DUPLICATE)),
            F.when(~_all_present(required), F.lit(INCOMPLETE)),
            F.when(F.col("id").isNull(), F.lit(NULL_ID)),
        ),
        lambda x: x.isNotNull(),
    )
    return rows.select("*", reasons.alias("reject_reasons"), (F.size(reasons) == 0).alias("valid"))


def _null_id_rows(rows: DataFrame, copies: str | None = None, *kept: str) -> DataFrame:
    out = rows.where(F.col("id").isNull())
    if copies is not None:
        out = out.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int"))))
    return out.select(
        *kept,
        *[F.col(c).cast("string").alias(c) for c in SILVER_COLUMNS[:-1]],
        F.array().cast(HISTORY_TYPE).alias("historical_data"),
        F.lit(False).alias("_dup"),
        F.lit(False).alias("_merged"),
    )


def curate(batch: DataFrame, history: DataFrame, on_duplicate: str = "reject", keys=("cpf",),
           required=REQUIRED_COLUMNS, day: str | None = None, **merge_options) -> DataFrame:
    """Merge a standardised batch with history and flag every row.

    Adds ``reject_reasons``, ``valid`` and two helper flags: ``_dup`` marks ids
    duplicated in the batch, ``_merged`` rows that come from the merge (the
    checks look at those only).

    The batch is collapsed to distinct rows with copy counts; the merge, the
    duplicate test (an id with two or more batch rows) and the NULL-id rows
    (restored to their multiplicity) all come from that one aggregate.
    ``merge_options`` (salting) pass through to the merge.

    ``day`` names a column with the load day, if both tables hold many of them.
    Each day's batch is then curated with the history from before that day, and
    the column comes first in the result.
    """
    from curato.operators.loaddays import merge_load_days
    from curato.operators.reconcile import collapse_copies, merge_with_history

    days = [day] if day else []
    collapsed = collapse_copies(batch, *days)
    if day:
        merged = merge_load_days(batch, history, day, keys, **merge_options)
    else:
        merged = merge_with_history(batch, history, keys, new_rows=collapsed, with_row_counts=True, **merge_options)
    from_merge = merged.select(*days, *SILVER_COLUMNS, (F.col("_rows") > 1).alias("_dup"), F.lit(True).alias("_merged"))
    rows = from_merge.unionByName(_null_id_rows(collapsed, "_copies", *days))
    return _with_reasons(rows, on_duplicate, required)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("valid_count", T.LongType()),
    T.StructField("invalid_count", T.LongType()),
    T.StructField("n_dup", T.LongType()),
    T.StructField("nulls", T.MapType(T.StringType(), T.LongType())),
    T.StructField("n_bad", T.LongType()),
    T.StructField("segments", T.ArrayType(T.StringType())),
])


def summary_columns(critical=CRITICAL_COLUMNS) -> list[Column]:
    """Aggregate columns of :func:`run_summary`, usable in ``agg`` or ``observe``."""
    merged = F.col("_merged")
    valid = F.size("reject_reasons") == 0
    return [
        F.count_if(valid).alias("valid_count"),
        F.count_if(~valid).alias("invalid_count"),
        F.count_if(merged & F.col("_dup")).alias("n_dup"),
        _null_count_map(critical, merged).alias("nulls"),
        F.count_if(merged & lenient_int("rating").isNull()).alias("n_bad"),
        F.array_sort(F.collect_set(F.when(valid, F.coalesce(F.col("segmento"), F.lit("UNKNOWN"))))).alias("segments"),
    ]


def run_summary(flagged: DataFrame, critical=CRITICAL_COLUMNS) -> DataFrame:
    """One aggregate row over :func:`curate` output with everything a run reports.

    Valid and invalid counts, duplicated ids, NULLs per critical column and
    uncastable ratings of the merged rows, and the sorted distinct segments
    of the valid rows (NULL as UNKNOWN; a handful of labels).
    """
    return flagged.agg(*summary_columns(critical))


def check_structs() -> list[Column]:
    """The three check results as structs over :func:`run_summary` columns."""
    return [duplicate_check(F.col("n_dup")), null_check(F.col("nulls")), type_check(F.col("n_bad"))]


def checks_of(flagged: DataFrame, critical=CRITICAL_COLUMNS) -> DataFrame:
    """The three check rows of a run from one aggregate over :func:`curate` output."""
    summary = run_summary(flagged, critical)
    return summary.select(F.explode(F.array(*check_structs())).alias("c")).select("c.*")


def validate_and_split(batch: DataFrame, history: DataFrame, on_duplicate: str = "reject") -> Validation:
    """Flag a day's merged reviews and compute its three checks from the same rows, which are stored once.

    A failed check never stops the run.  With ``on_duplicate='collapse'`` a
    duplicated id is published as its single merged row, while the duplicate
    check still reports it.
    """
    spark, path = batch.sparkSession, fresh_folder(batch.sparkSession, "validated")
    rows = curate(batch, history, on_duplicate)
    rows.write.parquet(path)
    flagged = spark.read.schema(rows.schema).parquet(path)
    return Validation(flagged.drop("_dup", "_merged"), checks_of(flagged))

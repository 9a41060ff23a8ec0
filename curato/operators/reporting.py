"""Run reports: validity counts, segment label, check tally, timing, previews and failure events.

Every report is a small DataFrame computed by aggregates on the
executors; the JSON text of a report is built with ``to_json`` so nothing
is assembled on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.functions.dates import format_duration_minutes, utc_text
from curato.schemas import SILVER_COLUMNS, SNAPSHOT_FIELDS

MIB = 1024 * 1024

# Labels that identify the job in reports; callers pass their own.
DEFAULT_OWNER = {"team": "reviews", "project": "curation", "layer": "silver"}
DEFAULT_SOURCE = {"app": "reviews", "search": "reviews_daily"}
DEFAULT_FAILURE_LABELS = {
    "layer": "silver", "project": "curation", "job": "daily_curation",
    "priority": "P3", "tower": "data",
}
UNKNOWN_ERROR = "Erro desconhecido"
UNKNOWN_CLIENT = "UNKNOWN_CLIENT"


def _text_bytes(c: Column) -> Column:
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("long")


def payload_bytes_column(schema: T.StructType) -> Column:
    """Per-row UTF-8 byte length of all non-NULL text values, history snapshots included."""
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(_text_bytes(F.col(f.name)))
        elif f.name == "historical_data":
            per_snapshot = lambda s: reduce(lambda a, b: a + b, [_text_bytes(s[x]) for x in SNAPSHOT_FIELDS])
            parts.append(F.coalesce(
                F.aggregate(F.col(f.name), F.lit(0).cast("long"), lambda acc, s: acc + per_snapshot(s)),
                F.lit(0).cast("long"),
            ))
    return reduce(lambda a, b: a + b, parts) if parts else F.lit(0).cast("long")


def payload_size(df: DataFrame, max_mib: float = 50.0) -> DataFrame:
    """One row: rows, text bytes, MiB and whether it fits the broadcast limit."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(payload_bytes_column(df.schema)), F.lit(0)).cast("long").alias("payload_bytes"),
    )
    return agg.select(
        "n_rows", "payload_bytes",
        (F.col("payload_bytes") / F.lit(MIB)).alias("payload_mib"),
    ).withColumn("fits_broadcast", F.col("payload_mib") <= F.lit(max_mib))


def payload_mib(df: DataFrame) -> float:
    """Text payload of ``df`` in MiB (one aggregate job; the result is a single number)."""
    return payload_size(df).first()["payload_mib"]


def validity_counts(flagged: DataFrame) -> DataFrame:
    """One row of valid, invalid and total counts with unrounded percentages (0.0 for no rows)."""
    agg = flagged.agg(
        F.count_if(F.size("reject_reasons") == 0).alias("valid_count"),
        F.count_if(F.size("reject_reasons") > 0).alias("invalid_count"),
    ).withColumn("total_records", F.col("valid_count") + F.col("invalid_count"))
    pct = lambda c: F.coalesce(F.try_divide(F.col(c) * F.lit(100.0), F.col("total_records")), F.lit(0.0))
    return agg.select(
        "valid_count", "invalid_count", "total_records",
        pct("valid_count").alias("valid_percentage"), pct("invalid_count").alias("invalid_percentage"),
    )


def segment_label(flagged: DataFrame) -> DataFrame:
    """One row ``type_client``: valid rows' distinct segments (NULL as UNKNOWN), sorted, joined, upper-cased; NA if none."""
    segments = (
        flagged.where(F.size("reject_reasons") == 0)
        .select(F.coalesce(F.col("segmento"), F.lit("UNKNOWN")).alias("s"))
        .distinct()
    )
    return segments.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit("NA"))
        .otherwise(F.upper(F.array_join(F.array_sort(F.collect_list("s")), ",")))
        .alias("type_client")
    )


def check_tally(checks: DataFrame) -> DataFrame:
    """One row: how many checks passed and failed (checks, not rows)."""
    return checks.agg(
        F.count_if(F.col("status")).cast("int").alias("success_count"),
        F.count_if(~F.col("status")).cast("int").alias("error_count"),
    )


def run_timing(runs: DataFrame, start: str = "started_at", end: str = "ended_at") -> DataFrame:
    """Duration as '1.50 min', start and end to the second, report time to the millisecond with Z."""
    return runs.select(
        "*",
        format_duration_minutes(start, end).alias("total_processing_time"),
        utc_text(start, "yyyy-MM-dd HH:mm:ss").alias("start_ts"),
        utc_text(end, "yyyy-MM-dd HH:mm:ss").alias("end_ts"),
        F.concat(utc_text(end, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z")).alias("report_ts"),
    )


def first_rows(flagged: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` valid and first ``n`` rejected rows by id, then the other silver columns and the reasons, NULL last.

    Adds ``output`` and ``pos``.  Each side is a top-n (``orderBy`` + ``limit``
    runs as a per-partition top-k), so only 2n rows ever reach one task.
    """
    order = [F.col(c).asc_nulls_last() for c in [*SILVER_COLUMNS, "reject_reasons"]]
    valid = F.size("reject_reasons") == 0
    first = [flagged.where(side).orderBy(*order).limit(n) for side in (valid, ~valid)]
    output = F.when(valid, "valid").otherwise("rejected")
    place = F.row_number().over(Window.partitionBy("output").orderBy(*order)).cast("int")
    return first[0].unionByName(first[1]).withColumn("output", output).withColumn("pos", place)


def preview_rows(flagged: DataFrame, n: int = 10) -> DataFrame:
    """What a run shows of its first ``n`` valid and first ``n`` rejected rows."""
    return first_rows(flagged, n).select("output", "pos", "id", "cpf", "rating", "comment", "reject_reasons")


def _labels_struct(labels: dict[str, str]) -> Column:
    return F.struct(*[F.lit(v).alias(k) for k, v in labels.items()])


def run_report(
    summary: DataFrame,
    run_date: str,
    started_at,
    ended_at,
    owner: dict[str, str] | None = None,
    source: dict[str, str] | None = None,
    application_id: str | None = None,
    stages: dict[str, int] | None = None,
) -> DataFrame:
    """One-row success report of a run from its :func:`run_summary`, with the whole document as JSON.

    Nothing is aggregated again: the summary row already holds the counts,
    the check inputs and the segments, so the report is a projection.
    NULL fields are kept in the JSON text.  ``stages``, the measured work of the
    run, becomes the member of that name; without it there is none.
    """
    from curato.operators.quality import check_structs

    owner = owner or DEFAULT_OWNER
    source = source or DEFAULT_SOURCE
    total = F.col("valid_count") + F.col("invalid_count")
    pct = lambda c: F.coalesce(F.try_divide(F.col(c) * F.lit(100.0), total), F.lit(0.0))
    dup, nul, typ = check_structs()
    start, end = F.lit(started_at).cast("timestamp"), F.lit(ended_at).cast("timestamp")
    row = summary.select(
        "valid_count", "invalid_count", total.alias("total_records"),
        pct("valid_count").alias("valid_percentage"), pct("invalid_count").alias("invalid_percentage"),
        F.struct(dup.alias("duplicate_check"), nul.alias("null_check"), typ.alias("type_consistency_check")).alias("checks"),
        F.when(F.size("segments") == 0, F.lit("NA")).otherwise(F.upper(F.array_join("segments", ","))).alias("type_client"),
        format_duration_minutes(start, end).alias("total_processing_time"),
        utc_text(start, "yyyy-MM-dd HH:mm:ss").alias("start_ts"),
        utc_text(end, "yyyy-MM-dd HH:mm:ss").alias("end_ts"),
        F.concat(utc_text(end, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z")).alias("report_ts"),
    )
    names = ["duplicate_check", "null_check", "type_consistency_check"]
    status = [F.col(f"checks.{n}.status") for n in names]
    success = reduce(lambda a, b: a + b, [F.when(s_, 1).otherwise(0) for s_ in status]).cast("int")
    row = row.withColumn("success_count", success).withColumn("error_count", (F.lit(3) - success).cast("int"))
    result = lambda n: F.struct(*[F.col(f"checks.{n}.{k}").alias(k) for k in ("message", "status", "code")])
    report = F.struct(
        F.lit(application_id).cast("string").alias("application_id"),
        F.lit(run_date).alias("run_date"),
        _labels_struct(owner).alias("owner"),
        F.struct(F.col("valid_count").alias("count"), F.col("valid_percentage").alias("percentage")).alias("valid_data"),
        F.struct(F.col("invalid_count").alias("count"), F.col("invalid_percentage").alias("percentage")).alias("invalid_data"),
        F.col("total_records"),
        F.col("total_processing_time"),
        F.struct(*[result(n).alias(n) for n in names]).alias("validation_results"),
        F.col("success_count"),
        F.col("error_count"),
        F.col("type_client"),
        _labels_struct(source).alias("source"),
        F.struct(F.col("start_ts").alias("start"), F.col("end_ts").alias("end")).alias("_ts"),
        F.col("report_ts").alias("timestamp"),
        *([F.struct(*[F.lit(value).cast("long").alias(name) for name, value in stages.items()]).alias("stages")] if stages else []),
    )
    return row.select(
        F.lit(run_date).alias("run_date"),
        "valid_count", "valid_percentage", "invalid_count", "invalid_percentage", "total_records",
        F.col("checks.duplicate_check.code").alias("duplicate_code"),
        F.col("checks.null_check.code").alias("null_code"),
        F.col("checks.type_consistency_check.code").alias("type_code"),
        "success_count", "error_count", "type_client", "total_processing_time", "start_ts", "end_ts",
        F.to_json(report, {"ignoreNullFields": "false"}).alias("report_json"),
    )


def failure_events(
    failed_runs: DataFrame,
    day_segments: DataFrame,
    error: str | None,
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Failure events for runs, naming the segments each was working on.

    ``failed_runs`` has ``run_id, run_date, segments, started_at, ended_at``;
    ``day_segments`` has the distinct ``(odate, segmento)`` of the raw
    deliveries.  ``client`` lists the run's requested segments that had
    data that day, or ``['UNKNOWN_CLIENT']``.
    """
    requested = failed_runs.select(
        "run_id", "run_date",
        F.explode_outer(F.split("segments", ",")).alias("segmento"),
    ).withColumn("segmento", F.trim("segmento"))
    present = requested.join(
        day_segments.select(F.col("odate").alias("run_date"), "segmento").distinct(),
        ["run_date", "segmento"], "left_semi",
    )
    clients = present.groupBy("run_id").agg(F.array_sort(F.collect_set("segmento")).alias("client"))
    return failure_event_rows(failed_runs.join(clients, "run_id", "left"), error, labels)


def failure_event_rows(runs: DataFrame, error: str | None, labels: dict[str, str] | None = None) -> DataFrame:
    """One event per failed run (``run_id, started_at, ended_at, client``); a NULL or empty ``client`` becomes unknown."""
    labels = {**DEFAULT_FAILURE_LABELS, **(labels or {})}
    event_time = F.coalesce(F.col("ended_at"), F.col("started_at"))
    return runs.select(
        "run_id",
        utc_text(event_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("event_ts"),
        *[F.lit(labels[k]).alias(k) for k in ("layer", "project", "job", "priority", "tower")],
        F.when(F.size("client") > 0, F.col("client")).otherwise(F.array(F.lit(UNKNOWN_CLIENT))).alias("client"),
        F.lit(error or UNKNOWN_ERROR).alias("error"),
    )

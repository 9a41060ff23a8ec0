"""The run log: validating documents before they are appended, and reading them back.

Success documents carry a JSON run report; failure documents carry an
error text and a JSON failure event.  Bodies are parsed with
``try_parse_json`` (a variant), so malformed text never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.kvreport import parse_kv_entries

SUCCESS = "success"
FAIL = "fail"


def _kind() -> Column:
    return F.lower(F.col("kind"))


def validate_run_log_docs(docs: DataFrame) -> DataFrame:
    """Add ``kind_norm``, ``reason`` and ``accepted`` to run-log documents.

    Reasons, in order: 'bad_kind' (kind neither success nor fail, white space
    counting), 'missing_error' (a failure without error text),
    'missing_body' / 'bad_json' (a success without a body or with a body that
    does not parse).  Failure bodies are not checked.
    """
    kind = _kind()
    empty = lambda c: F.col(c).isNull() | (F.col(c) == "")
    reason = (
        F.when(~kind.isin(SUCCESS, FAIL), F.lit("bad_kind"))
        .when((kind == FAIL) & empty("error"), F.lit("missing_error"))
        .when((kind == SUCCESS) & empty("body"), F.lit("missing_body"))
        .when((kind == SUCCESS) & ~is_json("body"), F.lit("bad_json"))
    )
    return docs.withColumn("kind_norm", kind).withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull()
    )


def is_json(column: str) -> Column:
    """Whether the whole text is one JSON value.

    Parsers stop at the end of the first value; between brackets, text behind
    it breaks the list or makes it longer.
    """
    listed = F.from_json(F.concat(F.lit("["), column, F.lit("]")), "array<string>")
    return F.coalesce(F.size(listed) == 1, F.lit(False))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def decode_run_logs(docs: DataFrame) -> DataFrame:
    """Success documents with their report fields as columns and a ``parse_ok`` flag."""
    v = F.when(is_json("body"), F.try_parse_json("body"))
    rows = docs.where(_kind() == SUCCESS).select("doc_id", "run_id", "logged_at", v.alias("v"))
    ok = _is_object(F.col("v"))
    get = lambda path, t: F.when(ok, F.try_variant_get("v", path, t))
    return rows.select(
        "doc_id", "run_id", ok.alias("parse_ok"),
        get("$.valid_data.count", "bigint").alias("valid_count"),
        get("$.invalid_data.count", "bigint").alias("invalid_count"),
        get("$.valid_data.percentage", "double").alias("valid_percentage"),
        get("$.total_records", "bigint").alias("total_records"),
        get("$.validation_results.duplicate_check.code", "int").alias("duplicate_code"),
        get("$.validation_results.null_check.code", "int").alias("null_code"),
        get("$.validation_results.type_consistency_check.code", "int").alias("type_code"),
        get("$.success_count", "int").alias("success_count"),
        get("$.error_count", "int").alias("error_count"),
        get("$.type_client", "string").alias("type_client"),
        get("$.total_processing_time", "string").alias("total_processing_time"),
        "logged_at",
    )


def quality_trend(decoded: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run_date: figures of the latest parsed report, with runs and reports counted."""
    ok = decoded.where(F.col("parse_ok")).join(runs.select("run_id", "run_date"), "run_id").dropDuplicates()
    fields = ["valid_count", "invalid_count", "valid_percentage", "duplicate_code", "null_code", "type_code"]
    per_day = ok.groupBy("run_date").agg(
        F.max(F.struct("logged_at", "doc_id", *fields)).alias("r"),
        F.count_distinct("doc_id").alias("n_reports"),
    )
    n_runs = runs.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_runs"))
    return per_day.join(n_runs, "run_date", "left").select(
        "run_date", *[F.col("r." + f).alias(f) for f in fields], "n_runs", "n_reports"
    )


def failure_summary(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (run_date, error) of failure documents: events, runs and the clients named in bodies."""
    fails = docs.where(_kind() == FAIL).dropDuplicates(["doc_id"])
    fails = fails.join(runs.select("run_id", "run_date"), "run_id", "left")
    v = F.try_parse_json("body")
    clients = F.when(_is_object(v), F.try_variant_get(v, "$.client", "array<string>"))
    keyed = fails.select("run_date", "error", "doc_id", "run_id", clients.alias("client"))
    base = keyed.groupBy("run_date", "error").agg(
        F.count_distinct("doc_id").alias("n_events"), F.count_distinct("run_id").alias("n_runs")
    )
    names = (
        keyed.select("run_date", "error", F.explode("client").alias("c"))
        .where(F.col("c").isNotNull())
        .distinct()
        .groupBy("run_date", "error")
        .agg(F.array_sort(F.collect_list("c")).alias("clients"))
    )
    joined = base.join(
        names, [base.run_date.eqNullSafe(names.run_date), base.error.eqNullSafe(names.error)], "left"
    )
    return joined.select(
        base.run_date, base.error, "n_events", "n_runs",
        F.coalesce(F.col("clients"), F.array().cast("array<string>")).alias("clients"),
    )


def run_log_reconcile(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Per job run: success and failure documents it logged, and whether they fit its status."""
    kinds = docs.where(F.col("run_id").isNotNull() & _kind().isin(SUCCESS, FAIL)).select(
        "run_id", "doc_id", _kind().alias("k")
    ).distinct()
    counts = kinds.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("k") == SUCCESS, F.col("doc_id"))).alias("n_success"),
        F.count_distinct(F.when(F.col("k") == FAIL, F.col("doc_id"))).alias("n_fail"),
    )
    status = F.upper("status")
    out = runs.join(counts, "run_id", "left").select(
        "run_id", "run_date", status.alias("status_norm"),
        F.coalesce("n_success", F.lit(0)).alias("n_success"), F.coalesce("n_fail", F.lit(0)).alias("n_fail"),
    )
    s, f = F.col("n_success"), F.col("n_fail")
    consistent = (
        ((F.col("status_norm") == "SUCCEEDED") & (s >= 1) & (f == 0))
        | ((F.col("status_norm") == "FAILED") & (f >= 1) & (s == 0))
        | ((F.col("status_norm") == "KILLED") & (s == 0) & (f == 0))
    )
    return out.withColumn("consistent", F.coalesce(consistent, F.lit(False)))


def parse_stage_reports(reports: DataFrame) -> DataFrame:
    """One row per (report_id, metric) of text stage reports; no shuffle (parsed per row)."""
    return reports.where(F.col("report_text").isNotNull()).select(
        "report_id", "run_id", F.explode(parse_kv_entries("report_text")).alias("e")
    ).select("report_id", "run_id", F.col("e.key").alias("metric"), F.col("e.value").alias("value"))


def stage_metric_rollup(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (run_date, metric): reports, total and maximum of the numeric amounts."""
    amount = F.when(
        F.col("value").rlike(r"^[0-9]+( [A-Za-z]+)?$"),
        F.regexp_extract("value", r"^([0-9]+)", 1).try_cast("long"),
    )
    rows = metrics.join(runs.select("run_id", "run_date"), "run_id").select(
        "run_date", "metric", "report_id", amount.alias("amount")
    ).where(F.col("amount").isNotNull())
    return rows.groupBy("run_date", "metric").agg(
        F.count_distinct("report_id").alias("n_reports"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def failures_logged(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the run log at ``root``, with its failure event as columns."""
    event = F.from_json("body", "event_ts string, layer string, project string, job string, priority string, tower string, client array<string>")
    docs = spark.read.schema("kind string, error string, body string").json(root).withColumn("event", event)
    return docs.select(
        "event.job", "kind", *[f"event.{c}" for c in ("event_ts", "layer", "project", "priority", "tower", "client")], "error"
    )


def complete_reports(runs: DataFrame, docs: DataFrame, stage_reports: DataFrame) -> DataFrame:
    """The latest success report of every successful run, with the run's latest stage metrics as its member ``stages``.

    The other members stay as they are.  A run without a report has NULL figures;
    one without a readable stage report has no stages.
    """
    parsed = docs.where(_kind() == SUCCESS).withColumn("v", F.when(is_json("body"), F.try_parse_json("body"))).where(_is_object(F.col("v")))
    newest = parsed.groupBy("run_id").agg(F.max(F.struct("logged_at", "doc_id", "kind", "body")).alias("d")).select("run_id", "d.*")
    reports = decode_run_logs(newest).select("run_id", "valid_count", "invalid_count", "total_records").join(
        newest.select("run_id", F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>").alias("members")), "run_id"
    )
    metrics = stage_reports.where("report_text is not null").groupBy("run_id").agg(
        F.max(F.struct("captured_at", "report_id", "report_text"))["report_text"].alias("text")
    ).select("run_id", F.map_from_entries(parse_kv_entries("text")).alias("stages"))
    stages = F.coalesce("stages", F.create_map().cast("map<string,string>"))
    others = F.map_filter("members", lambda name, _: name != "stages")
    report = F.map_concat(others, F.create_map(F.lit("stages"), F.to_variant_object(stages)))
    return (
        runs.where(F.upper("status") == "SUCCEEDED").select("run_id", "run_date")
        .join(reports, "run_id", "left").join(metrics, "run_id", "left")
        .select("run_id", "run_date", F.col("members").isNotNull().alias("has_report"), "valid_count", "invalid_count", "total_records",
                stages.alias("stages"), F.to_json(report, {"ignoreNullFields": "false"}).alias("report_json"))
    )

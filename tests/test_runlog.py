"""Run-log validation, decoding and reconciliation on invented documents."""

from __future__ import annotations

import datetime as dt

from curato.operators.runlog import decode_run_logs, run_log_reconcile, validate_run_log_docs
from curato.sources.sinks import append_run_log

DDL = "doc_id long, run_id long, kind string, index_name string, error string, body string, logged_at timestamp"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def docs(spark):
    # Invented run-log documents, including malformed ones on purpose.
    return spark.createDataFrame([
        (1, 10, "Success", "log", None, '{"valid_data": {"count": 3, "percentage": 75.0}, "total_records": 4}', T0),
        (2, 10, " success", "log", None, "{}", T0),
        (3, 11, "fail", "log", None, '{"client": ["PF"]}', T0),
        (4, 11, "FAIL", "log", "boom", "not json", T0),
        (5, 12, "success", "log", None, '{"valid_data": {"count": 3', T0),
        (6, 12, "success", "log", None, "", T0),
        (7, 13, "failure", "log", "x", "{}", T0),
        (8, 14, "success", "log", None, "[1, 2]", T0),
    ], DDL)


def test_validation_reasons(spark):
    got = {r.doc_id: r.reason for r in validate_run_log_docs(docs(spark)).collect()}
    assert got == {1: None, 2: "bad_kind", 3: "missing_error", 4: None, 5: "bad_json", 6: "missing_body",
                   7: "bad_kind", 8: None}


def test_append_partitions_by_kind_and_never_rewrites(spark, scratch):
    checked = validate_run_log_docs(docs(spark))
    for _ in range(2):
        append_run_log(checked.where("accepted").drop("reason", "accepted"), f"{scratch}/log")
    back = spark.read.json(f"{scratch}/log")
    assert sorted(r.doc_id for r in back.collect()) == [1, 1, 4, 4, 8, 8]
    assert {r.kind_norm for r in back.collect()} == {"success", "fail"}


def test_decode_flags_non_objects(spark):
    got = {r.doc_id: (r.parse_ok, r.valid_count, r.total_records) for r in decode_run_logs(docs(spark)).collect()}
    assert got == {1: (True, 3, 4), 5: (False, None, None), 6: (False, None, None), 8: (False, None, None)}


def test_reconcile_runs_with_documents(spark):
    runs = spark.createDataFrame(
        [(10, "20240101", "succeeded"), (11, "20240102", "FAILED"), (12, "20240103", "KILLED"),
         (15, "20240104", "KILLED")],
        "run_id long, run_date string, status string")
    got = {r.run_id: (r.n_success, r.n_fail, r.consistent) for r in run_log_reconcile(runs, docs(spark)).collect()}
    assert got == {10: (1, 0, True), 11: (0, 2, True), 12: (2, 0, False), 15: (0, 0, True)}

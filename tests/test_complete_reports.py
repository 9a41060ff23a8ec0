"""Run reports completed with stage metrics, and previews of stored rows.  Runs and reports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from curato.operators.runlog import complete_reports


def test_latest_report_gets_the_latest_stages(spark):
    t = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    runs = spark.createDataFrame([(1, "20240101", "succeeded"), (2, "20240102", "SUCCEEDED"), (3, "20240103", "FAILED")],
                                 "run_id long, run_date string, status string")
    body = {"valid_data": {"count": 3, "percentage": 75.5}, "total_records": 4, "note": None, "stages": "old", "list": [1, {"a": "ü"}]}
    docs = spark.createDataFrame([
        (10, 1, "Success", json.dumps({"total_records": 1}), t[0]), (11, 1, "success", json.dumps(body), t[1]),
        (12, 1, "success", "{cut", t[2]), (13, 1, "success", "[1]", t[3]), (14, 3, "success", "{}", t[0]),
    ], "doc_id long, run_id long, kind string, body string, logged_at timestamp")
    stages = spark.createDataFrame([(1, 1, t[0], "numTasks => 1"), (2, 1, t[1], "numTasks => 2\nrecords = 5"), (3, 1, t[2], None)],
                                   "report_id long, run_id long, captured_at timestamp, report_text string")
    got = {r.run_id: r for r in complete_reports(runs, docs, stages).collect()}
    assert set(got) == {1, 2}
    assert (got[1].valid_count, got[1].invalid_count, got[1].total_records) == (3, None, 4)
    assert got[1].stages == {"numTasks": "2", "records": "5"}
    assert json.loads(got[1].report_json) == body | {"stages": got[1].stages}
    assert (got[2].has_report, got[2].report_json, got[2].stages) == (False, None, {})

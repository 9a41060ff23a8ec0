"""Hand-worked merge and validation cases, one customer per case."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from curato.operators import reconcile as rc
from curato.operators.monitoring import changed_field_profile
from curato.operators.quality import checks_of, curate
from curato.operators.reconcile import merge_keep_unmatched, merge_with_history, survivorship_merge
from curato.operators.reporting import check_tally, run_report, validity_counts
from curato.operators.quality import run_summary
from curato.plans.quality import validated_run
from curato.schemas import CRITICAL_COLUMNS, TRACKED_COLUMNS
from curato.plans.stage_metrics import StageMeter
from tests.data import batch_df, batch_row, edge_case_tables, history_df, history_row


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_edge_cases(spark):
    batch, history = edge_case_tables(spark)
    merged = by_id(merge_with_history(batch, history))
    assert set(merged) == {"a", "b", "d", "e", "f", "g", "h", "i"}  # c has no batch row
    a = merged["a"]
    assert a.rating == "5.0" and [s.rating for s in a.historical_data] == ["3.0"]
    assert merged["b"].historical_data == []
    assert merged["d"].os_version == "11.0" and merged["d"].historical_data == []
    assert [s.comment for s in merged["e"].historical_data] == ["OUTRO"]
    assert merged["e"].historical_data[0].segmento == "pf"
    assert merged["g"].rating == "2.0" and merged["g"].timestamp.endswith("11:00:00.000000")

    flagged = curate(batch, history).cache()
    reasons = {r.id: r.reject_reasons for r in flagged.collect()}
    assert reasons == {"a": [], "b": [], "d": [], "e": [], "h": [], "f": ["incomplete"], "g": ["duplicate"],
                       "i": ["incomplete"]}
    checks = {r.check: r for r in checks_of(flagged).collect()}
    assert (checks["duplicate_check"].code, checks["duplicate_check"].n_offending) == (409, 1)
    assert checks["null_check"].code == 400 and checks["null_check"].offending == {"cpf": 1, "comment": 1}
    assert checks["type_consistency_check"].code == 400
    tally = check_tally(checks_of(flagged)).first()
    assert (tally.success_count, tally.error_count) == (0, 3)
    counts = validity_counts(flagged).first()
    assert (counts.valid_count, counts.invalid_count, counts.valid_percentage) == (5, 3, 62.5)

    report = run_report(run_summary(flagged), "20240102", None, None).first()
    assert (report.duplicate_code, report.null_code, report.type_code) == (409, 400, 400)
    assert report.type_client == "PF" and '"application_id":null' in report.report_json


def test_null_id_rows_are_rejected_and_kept_whole(spark):
    batch = batch_df(spark, [batch_row(None, "c_n"), batch_row(None, "c_n", comment="OUTRO"), batch_row("x", "c_x")])
    history = history_df(spark, [])
    flagged = curate(batch, history).collect()
    assert sorted((r.id or "", tuple(r.reject_reasons)) for r in flagged) == [
        ("", ("null_id",)), ("", ("null_id",)), ("x", ())]


def test_collapse_duplicates_publishes_latest_resend(spark):
    batch = batch_df(spark, [batch_row("g", "c_g", rating="4.0"),
                             batch_row("g", "c_g", rating="2.0", timestamp="2024-01-02T11:00:00.000000")])
    flagged = curate(batch, history_df(spark, []), "collapse")
    rows = flagged.collect()
    assert [(r.id, r.rating, r.reject_reasons) for r in rows] == [("g", "2.0", [])]
    dup = {r.check: r.code for r in checks_of(flagged).collect()}["duplicate_check"]
    assert dup == 409


def test_gap_fill_from_other_review_and_numeric_rating(spark):
    history = history_df(spark, [history_row("old1", "c1", rating="5", app_version="9.9.9")])
    batch = batch_df(spark, [batch_row("new1", "c1", rating="5.0", app_version=None,
                                       timestamp="2024-01-01T09:00:00.000000")])
    row = merge_with_history(batch, history).first()
    # '5.0' equals '5' numerically, so nothing changed; the gap is filled from the other review.
    assert row.app_version == "9.9.9" and row.historical_data == []


def test_ties_break_on_other_columns(spark):
    batch = batch_df(spark, [batch_row("t", "c_t", comment="AAA"), batch_row("t", "c_t", comment="BBB")])
    row = survivorship_merge(batch, history_df(spark, [])).first()
    assert row.comment == "BBB"


def test_keep_unmatched_carries_latest_version(spark):
    history = history_df(spark, [
        history_row("k", "c_k", odate="20240101", comment="V1"),
        history_row("k", "c_k", odate="20240105", comment="V2", historical_data=None),
        history_row(None, "c_z"),
        history_row("m", "c_m"),
    ])
    batch = batch_df(spark, [batch_row("m2", "c_m")])
    rows = by_id(merge_keep_unmatched(batch, history))
    assert set(rows) == {"m2", "k"}
    assert rows["k"].carried and rows["k"].comment == "V2" and rows["k"].historical_data == []
    assert not rows["m2"].carried


def test_match_on_id_gives_own_history(spark):
    history = history_df(spark, [history_row("r1", "c1", comment="OLD"), history_row("r2", "c1", comment="OTHER")])
    batch = batch_df(spark, [batch_row("r1", "c1", comment="NEW", timestamp="2024-01-01T09:00:00.000000")])
    own = merge_with_history(batch, history, keys=("id",)).first()
    assert [s.comment for s in own.historical_data] == ["OLD"]
    by_customer = merge_with_history(batch, history).first()
    assert sorted(s.comment for s in by_customer.historical_data) == ["OLD", "OTHER"]


def test_hot_key_salting_gives_the_same_merge(spark):
    # Invented rows: one customer key holds most of the history and several new reviews.
    history = history_df(spark, [history_row(f"h{i}", "HOT", comment=f"C{i % 7}", timestamp=f"2024-01-01T0{i % 10}")
                                 for i in range(50)] + [history_row("x", "COLD", comment="Z")])
    batch = batch_df(spark, [batch_row(f"n{i}", "HOT", comment=f"C{i}") for i in range(5)]
                     + [batch_row("c", "COLD"), batch_row("q", None)])
    plain = sorted(map(repr, merge_with_history(batch, history).collect()))
    for buckets in (2, 5):
        salted = merge_with_history(batch, history, salt_buckets=buckets)
        assert sorted(map(repr, salted.collect())) == plain


def test_histories_of_a_busy_customer_are_not_shuffled(spark):
    # Invented rows: 300 new reviews of one customer meet 300 earlier ones.
    history = history_df(spark, [history_row(f"h{i}", "HOT", timestamp=f"2024-01-01T{i:03}", comment=f"EARLIER {i * 7919}") for i in range(300)])
    batch = batch_df(spark, [batch_row(f"n{i}", "HOT") for i in range(300)])
    meter = StageMeter(spark)
    sizes = [len(r.historical_data) for r in merge_with_history(batch, history).collect()]
    meter.close()
    assert sizes == [300] * 300
    assert meter.metrics()["shuffleBytesWritten"] < 1_000_000


def test_reviews_with_several_customers_keep_all_histories(spark):
    # Invented rows: one id comes with two customers, with none, and twice with one.
    history = history_df(spark, [history_row(f"h{c}{i}", c, comment=f"{c}{i}") for c in "AB" for i in range(3)])
    batch = batch_df(spark, [batch_row("x", "A"), batch_row("x", "B", segmento="pj"), batch_row("x", None), batch_row("x", "A", comment="A1"), batch_row("y", "B")])
    got = {r.id: [(s.comment, s.segmento) for s in r.historical_data] for r in merge_with_history(batch, history).collect()}
    assert got == {"x": [("A0", "pf"), ("A1", "pf"), ("A2", "pf"), ("B0", "pj"), ("B1", "pj"), ("B2", "pj")], "y": [("B0", "pf"), ("B1", "pf"), ("B2", "pf")]}


def test_changes_are_counted_without_pairs(spark):
    """The counts equal those over all pairs, with a hot key, NULLs in every column and repeated rows."""
    rng = random.Random(6)
    choices = {"rating": [None, "5", "5.0", "n/a", "4"], "comment": [None, "", "A"], "os": [None, "iOS", "ios"], "customer_id": [None, "7"]}

    def rows(make, n):
        return [make(f"r{i}", rng.choice(["hot", "hot", "hot", "x", "y", None]), **{c: rng.choice(v) for c, v in choices.items()}) for i in range(n)]

    new, old = batch_df(spark, rows(batch_row, 80)).select(*TRACKED_COLUMNS), history_df(spark, rows(history_row, 90)).select(*TRACKED_COLUMNS)
    pairs = rc.detect_changes(rc._prefixed(new, "new_").join(rc._prefixed(old, "old_"), F.expr("new_cpf = old_cpf"))).collect()
    got = {r.column_name: (r.n_changed, r.n_pairs, r.n_unchanged_pairs) for r in changed_field_profile(new, old).collect()}
    assert got == {c: (sum(c in p.changed_columns for p in pairs), len(pairs), sum(not p.changed for p in pairs)) for c in TRACKED_COLUMNS}
    assert {tuple(r)[1:] for r in changed_field_profile(new.limit(0), old).collect()} == {(0, 0, 0)}


def test_rows_and_checks_come_from_one_run(spark, sf001):
    run = validated_run(spark, sf001)
    codes = {c.check: (c.code, c.n_offending) for c in run.checks.collect()}
    rows = run.rows.where("id is not null").cache()
    duplicated = rows.where("array_contains(reject_reasons, 'duplicate')").count()
    missing = [c for c in CRITICAL_COLUMNS if not rows.where(F.col(c).isNull()).isEmpty()]
    assert codes["duplicate_check"] == ((409, duplicated) if duplicated else (200, 0))
    assert codes["null_check"] == ((400, len(missing)) if missing else (200, 0))
    assert set(codes) == {"duplicate_check", "null_check", "type_consistency_check"}

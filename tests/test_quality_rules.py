"""What the checks, filters and rejects do with rows worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from curato.operators import quality as q
from curato.operators.reconcile import distinct_rows
from curato.operators.reporting import failure_events, payload_size
from curato.operators.standardize import backfill_columns
from curato.schemas import CRITICAL_COLUMNS, REQUIRED_COLUMNS, SILVER_COLUMNS, SNAPSHOT_FIELDS
from tests.data import batch_df, batch_row, history_df, history_row


def ids(df):
    return sorted((r.id for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def merged(spark):
    """One review without each required column, and some whose odd values are values all the same."""
    rows = [history_row(f"no-{c}", "k", **{c: None}) for c in REQUIRED_COLUMNS if c != "cpf"] + [history_row("no-cpf", None)]
    rows += [history_row("blank", "", comment=" ", app=""), history_row("junk", "k", rating="n/a"), history_row("twice", "k"),
             history_row("bare", "k", segmento=None, historical_data=None), history_row(None, "k")]
    return history_df(spark, rows).select(*SILVER_COLUMNS).cache()


@pytest.fixture(scope="module")
def batch(spark):
    return batch_df(spark, [
        batch_row("twice", "k"), batch_row("twice", "k"), batch_row("no-os", "k"), batch_row("no-os", "k", comment="OUTRO"),
        batch_row("Twice", "k"), batch_row("blank", ""), batch_row(None, "k"), batch_row(None, "k"),
    ])


def test_complete_and_incomplete_rows_are_all_rows(merged):
    assert ids(q.filter_complete(merged)) == sorted([None, "bare", "blank", "junk", "twice"], key=str)
    missing = {r.id: r.missing for r in q.filter_incomplete(merged).collect()}
    assert missing == {f"no-{c}": [c] for c in REQUIRED_COLUMNS}


def test_ratings_that_are_no_whole_numbers(spark):
    readable = ["4.7", " 4 ", "0.0", "-3", "2147483647"]
    unreadable = [None, "n/a", "NaN", "", "1E10", "4,5", "2147483648"]
    rows = history_df(spark, [history_row(str(k), "k", rating=r) for k, r in enumerate(readable + unreadable)])
    found = q.filter_uncastable(rows).collect()
    assert {r.rating for r in found} == set(unreadable) and len(found) == len(unreadable)
    assert all(r.rating_int is None for r in found)


def test_repeated_ids_of_a_batch(batch):
    assert {(r.id, r.n) for r in q.duplicate_keys(batch).collect()} == {("twice", 2), ("no-os", 2)}
    rows = q.duplicate_rows(batch)
    assert rows.columns == batch.columns
    assert sorted((r.id, r.comment) for r in rows.collect()) == [("no-os", "OTIMO"), ("no-os", "OUTRO"), ("twice", "OTIMO"), ("twice", "OTIMO")]


def test_nulls_are_counted_per_column(merged):
    assert {r.column_name: (r.n_null, r.n_rows) for r in q.null_profile(merged).collect()} == dict.fromkeys(CRITICAL_COLUMNS, (1, 14))
    assert {tuple(r)[1:] for r in q.null_profile(merged.limit(0)).collect()} == {(0, 0)}


def test_rejects_and_what_they_leave(merged, batch):
    # Columns are matched by name, whatever their order.
    rejects = q.union_rejects(merged.select(*reversed(merged.columns)), batch).collect()
    expected = [(f"no-{c}", "incomplete") for c in REQUIRED_COLUMNS] + [("no-os", "duplicate"), ("twice", "duplicate")]
    assert sorted((r.id, r.source) for r in rejects) == sorted(expected)
    assert all(r.comment in ("OTIMO", None) for r in rejects)
    assert ids(q.subtract_rejects(merged, batch)) == sorted([None, "bare", "blank", "junk"], key=str)


def test_equal_rows_are_counted(spark):
    nan = float("nan")
    rows = [("a", None, nan), ("a", None, nan), ("A", None, nan), ("a", "", nan), ("a", None, 1.0), ("a ", None, nan)]
    got = distinct_rows(spark.createDataFrame(rows, "id string, comment string, rating double")).collect()
    assert sorted(r.n_copies for r in got) == [1, 1, 1, 1, 2]
    assert [(r.id, r.comment) for r in got if r.n_copies == 2] == [("a", None)]


def test_older_history_gets_the_columns_of_today(spark):
    history = history_df(spark, [history_row("a", "k", segmento=None), history_row("b", "k", segmento=""), history_row("c", "k")]).drop("odate")
    filled = backfill_columns(history)
    assert filled.columns == [*SILVER_COLUMNS, "response"]
    assert {r.id: (r.segmento, r.response) for r in filled.collect()} == {"a": ("NA", None), "b": ("", None), "c": ("pf", None)}
    assert {r.segmento for r in backfill_columns(history.drop("segmento")).collect()} == {"NA"}


def test_text_is_measured_in_bytes(spark):
    empty = {c: None for c in SILVER_COLUMNS if c not in ("id", "cpf")}
    snapshot = tuple("é" if f == "comment" else "ab" if f == "app" else None for f in SNAPSHOT_FIELDS)
    rows = [history_row("1", "22", **empty), history_row(None, None, **{**empty, "comment": "ação", "historical_data": [snapshot, None, snapshot]}),
            history_row(None, None, **{**empty, "historical_data": []})]
    history = history_df(spark, rows).drop("odate")
    size = payload_size(history).first()
    assert (size.n_rows, size.payload_bytes, size.fits_broadcast) == (3, 3 + 6 + 2 * 4, True)
    assert size.payload_mib == 17 / 1048576
    assert not payload_size(history, max_mib=16 / 1048576).first().fits_broadcast
    assert tuple(payload_size(history.limit(0)).first()) == (0, 0, 0.0, True)


def test_failure_events_name_the_segments_with_data(spark):
    start, end = dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, 9, 0, 0, 5, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame(
        [(1, "20240301", "pj, pf", start, end), (2, "20240301", "pf", start, None), (3, "20240302", "pf,pj", start, end), (4, "20240301", None, start, end)],
        "run_id long, run_date string, segments string, started_at timestamp, ended_at timestamp")
    present = spark.createDataFrame([("20240301", "pj"), ("20240301", "pf"), ("20240301", "pf"), ("20240301", None), ("20240303", "pf")], "odate string, segmento string")
    events = {r.run_id: r for r in failure_events(runs, present, "", {"job": "nightly"}).collect()}
    assert {k: r.client for k, r in events.items()} == {1: ["pf", "pj"], 2: ["pf"], 3: ["UNKNOWN_CLIENT"], 4: ["UNKNOWN_CLIENT"]}
    assert events[1].event_ts == "2024-03-01T09:00:00.000005" and events[2].event_ts == "2024-03-01T08:00:00.000000"
    assert {(r.job, r.error) for r in events.values()} == {("nightly", "Erro desconhecido")}

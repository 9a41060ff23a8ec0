"""Curating all days at once equals curating each alone, and differences are counted column by column."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from curato.operators.parity import COMPARED, column_differences, curate_days
from curato.operators.quality import curate
from curato.plans.stage_metrics import StageMeter
from curato.schemas import SILVER_COLUMNS
from tests.data import batch_df, batch_row, history_df, history_row


def test_all_days_at_once_equal_each_day_alone(spark):
    # Made-up reviews: a customer with history, one review sent on both days, a repeated id, a gap that history fills.
    silver = history_df(spark, [
        history_row("a", "1", "20240101", rating="3.0"), history_row("b", "1", "20240102", comment="RUIM"),
        history_row("c", "2", "20240102", os_version="9"), history_row("d", "2", "20240103"), history_row(None, "1", "20240101"),
    ])
    days = {
        "20240102": [batch_row("b", "1"), batch_row("x", None), batch_row(None, "1")],
        "20240103": [batch_row("b", "1", rating="2.0"), batch_row("d", "2", os_version=None), batch_row("e", "3"), batch_row("e", "3", rating="1.0")],
    }
    batches = {day: batch_df(spark, rows) for day, rows in days.items()}
    both = batches["20240102"].withColumn("odate", F.lit("20240102")).union(batches["20240103"].withColumn("odate", F.lit("20240103")))
    expected = []
    for day, batch in batches.items():
        alone = curate(batch, silver.where(F.col("odate") < day).select(*SILVER_COLUMNS)).where("valid and id is not null")
        expected += [(day, *r) for r in alone.select(*SILVER_COLUMNS).collect()]
    got = [tuple(r) for r in curate_days(both, silver).select("odate", *SILVER_COLUMNS).collect()]
    assert len(got) == 3 and sorted(got, key=repr) == sorted(expected, key=repr)


def test_odd_rows_of_many_days_are_merged_as_on_each_day_alone(spark):
    # Made-up reviews from few values: equal snapshots under several ids, ids with several customers, gaps and NULL ids.
    rng = random.Random(7)
    pick = lambda *values: rng.choice(values)
    times = [f"2024-01-0{d}T10:00:00.000000" for d in (1, 2, 3)]
    made = lambda row, *day: row(pick(*"abcdefgh", None), pick("1", "2", "3", None), *day, timestamp=pick(*times, None), rating=pick("5", "5.0", "1.0"),
                                 os_version=pick("11", "12", None), customer_id=pick("7", "8", None), segmento=pick("pf", "pj", None))
    days = ["20240102", "20240103", "20240104"]
    silver = history_df(spark, [made(history_row, pick("20240101", *days)) for _ in range(40)])
    batches = {day: batch_df(spark, [made(batch_row) for _ in range(k)]) for day, k in zip(days, (4, 9, 20))}
    expected = []
    for day, batch in batches.items():
        expected += [(day, *r) for r in curate(batch, silver.where(F.col("odate") < day).select(*SILVER_COLUMNS)).collect()]
    first, *others = [batch.withColumn("odate", F.lit(day)) for day, batch in batches.items()]
    got = [tuple(r) for r in curate(first.union(others[0]).union(others[1]), silver, day="odate").collect()]
    assert len(got) > 15 and sorted(got, key=repr) == sorted(expected, key=repr)


def test_history_is_not_moved_again_for_each_later_day(spark):
    # Made-up reviews: 40 customers send one on each of 40 days, with comments that don't compress.
    days = [f"202401{d:02d}" for d in range(1, 31)] + [f"202402{d:02d}" for d in range(1, 11)]
    rng = random.Random(7)
    reviews = [(f"{day}-{k}", str(k), day, rng.randbytes(100).hex()) for day in days for k in range(40)]
    silver = history_df(spark, [history_row(i, customer, day, comment=text) for i, customer, day, text in reviews])
    batches = batch_df(spark, [batch_row(i, customer, comment=text) for i, customer, _, text in reviews]).withColumn("odate", F.substring("id", 1, 8))
    meter = StageMeter(spark)
    try:
        rows = column_differences(silver, curate_days(batches, silver)).collect()
        moved = meter.metrics()["shuffleBytesWritten"]
    finally:
        meter.close()
    assert len(rows) == len(days) * len(COMPARED) and {r.n_both for r in rows} == {40}
    assert moved < 10 * sum(len(text) for *_, text in reviews)


def test_differences_by_column(spark):
    snapshot = tuple("x" for _ in range(10))
    old = history_df(spark, [
        history_row("a", "1", rating="5"), history_row("b", "1", historical_data=None), history_row("c", "1", historical_data=[snapshot, snapshot]),
        history_row("c", "1", historical_data=[snapshot, snapshot]), history_row("gone", "1"), history_row(None, "1"), history_row(None, "1", "20240105"),
    ])
    new = history_df(spark, [
        history_row("a", "1", segmento=None), history_row("b", "1"), history_row("c", "1", historical_data=[snapshot]),
        history_row("new", "1"), history_row("newer", "1"),
    ])
    rows = {(r.odate, r.column_name): tuple(r)[2:] for r in column_differences(old, new).collect()}
    changed = {"rating", "segmento", "historical_data"}
    assert rows == {("20240101", c): (3, int(c in changed), 1, 2) for c in COMPARED} | {("20240105", c): (0, 0, 0, 0) for c in COMPARED}

"""Stored summaries against exact figures, within their stated errors.  All rows are made up."""

from __future__ import annotations

import random

import pytest

from curato.operators.summaries import daily_text_summaries, lost_customers, monthly_customers, period_drift

DDL = "file_path string, odate string, comment string, rating double, cpf string"


def path(app: str) -> str:
    return f"/raw/{app}/odate=x/part-0.parquet"


def test_ranges_of_days_from_stored_sketches(spark):
    rng = random.Random(2)
    rows = [(path("big_pf"), f"202401{rng.randint(1, 20):02}", "é" * int(rng.expovariate(1 / 40)), rng.choice([1.0, 4.5, float("nan"), None]), "1") for _ in range(30_000)]
    rows += [(path("new_pf"), "20240120", None, 3.0, "1"), (path("old_pf"), "20240101", "abc", None, "1"), (path("none"), "20240221", "x", 1.0, "1")]
    a, b = ("20240101", "20240103"), ("20240102", "20240120")
    got = {r.app: r for r in period_drift(daily_text_summaries(spark.createDataFrame(rows, DDL)), a, b).collect()}
    assert set(got) == {"big_pf", "new_pf", "old_pf"}
    shares = []
    for name, days in (("a", a), ("b", b)):
        inside = [r for r in rows[:30_000] if days[0] <= r[1] <= days[1]]
        lengths = sorted(len(r[2]) for r in inside)
        n = len(lengths)
        assert got["big_pf"]["n_" + name] == n
        for q, column in ((0.5, "p50_"), (0.9, "p90_")):
            value = got["big_pf"][column + name]
            assert value in lengths and sum(x < value for x in lengths) <= (q + 0.01) * n and sum(x <= value for x in lengths) >= (q - 0.01) * n
        rated = [r[3] for r in inside if r[3] is not None and r[3] == r[3]]
        assert got["big_pf"]["avg_rating_" + name] == pytest.approx(sum(rated) / len(rated))
        shares.append([sum(x <= y for x in lengths) / n for y in range(0, 300, 3)])
    assert got["big_pf"].length_shift == pytest.approx(max(abs(x - y) for x, y in zip(*shares)), abs=0.02)
    new, old = got["new_pf"], got["old_pf"]
    assert (new.n_a, new.n_b, new.p50_b, new.avg_rating_a, new.avg_rating_b, new.length_shift) == (0, 0, None, None, 3.0, None)
    assert (old.n_a, old.p50_a, old.p90_a, old.n_b, old.avg_rating_a, old.length_shift) == (1, 3, 3, 0, None, None)


def test_lost_customers_within_the_error(spark):
    december = [(path("a_pf"), "20231205", None, None, str(i)) for i in range(60_000)] + [(path("b_pf"), "20231231", None, None, c) for c in ("", "1", "1", None)]
    january = [(path("a_pf"), "20240109", None, None, str(i)) for i in range(40_000, 70_000)]
    later = [(path("a_pf"), "20240301", None, None, "5")]
    summaries = monthly_customers(spark.createDataFrame(december + january + later, DDL))
    got = {(r.app, r.month): (r.est_customers, r.est_lost) for r in lost_customers(summaries, "202403").collect()}
    assert set(got) == {("a_pf", "202312"), ("b_pf", "202312"), ("a_pf", "202401")}
    assert got["b_pf", "202312"] == (2, 2)
    assert got["a_pf", "202312"] == pytest.approx((60_000, 40_000), abs=0.05 * 70_000)
    assert got["a_pf", "202401"][0] == got["a_pf", "202401"][1] == pytest.approx(30_000, abs=1_500)

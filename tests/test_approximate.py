"""Approximate and report queries, checked against exact values computed in DuckDB."""

from __future__ import annotations

import json

import pytest

from curato.plans import monitoring
from tests.compare import duckdb_over


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


def test_heavy_customers_report_every_heavy_key(spark, sf001, con):
    shares = {(d, c): s for d, c, s in con.sql("""
        SELECT odate, cpf, count(*) / sum(count(*)) OVER (PARTITION BY odate)
        FROM review_drops WHERE cpf IS NOT NULL GROUP BY odate, cpf""").fetchall()}
    got = monitoring.approx_heavy_customers(spark, sf001).collect()
    reported = {(r.odate, r.cpf): r for r in got}
    for key, share in shares.items():
        if share >= 0.01:
            assert key in reported
        if share < 0.005:
            assert key not in reported
    for key, r in reported.items():
        assert abs(r.est_share - shares[key]) <= 0.1 * shares[key]
    by_day = {}
    for r in got:
        by_day.setdefault(r.odate, []).append(r)
    for rows in by_day.values():
        ordered = sorted(rows, key=lambda r: (-r.est_share, r.cpf))
        assert [r.est_rank for r in ordered] == list(range(1, len(rows) + 1))

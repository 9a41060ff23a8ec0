"""Comparing two copies of curated silver.  All rows are made up."""

from __future__ import annotations

from curato.plans.copies import verify_copy
from tests.data import history_df, history_row
from tests.test_table_copies import snapshot


def test_finds_exactly_what_differs(spark):
    same = [history_row(f"{k:02}", "1", f"2024010{k % 5 + 1}") for k in range(40)]
    source = history_df(spark, same + [
        history_row("aa1", "1"), history_row("aa2", None), history_row("aa3", "1", historical_data=[snapshot(cpf=None, os="x")]),
        history_row("ab1", "1"), history_row("ab1", "1"), history_row(None, "1"), history_row("ac1", "1", historical_data=[]), history_row("ad1", "1")])
    copy = history_df(spark, same[::-1] + [
        history_row("aa1", "1"), history_row("aa2", ""), history_row("aa3", "1", historical_data=[snapshot(cpf="x", os=None)]),
        history_row("ab1", "1"), history_row(None, "2", os="iOS"), history_row("ac1", "1", historical_data=None), history_row("ae1", "1")])
    check = verify_copy(spark, source, copy)
    assert {(r.id, r.n_source, r.n_copy, tuple(r.changed_columns)) for r in check.rows.collect()} == {
        ("aa2", 1, 1, ("cpf",)), ("aa3", 1, 1, ("historical_data",)), ("ab1", 2, 1, ()), (None, 1, 1, ("cpf", "os")),
        ("ac1", 1, 1, ("historical_data",)), ("ad1", 1, 0, ()), ("ae1", 0, 1, ())}
    assert [r.odate for r in check.days.collect()] == ["20240101"]
    assert {r.id_range for r in check.ranges.collect()} == {"aa", "ab", "ac", "ad", "ae", None}
    equal = verify_copy(spark, source, source.repartition(7))
    assert equal.rows.isEmpty() and equal.days.isEmpty() and equal.ranges.isEmpty()

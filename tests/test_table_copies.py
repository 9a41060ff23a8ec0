"""Copies of the curated table.  All customers, numbers and comments here are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from curato.operators.copies import pseudonymise, restate
from curato.plans.copies import changed_days
from curato.schemas import SNAPSHOT_FIELDS
from tests.data import history_df, history_row


def snapshot(**values):
    return dict.fromkeys(SNAPSHOT_FIELDS) | values


def test_restated_rows_follow_one_set_of_rules(spark):
    rows = restate(history_df(spark, [
        history_row("a", "1", app="minha%20loja+_pj", rating="4.7", comment="Ótimo", segmento=None,
                    historical_data=[snapshot(app="100%_pf", comment="não", rating="n/a", segmento="pf"), None]),
        history_row("b", "2", app="loja", rating="n/a", segmento="pf", historical_data=None, comment=None),
    ]))
    got = {r.id: r for r in rows.collect()}
    a, b = got["a"], got["b"]
    assert (a.app, a.segmento, a.rating, a.comment) == ("minha loja+_pj", "pj", 4, "OTIMO")
    first, second = a.historical_data
    assert (first.app, first.comment, first.rating, first.segmento) == ("100%_pf", "NAO", None, "pj") and second is None
    assert (b.segmento, b.rating, b.comment, b.historical_data) == ("", None, None, [])


def test_pseudonyms_join_and_the_secret_stays_out_of_the_plan(spark, capsys):
    secret = "quite-unlikely-text"
    silver = history_df(spark, [history_row(
        "a", "123", customer_id=None, comment="meu cpf 123.456.789-01, 12345678901; nota 123456789012",
        historical_data=[snapshot(cpf="123", comment="x12345678901x"), None])])
    rows = pseudonymise(spark, silver, secret)
    row = rows.first()
    assert row.cpf == hashlib.sha256(f"{secret}123".encode()).hexdigest() == row.historical_data[0].cpf
    assert row.customer_id is None and row.historical_data[1] is None
    assert row.comment == "meu cpf ***, ***; nota 123456789012" and row.historical_data[0].comment == "x***x"
    rows.explain("extended")
    assert secret not in capsys.readouterr().out


def test_a_day_that_lost_a_row_is_found(spark):
    before = history_df(spark, [history_row("a", "1"), history_row("b", "1"), history_row("c", "1", odate="20240102")])
    assert [r.odate for r in changed_days(before, before.where(F.col("id") != "a")).collect()] == ["20240101"]
    assert changed_days(before, before).isEmpty()

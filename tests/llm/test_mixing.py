"""Mixing to target shares: domain totals, accuracy of the posteriors, odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curato.llm.mixing import fit_rates, mix_to_targets

TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_true_domains_get_their_shares(spark, sf001, size):
    """Token shares by the true language, not by the classifier's own opinion."""
    folder = sf001.replace("sf0.01", size)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labelled = docs.join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id"), "doc_id").select("doc_id", F.col("lang").alias("domain"))
    rates = mix_to_targets(docs, labelled, TARGETS).cache()
    assert rates.count() == docs.count() and rates.where("rate < 0").isEmpty()
    taken = rates.join(docs.select("doc_id", "lang"), "doc_id").groupBy("lang").agg(F.sum(F.col("rate") * F.col("tokens")).alias("n")).collect()
    total = sum(r.n for r in taken)
    assert {r.lang: r.n / total for r in taken} == pytest.approx(TARGETS, abs=0.02)
    assert abs(rates.agg(F.sum("copies") / F.sum("rate")).first()[0] - 1) < 0.1


def test_rates_stop_at_their_bound(spark):
    members = spark.createDataFrame([(i, 100, 1.0 - i % 2, float(i % 2)) for i in range(50)], "doc_id long, tokens long, p0 double, p1 double")
    rates = {r.doc_id: r.rate for r in fit_rates(members, {"a": 1.0, "b": 0.0}, total_tokens=5000.0).collect()}
    assert rates == pytest.approx({i: 2.0 * (1 - i % 2) for i in range(50)}, abs=0.05)
    assert min(r.rate for r in fit_rates(members, {"a": 9.0, "b": 1.0}, 5000.0, min_rate=1.0).collect()) == 1.0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "c"), (4, "d " * 50_000)], "doc_id long, text string").selectExpr("*", "1 as word", "2 as p0")
    labelled = spark.createDataFrame([(3, "en"), (4, "de"), (4, None), (None, "en"), (7, "xx")], "doc_id long, domain string")
    rows = {r.doc_id: r for r in mix_to_targets(docs, labelled, {"en": 1.0, "de": 1.0}).collect()}
    assert set(rows) == {1, 2, 3, 4, None}
    assert rows[1].tokens == rows[2].tokens == 0 and rows[3].tokens == 4 and rows[1].en == 0.5
    assert mix_to_targets(docs.limit(0), labelled, {"en": 1.0}).collect() == []
    assert len(mix_to_targets(docs, labelled.limit(0), {"en": 1.0, "de": 1.0}).collect()) == 5

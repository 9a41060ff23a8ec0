"""The quality classifier: held-out accuracy on the labelled table, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from curato.llm.additive import fit
from curato.llm.quality import fit_quality_model, with_quality_score


def test_pair_tables_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 0
    model = fit_quality_model(docs, labels.where(~held))
    rows = with_quality_score(docs, model).join(labels.where(held), "doc_id").select("score", "quality").collect()
    assert len(rows) > 50
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "a"), (3, "word " * 30_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1), (2, 1)], "doc_id long, quality int").selectExpr("*", "'x' as text", "1 as features")
    for some in (labels, labels.limit(0)):
        scored = with_quality_score(docs, fit_quality_model(docs, some)).collect()
        assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    assert with_quality_score(docs.limit(0), fit_quality_model(docs.limit(0), labels)).collect() == []

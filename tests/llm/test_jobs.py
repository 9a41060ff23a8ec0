"""The corpus jobs and the pipeline's stages: what they return, on whole tables and on odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curato.llm import jobs
from curato.llm.pii import luhn


def test_similar_vectors(spark, sf001):
    rows = [r for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding)]
    ids, x = np.array([r.vec_id for r in rows]), np.floor(256 * np.array([r.embedding for r in rows], float)).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 50 == 0):
        score = x @ x[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        expected |= {(int(ids[q]), k + 1, int(ids[i]), int(score[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in jobs.similar_vectors(spark, sf001).collect()} == expected


def test_quality_scores(spark, sf0001):
    docs = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = jobs.quality_scores(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == docs and len(rows) == len(docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    ips = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    cards = [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    phones = [m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    return [(kind, m.start(), m.end()) for kind, found in zip(("email", "ip", "card", "phone"), (emails, ips, cards, phones)) for m in found]


def test_personal_data(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    rows = jobs.personal_data(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.n_email for r in rows)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        listed = [":".join(map(str, s)) for s in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(r.spans.split(",")) | {""}


CLASHES = ["dropped", "repeated", "copies", "copy", "quality_score", "component_id", "fingerprint", "item_id", "rate", "tokens", "p0", "word"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_rows_and_clashing_columns(spark, sf0001, name, stage):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "web", 0), (-3, "x", "xx", None, 1), (None, "no id", "en", "web", 5)], docs.schema)
    docs = docs.union(odd).union(docs.limit(3)).select("*", *[F.lit("kept").alias(c) for c in CLASHES])
    for some in (docs, docs.limit(0)):
        result = stage(spark, some, sf0001)
        assert result.isEmpty() == some.isEmpty()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns and result.where("copy != 'kept' or quality_score != 'kept' or dropped != 'kept'").isEmpty()
            assert result.select("doc_id").subtract(some.select("doc_id")).isEmpty()

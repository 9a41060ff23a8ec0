"""Importance resampling against a plain version, checksums against zlib, odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from curato.llm.crctable import crc32_spans
from curato.llm.resampling import resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_spans():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 300_000, dtype=np.uint8)
    lengths = np.concatenate([rng.integers(0, 12, 500), np.arange(300), [4096, 250_001]])
    starts = np.array([rng.integers(0, len(data) - n + 1) for n in lengths])
    expected = [zlib.crc32(data[s: s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert crc32_spans(data, starts, lengths).tolist() == expected
    assert crc32_spans(data, starts[:0], lengths[:0]).tolist() == []


def plain(docs: list[tuple], target: list[str | None], percent: int, longest: int, buckets: int, min_words: int) -> Counter:
    def features(text: str | None) -> tuple[int, list[int]]:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i: i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    have, want = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for i, words, f in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * have / ((s[b] + 1) * want))) for b in f)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((words, (i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))))
    able = sorted((r for w, r in rows if w >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = percent * len(able) // 100
    return Counter([(*r, k + 1 if k < drawn else None) for k, r in enumerate(able)] + [(*r, None) for w, r in rows if w < min_words])


def test_equals_a_plain_version(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    rows, texts = [tuple(r) for r in docs.collect()], [r.text for r in target.collect()]
    for percent, longest, buckets in ((10, 1, 10_000), (35, 3, 997)):
        got = Counter(tuple(r) for r in resample(docs, target, percent, longest=longest, buckets=buckets).collect())
        assert got == plain(rows, texts, percent, longest, buckets, 20)


def test_odd_rows(spark):
    # Made-up texts.
    rows = [(1, None), (2, ""), (3, "Ärger über ÜBER 12 a-b"), (3, "Ärger über ÜBER 12 a-b"), (None, "one two"), (4, "x" * 70_000 + " " + "y " * 90_000), (5, "?!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as rank", "2 as weighed", "3 as id")
    target = spark.createDataFrame([("y one",), (None,)], "text string")
    for some, texts in ((target, ["y one", None]), (target.limit(0), [])):
        got = Counter(tuple(r) for r in resample(docs, some, 50, min_words=2).collect())
        assert got == plain(rows, texts, 50, 1, 10_000, 2)
    assert resample(docs.limit(0), target).collect() == []
    assert resample(docs, target, 100, min_words=1).where(F.col("rank") == 1).count() == 1

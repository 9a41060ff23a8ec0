"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import zstandard

from curato.llm import bwt
from curato.llm.bwt import repeated_intervals
from curato.llm.repeats import Block, remove_repeats


def plain(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    first: dict[bytes, int] = {}
    data = {d: (t or "").encode() for d, t in docs}
    for d in sorted(data):
        for i in range(len(data[d]) - length + 1):
            first.setdefault(data[d][i:i + length], d)
    out = {}
    for d, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < d:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[d] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    return out


def check(spark, docs, length=50):
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as block", "2 as keys").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df, length=length).collect()}
    assert got == plain(docs, length)


def test_merged_transforms_group_equal_strings():
    rng = np.random.default_rng(3)
    a, b = rng.integers(97, 99, 300, np.uint8), rng.integers(97, 99, 211, np.uint8)
    classes: dict[bytes, set[int]] = {}
    for text, found in zip((a, b), repeated_intervals(a, b, 10)):
        for i, c in enumerate(found):
            classes.setdefault(np.resize(np.roll(text, -i), 10).tobytes(), set()).add(int(c))
    assert all(len(c) == 1 for c in classes.values())
    assert len(set.union(*classes.values())) == len(classes)


def test_merged_transforms_at_depths_that_rounds_do_not_divide():
    rng = np.random.default_rng(5)
    a, b = rng.integers(97, 99, 400, np.uint8), rng.integers(97, 99, 150, np.uint8)
    for depth in (1, 7, 11, 13):
        found = [c for part in repeated_intervals(a, b, depth) for c in part.tolist()]
        strings = [np.resize(np.roll(text, -i), depth).tobytes() for text in (a, b) for i in range(len(text))]
        assert len(set(zip(strings, found))) == len(set(strings)) == len(set(found))


def test_a_transform_takes_few_sorts(monkeypatch):
    sorts, sort = [], bwt._sorted_rows
    monkeypatch.setattr(bwt, "_sorted_rows", lambda keys: sorts.append(len(keys)) or sort(keys))
    text = np.random.default_rng(3).integers(97, 99, 900).astype(np.uint8)
    order, before = bwt.transform(text, 50, 5)
    ring = text.tobytes() * 2
    assert order.tolist() == sorted(range(900), key=lambda k: (ring[k: k + 50], k))
    assert before.tolist() == [int.from_bytes(ring[900 + k - 5: 900 + k] if k < 5 else ring[k - 5: k], "big") for k in order.tolist()]
    assert len(sorts) <= 4


def test_a_block_is_cut_into_stretches_in_little_memory():
    text = np.random.default_rng(4).integers(97, 117, 1 << 20).astype(np.uint8)
    text[-1] = 0xFF
    row = {"ids": np.array([1]).tobytes(), "sizes": np.array([len(text) - 1]).tobytes(), "data": zstandard.compress(text.tobytes())}
    tracemalloc.start()
    block = Block(row, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (block.end - block.start).sum() == len(text) - 50
    assert peak < 24 * len(text)


def test_planted_passages_and_odd_texts(spark):
    rng = random.Random(4)

    def prose(n: int) -> str:
        """Made-up letters for the test."""
        return "".join(rng.choices("abcde éß\n", k=n))

    passages = [prose(n) for n in (40, 49, 50, 51, 90, 300)] + ["x" * 120, "ab" * 80]
    docs: list = [(i, prose(rng.randint(0, 90)) + rng.choice(passages)[rng.randint(0, 9):] + prose(30) + rng.choice(passages)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, passages[5]), (103, passages[5]), (104, passages[5] * 3), (-5, passages[4])]
    check(spark, docs)
    check(spark, [(1, None)])
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(df).collect() == []


def test_whole_table(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    check(spark, [tuple(r) for r in rows])

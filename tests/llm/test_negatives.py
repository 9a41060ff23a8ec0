"""Hard negatives against all products, with ties, odd rows and small blocks."""

from __future__ import annotations

import numpy as np

from curato.llm import negatives
from curato.llm.negatives import hard_negatives


def plain(rows: list[tuple], every: int) -> set[tuple]:
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out |= {tuple(map(int, (ids[a], ids[p], k + 1, ids[i], score[p], score[i]))) for k, i in enumerate(near)}
    return out


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 9)
    rng = np.random.default_rng(8)
    x = rng.integers(-4, 6, (300, 6))
    x[:100] = x[0]  # a third of all rows are equal
    x[150] = 0      # every product is 0
    rows = [(int(i), int(i * i % 4), [int(v) for v in r]) for i, r in enumerate(x)]
    odd = [(None, 1, [1] * 6), (1000, None, [1] * 6), (1010, 1, None), (1020, 1, [1, 2]), (1030, 2, [2, 2])]
    vectors = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>").selectExpr("*", "1 as length", "2 as score")
    got = hard_negatives(vectors, vectors.where("id % 10 = 0")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, 10)


def test_odd_tables(spark):
    rows = [(1, 1, [4, 4]), (2, 1, [4, 3]), (3, 2, [3, 2]), (4, 3, [9, 9])]
    vectors = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    anchor = vectors.where("id = 1")
    assert [tuple(r) for r in hard_negatives(vectors, anchor.union(anchor)).collect()] == [(1, 2, 1, 3, 28, 20)]
    assert len(hard_negatives(vectors.union(vectors.where("id = 3")), anchor).collect()) == 2
    assert hard_negatives(vectors.limit(0), anchor).collect() == [] == hard_negatives(vectors, anchor.limit(0)).collect()
    assert hard_negatives(vectors, vectors.where("id = 4")).collect() == []

"""Exact top-k search by inner product with the threshold algorithm.

For every dimension the vectors are listed by their value there.  Queries read all
lists side by side, best values first, and score the vectors they meet; those of
a block do so together, in one matrix product for each depth.  No vector further
down can score more than the sum of the values just reached, so a query is done
when that bound falls below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Vectors and queries that one task holds at a time, about.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
#: Queries that read the lists together.
_TOGETHER = 256
_NOTHING = np.iinfo(np.int64).min


def threshold_search(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, ascending: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors for each query: (number of the query, place of the vector, score), best first.

    `ids` ascend, and ties go to the smaller one.  Vectors with the id that `own`
    gives for a query don't count.  `ascending` lists, in each column, the places by ascending value.
    """
    n = len(ids)
    # A score and a place as one number, greater for smaller places.
    best = np.full((len(queries), k), _NOTHING)
    searching, met, depth = np.arange(len(queries)), np.zeros(n, bool), max(8, k)
    dimensions = np.arange(vectors.shape[1])
    while len(searching):
        depth = min(depth, n)
        reached = np.zeros(n, bool)
        reached[ascending[:depth]] = reached[ascending[n - depth:]] = True
        new = np.arange(n) if not len(dimensions) else np.flatnonzero(reached & ~met)
        met |= reached
        asked = queries[searching]
        found = (asked @ vectors[new].T).astype(np.int64) * n + (n - 1 - new)
        found[ids[new] == own[searching, None]] = _NOTHING
        best[searching] = np.partition(np.hstack([best[searching], found]), -k, axis=1)[:, -k:]
        if met.all() or not len(dimensions):
            break
        highest, lowest = vectors[ascending[n - depth], dimensions], vectors[ascending[depth - 1], dimensions]
        bound = np.maximum(asked, 0) @ highest + np.minimum(asked, 0) @ lowest
        # Vectors that equal the bound may still win by a smaller id.
        searching = searching[bound >= best[searching].min(axis=1) // n]
        depth *= 4
    best = -np.sort(-best, axis=1)
    query, column = np.nonzero(best != _NOTHING)
    return query, n - 1 - best[query, column] % n, best[query, column] // n


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(vectors) or not len(queries):
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, flat = rows.column("id").to_numpy(), rows.column("vector").combine_chunks().flatten()
        # Sums of these whole numbers stay exact in doubles, for which products are fast.
        return ids, flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)

    (ids, all_vectors), (query_ids, all_queries) = matrix(vectors.sort_by("id")), matrix(queries)
    largest = np.abs(all_vectors).max(initial=0) * np.abs(all_queries).max(initial=0) * all_vectors.shape[1]
    if largest * len(ids) >= 2.0 ** 62 or largest >= 2.0 ** 53:
        raise OverflowError("vector components are too large for exact inner products")
    ascending = np.argsort(all_vectors, axis=0, kind="stable")
    out = []
    for at in range(0, len(query_ids), _TOGETHER):
        own = query_ids[at: at + _TOGETHER]
        query, place, scores = threshold_search(all_queries[at: at + _TOGETHER], own, ids, all_vectors, ascending, k)
        out.append((own[query], ids[place], scores))
    return pa.table({name: np.concatenate(column) for name, column in zip(("query_id", "vec_id", "score"), zip(*out))})


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query: rows (query_id, rank, vec_id, score).

    Both tables have `id` and `vector`, an array of whole numbers (64-bit; their
    products must stay below 2^49, or the search fails).  Ties go to the smaller id.  A vector is no
    answer to the query with its own id.  Queries meet only vectors of their own
    length; with fewer than k of them all are returned.  Rows must have ids and
    vectors without NULLs.  Queries and vectors meet block by block, and only
    the best of each block go on.
    """
    spread = [-(-df.count() // size) or 1 for df, size in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES))]

    def blocks(df: DataFrame, own: str, other: str, count: int, others: int) -> DataFrame:
        return df.select(
            "id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    keys = ["length", "v", "q"]
    near = (
        blocks(vectors, "v", "q", *spread).groupBy(*keys)
        .cogroup(blocks(queries, "q", "v", *reversed(spread)).groupBy(*keys))
        .applyInArrow(lambda a, b: _search(a, b, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

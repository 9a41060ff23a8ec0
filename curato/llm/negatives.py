"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a positive.

Vectors and anchors meet block by block, and each block passes on only what can
still be wanted: its best rows of the anchor's label, then, once the positives are
known, its first rows inside each positive's window of scores.  What remains is
sorted by (anchor, descending score, id) on its way through one shuffle, so a
single pass over an anchor's rows opens a window at each positive and hands out
negatives as they come, without ever holding an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from curato.llm.common import stored

#: Vectors and anchors that one task holds at a time, about.
BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 1024


def _in_blocks(df: DataFrame, own: str, other: str, counts: dict[str, int]) -> DataFrame:
    """Every row in one block of its own table, once for each block of the other."""
    # New names for all columns: both tables may come from the same one.
    return df.select(
        *[F.col(c).alias(c) for c in df.columns], F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(counts[own])).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(counts[other] - 1))).alias(other),
    )


def _scores(vectors: pa.Table, anchors: pa.Table) -> np.ndarray:
    """All inner products, a row for each anchor; exact, since doubles hold whole numbers up to 2^53."""

    def matrix(rows: pa.Table) -> np.ndarray:
        flat = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        wide = flat if len(flat) * float(np.abs(flat).max(initial=0)) ** 2 >= 2.0 ** 53 else flat.astype(np.float64)
        return wide.reshape(len(rows), -1)

    return (matrix(anchors) @ matrix(vectors).T).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """The places of the `most` highest scores, ties by smaller id, as far as `among` allows."""
    places = np.flatnonzero(among)
    if len(places) > most:
        places = places[scores[places] >= np.partition(scores[places], -most)[-most]]
    return places[np.lexsort((ids[places], -scores[places]))[:most]]


def _rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows (anchor, id, score)."""
    if not found:
        return pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "id", "score")})
    anchors = np.repeat([a for a, _, _ in found], [len(ids) for _, ids, _ in found])
    return pa.table({"anchor": anchors, "id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})


def window_of(positive_score: int, low: int, high: int) -> tuple[int, int]:
    """The lowest and highest whole score from `low` to `high` percent of a positive's."""
    return -(-low * positive_score // 100), high * positive_score // 100


def _handed_out(batches: Iterator[pa.RecordBatch], negatives: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """One pass over rows sorted by (anchor, descending score, positives first, id)."""
    anchor, windows = None, []
    for batch in batches:
        out: list[tuple[int, int, int, int, int, int]] = []
        for a, score, negative, row_id in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "negative", "id"))):
            if a != anchor:
                anchor, windows = a, []
            if not negative:
                windows.append([row_id, score, *window_of(score, low, high), 0])
                continue
            for window in windows:
                positive, positive_score, least, most, given = window
                if given < negatives and least <= score <= most:
                    window[4] += 1
                    out.append((a, positive, given + 1, row_id, positive_score, score))
        names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)], names)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels inside the positive's window.

    Both tables have `id`, `label` and `vector`, an array of whole numbers; scores
    are inner products, which must stay below 2^63.  An anchor's positives are the
    `positives` best rows of its label, itself left out; a negative's score lies
    between `low` and `high` percent of the positive's.  Returns (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score), `negatives`
    rows for each pair at most.  Ties go to the smaller id.  Rows with a NULL id,
    label or vector take no part, and anchors meet only vectors of their own
    length.  A repeated anchor counts once; other repeated rows are rows of their
    own.  Empty tables give no rows.
    """
    whole = "id is not null and label is not null and vector is not null"
    vectors, anchors = (df.where(whole).select("id", "label", "vector") for df in (vectors, anchors))
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    counts = {"v": -(-vectors.count() // BLOCK_VECTORS) or 1, "a": -(-anchors.count() // BLOCK_ANCHORS) or 1}

    def nearest(rows: pa.Table, own: pa.Table) -> pa.Table:
        if not len(rows) or not len(own):
            return _rows([])
        ids, found = rows.column("id").to_numpy(), []
        for anchor, scores in zip(own.column("id").to_pylist(), _scores(rows, own)):
            best = _first(scores, ids, ids != anchor, positives)
            found.append((anchor, ids[best], scores[best]))
        return _rows(found)

    def inside(rows: pa.Table, own: pa.Table) -> pa.Table:
        if not len(rows) or not len(own):
            return _rows([])
        ids, labels, found = rows.column("id").to_numpy(), np.array(rows.column("label").to_pylist()), []
        for anchor, label, near, scores in zip(*(own.column(c).to_pylist() for c in ("id", "label", "near")), _scores(rows, own)):
            wanted = np.zeros(len(ids), bool)
            for least, most in {window_of(s, low, high) for s in near}:
                wanted[_first(scores, ids, (labels != label) & (scores >= least) & (scores <= most), negatives)] = True
            found.append((anchor, ids[wanted], scores[wanted]))
        return _rows(found)

    def met(rows: DataFrame, own: DataFrame, keys: list[str], search) -> DataFrame:
        return (
            _in_blocks(rows, "v", "a", counts).groupBy(*keys).cogroup(_in_blocks(own, "a", "v", counts).groupBy(*keys))
            .applyInArrow(search, "anchor long, id long, score long")
        )

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    ranked = met(vectors, anchors, ["length", "label", "v", "a"], nearest).withColumn("place", F.row_number().over(order))
    best = stored(ranked.where(F.col("place") <= positives).drop("place"), "positives")
    near = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("near"))
    others = met(vectors, anchors.join(near, "id"), ["length", "v", "a"], inside)
    both = best.withColumn("negative", F.lit(False)).unionByName(others.withColumn("negative", F.lit(True)))
    return (
        both.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
        .mapInArrow(lambda batches: _handed_out(batches, negatives, low, high),
                    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    )

"""Draw documents so that the drawn ones resemble a target corpus (importance resampling).

Texts are bags of features, the runs of consecutive words, hashed into buckets by
their CRC-32.  A bucket's gain is the logarithm of how much more common it is in
the target than in the corpus; a document's weight is the sum of its features'
gains.  Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, with probabilities that follow the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from curato.llm.common import stored
from curato.llm.crctable import crc32_spans

BUCKETS = 10_000
SEED = 2024
#: Shorter documents are scored, but not drawn.
MIN_WORDS = 20
#: Characters whose features are held at a time, about; a longer text is held alone.
_BLOCK = 1 << 21

_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """A few whole texts at a time, each time with the place of the first."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= _BLOCK or k == len(texts) - 1:
            yield first, [t or "" for t in texts[first: k + 1]]
            first, size = k + 1, 0


def hashed_features(texts: list[str], buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it stands in, and how many words each text has.

    Words are runs of digits, of letters a to z (A-Z count as these) and of all
    characters beyond ASCII; the features are runs of 1 to `longest` words,
    joined by one space.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(encoded).lower() + b"\n", np.uint8)
    inside = _WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in encoded[:-1])])
    of = np.searchsorted(begins, starts, "right") - 1
    if longest > 1:
        # One space after each word, so that runs of words are stretches of the buffer.
        data = np.where(inside, data, np.uint8(32))[inside | np.append(False, inside[:-1])]
        starts = np.cumsum(sizes + 1) - sizes - 1
    ends = starts + sizes
    runs = []
    for n in range(1, longest + 1):
        whole = np.flatnonzero(of[n - 1:] == of[: len(of) - n + 1])
        runs.append((crc32_spans(data, starts[whole], ends[whole + n - 1] - starts[whole]) % buckets, of[whole]))
    found, rows = (np.concatenate(column) for column in zip(*runs))
    return found, rows, np.bincount(of, minlength=len(texts))


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """How many features of all texts fall into each bucket: rows (bucket, n), none for empty buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _blocks(batch.column(0).to_pylist()):
                total += np.bincount(hashed_features(texts, buckets, longest)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": total[filled]})

    return docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in `target` and `corpus` (as `bucket_counts` gives them), rounded down."""
    have, want = np.zeros(buckets), np.zeros(buckets)
    for counts, rows in ((have, corpus.collect()), (want, target.collect())):
        for r in rows:
            counts[r.bucket] = r.n
    all_have, all_want = have.sum() + buckets, want.sum() + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * all_have / ((s + 1) * all_want))) for s, t in zip(have.tolist(), want.tolist())])


def with_weight(docs: DataFrame, gains: np.ndarray, text_col: str = "text", longest: int = 1) -> DataFrame:
    """`docs` with a struct `weighed` (n_features, n_words, weight)."""

    @F.pandas_udf("n_features long, n_words long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            out = np.zeros((len(column), 3), np.int64)
            for first, texts in _blocks(column.tolist()):
                found, rows, words = hashed_features(texts, len(gains), longest)
                # Sums of whole numbers stay exact in doubles up to 2^53.
                sums = np.bincount(rows, gains[found], len(texts))
                out[first: first + len(texts)] = np.column_stack([np.bincount(rows, minlength=len(texts)), words, sums.astype(np.int64)])
            yield pd.DataFrame(out, columns=["n_features", "n_words", "weight"])

    return docs.withColumn("weighed", weigh(text_col))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text",
    buckets: int = BUCKETS, longest: int = 1, seed: int = SEED, min_words: int = MIN_WORDS,
) -> DataFrame:
    """Weigh all documents by their likeness to `target` and draw `percent` of those with at least `min_words` words.

    Both tables have a column `text_col`.  Returns one row per document:
    (`id_col`, n_features, weight, score, rank), all whole numbers; `score` is the
    weight with noise that depends on the seed and the id, `rank` numbers the
    drawn documents from 1 by descending score, ties by smaller id, and is NULL
    for the others.  NULL and empty texts have no features and weight 0.
    Repeated rows are drawn by themselves; NULL ids share their noise and come first among ties.
    An empty target is like any other: it makes common features costly.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, text_col, buckets, longest), buckets)
    id_text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn_at = (F.conv(F.substring(F.sha2(id_text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(
        with_weight(docs.select(F.col(id_col), F.col(text_col)), gains, text_col, longest).select(
            F.col(id_col).alias("id"), "weighed.*", (F.col("weighed.weight") + F.floor(-1000 * F.log(-F.log(drawn_at)))).alias("score"),
        ), "weighed",
    )
    # Rows of equal score and id are told apart by their place in the stored table, so that they can spread over tasks.
    order = [F.desc("score"), F.asc("id"), F.asc("file"), F.asc("row")]
    eligible = scored.where(F.col("n_words") >= min_words).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    ordered = stored(
        eligible.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("id", "n_features", "weight", "score", F.monotonically_increasing_id().alias("place")), "ordered",
    )
    # The upper bits of a place are the task, the lower 33 count its rows.
    task = F.shiftright("place", 33)
    tasks = ordered.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.broadcast(tasks.select("task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"), F.sum("rows").over(Window.partitionBy()).alias("all")))
    rank = F.col("begin") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = ordered.join(begins, task == F.col("task")).select(
        "id", "n_features", "weight", "score", F.when(rank <= F.floor(percent * F.col("all") / 100), rank).alias("rank"),
    )
    rest = scored.where(F.col("n_words") < min_words).select("id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    return ranked.unionAll(rest).withColumnRenamed("id", id_col)

"""Quality classifier for documents: an additive model over counts that a text's bytes, words and lines give."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from curato.llm.additive import AdditiveModel, fit
from curato.llm.common import bounded_sample

#: Labelled documents that the model learns from, at most.
MAX_LABELLED = 20_000

_CLASSES = [
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "#$%&*+=^~@_\\", "|<>{}[]/", "()'\":;-",
]
_BYTE_CLASSES = np.zeros((256, len(_CLASSES) + 1))
for _k, _chars in enumerate(_CLASSES):
    _BYTE_CLASSES[[ord(c) for c in _chars], _k] = 1
_BYTE_CLASSES[128:, -1] = 1


def text_features(text: str | None) -> np.ndarray:
    """What the model sees of a text: byte shares, word lengths and how much repeats.  NULL counts as empty."""
    data = (text or "").encode()
    size = max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BYTE_CLASSES / size
    words, lines = data.split(), data.split(b"\n")
    n, counts = max(1, len(words)), Counter(words)
    most = counts.most_common(1)[0][1] if counts else 0
    pairs = len(set(zip(words, words[1:])))
    return np.array([
        *shares, np.log1p(len(data)), np.log1p(len(words)), len(data) / n, len(counts) / n, most / n, pairs / max(1, n - 1),
        len(set(lines)) / len(lines), len(words) / len(lines), max(map(len, words), default=0),
    ])


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Learn from `labels` (doc_id, quality) and the texts of `docs` (doc_id, text).

    The model learns from a sample of `max_labelled` labelled documents at most;
    the ids of the sample are small enough to send to every task.  Labels that
    are NULL and labels of unknown documents are left out.
    """
    sample = bounded_sample(labels.where("quality is not null and doc_id is not null").select("doc_id", "quality"), "doc_id", max_labelled)

    @F.pandas_udf(ArrayType(DoubleType()))
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", features("text").alias("features")).toPandas().sort_values(["doc_id", "quality"])
    )
    width = len(text_features(""))
    seen = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, width))
    return fit(seen, rows["quality"].to_numpy(float))


def with_quality_score(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the probability that a reader marks the text as good.  Every row gets one, empty texts too."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.stack([text_features(t) for t in texts])))

    return docs.withColumn(score_col, score(text_col))

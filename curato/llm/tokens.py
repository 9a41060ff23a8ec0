"""Encode a corpus to token ids, keep them compressed in files, and read any document back.

A file is a Parquet table of shards.  A shard holds the ids of consecutive
documents as a grammar (see `grammar`):

    first_id, place    its smallest document id; shards are in ascending order of the two
    total              ids in the shard
    doc_ids, sizes     the documents and how many ids each has (64-bit numbers; a NULL id is the smallest of them)
    starts             where each document starts among the symbols, and the end of the last (64-bit)
    vocabulary, width  ids below `vocabulary` are themselves; bytes of a symbol (2 or 4)
    rules, lengths     symbol pairs, and how many ids each expands to (32-bit)
    symbols            the compressed ids

All numbers are little-endian and lie next to one another in binary columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from curato.llm.grammar import Grammar, compress, expand, expansions
from curato.llm.wordcache import encoder

#: Ids after which a shard is closed; with the longest text it bounds a task's memory.
SHARD_IDS = 1 << 21
#: Characters that are encoded at a time, about.
BLOCK_CHARS = 1 << 20
_SHARD = (
    "first_id long, place int, total long, doc_ids binary, sizes binary, starts binary, vocabulary int, width int, "
    "rules binary, lengths binary, symbols binary"
)
_NO_ID = -(1 << 63)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Documents a few at a time: (ids, texts)."""
    for batch in batches:
        ids, texts = batch.column("doc").to_pylist(), batch.column("text")
        filled = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BLOCK_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield ids[a:b], [t or "" for t in texts.slice(a, b - a).to_pylist()]


def _shard(place: int, docs: list, parts: list[np.ndarray], sizes: list[np.ndarray], vocabulary: int) -> pa.RecordBatch:
    size = np.concatenate(sizes)
    g = compress(np.concatenate(parts), np.concatenate([[0], np.cumsum(size)]), vocabulary)
    ids = [_NO_ID if d is None else d for d in docs]
    row = {
        "first_id": ids[0], "place": place, "total": int(size.sum()), "doc_ids": np.array(ids, "<i8").tobytes(),
        "sizes": size.astype("<i8").tobytes(), "starts": g.starts.astype("<i8").tobytes(), "vocabulary": vocabulary,
        "width": g.symbols.dtype.itemsize, "rules": g.rules.tobytes(), "lengths": g.lengths.tobytes(), "symbols": g.symbols.tobytes(),
    }
    types = {"place": pa.int32(), "vocabulary": pa.int32(), "width": pa.int32()}
    return pa.RecordBatch.from_pydict({k: pa.array([v], types.get(k)) for k, v in row.items()})


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text with the tokenizer file `tokenizer` and write the ids to `folder`.

    Each document ends with `end_id`; a NULL text is empty.  Documents are in
    ascending order of their ids, NULL ids first; repeated ids lie side by side.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, place = encoder(tokenizer), 0
        docs: list = []
        parts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        for ids, texts in _blocks(batches):
            found, size = encode.encode(texts)
            docs += ids
            parts.append(np.insert(found, np.cumsum(size), end_id))
            sizes.append(size + 1)
            if sum(map(len, parts)) >= SHARD_IDS:
                yield _shard(place, docs, parts, sizes, encode.vocabulary)
                docs, parts, sizes, place = [], [], [], place + 1
        if docs:
            yield _shard(place, docs, parts, sizes, encode.vocabulary)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).repartitionByRange("doc")
    ordered.sortWithinPartitions("doc").mapInArrow(shards, _SHARD).write.parquet(folder)


def load_shard(row: dict) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """A shard's grammar, its documents' ids and their sizes."""
    kind = np.dtype(f"<u{row['width']}")
    grammar = Grammar(
        row["vocabulary"], np.frombuffer(row["rules"], kind).reshape(-1, 2), np.frombuffer(row["lengths"], "<u4"),
        np.frombuffer(row["symbols"], kind), np.frombuffer(row["starts"], "<i8"),
    )
    return grammar, np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["sizes"], "<i8")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents that `write_tokens` wrote: rows (doc_id, start, n_tokens, ids_crc32, and ids if `with_ids`).

    `start` counts the ids of all documents before it, and `ids_crc32` is the
    CRC-32 of the document's ids as little-endian 32-bit numbers.
    """
    shards = spark.read.schema(_SHARD).parquet(folder)
    before = Window.orderBy("first_id", "place").rowsBetween(Window.unboundedPreceding, -1)
    begins = shards.select("first_id", "place", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("begin"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                grammar, docs, sizes = load_shard(row)
                ids = expand(grammar.symbols, expansions(grammar)).astype("<u4", copy=False)
                ends = np.cumsum(sizes)
                data = memoryview(ids).cast("B")
                out = {
                    "doc_id": pa.array(docs, mask=docs == _NO_ID), "start": pa.array(row["begin"] + ends - sizes), "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * (b - n): 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())], pa.int64()),
                }
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return shards.join(begins, ["first_id", "place"]).mapInArrow(documents, schema)

"""Near-duplicate documents by SimHash fingerprints, found by hashing balls around them.

Two fingerprints that differ in few bits have a common point half-way between
them.  Each fingerprint therefore sends every variant within half the radius to
the bucket of that variant; fingerprints that meet there are candidates, and
their distance is verified.  For an odd radius one side must go a bit further
than the other: two fingerprints at an odd distance differ in parity, so the
even ones take the longer way.  Of three differing bits two lie in the same
half of the fingerprint, so flips of two bits are only needed within a half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from curato.llm.common import stored
from curato.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Variants that one bucket holds, about; it bounds the memory of the task that searches it.
BUCKET_VARIANTS = 1 << 19
_MIX = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the text's word shingles, as an unsigned 64-bit number.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer words than `shingle` is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    starts = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Rows (doc, fp) with each document's fingerprint as a signed long."""

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc"), simhash(text_col).alias("fp"))


def ball(max_distance: int, even: bool) -> np.ndarray:
    """Masks whose flips lead from a fingerprint of the given parity to all its variants; fewest flips first."""
    single = [1 << i for i in range(BITS)]
    masks = [0]
    if max_distance >= 2 or (max_distance == 1 and even):
        masks += single
    if max_distance == 3 and even:
        for half in (single[: BITS // 2], single[BITS // 2:]):
            masks += [a | b for a, b in combinations(half, 2)]
    return np.array(masks, np.uint64)


def _variants(batches: Iterator[pa.RecordBatch], balls: dict[int, np.ndarray], bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, variants, flips): a packed run of variants for each bucket that a block of fingerprints reaches."""
    for batch in batches:
        every = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
        odd = np.bitwise_count(every) & 1
        for parity, masks in balls.items():
            own = every[odd == parity]
            step = max(1, (1 << 21) // len(masks))
            for at in range(0, len(own), step):
                block = own[at: at + step]
                points = (block[:, None] ^ masks[None, :]).ravel()
                flips = np.tile(np.arange(len(masks), dtype=np.uint16), len(block))
                bucket = ((points * _MIX) >> np.uint64(64 - bucket_bits)).astype(np.uint16 if bucket_bits <= 16 else np.uint64)
                order = np.argsort(bucket, kind="stable")
                points, flips, bucket = points[order], flips[order], bucket[order]
                cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(bucket[cuts[:-1]].astype(np.int64)),
                    "variants": pa.array([points[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    "flips": pa.array([flips[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                })


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as (a, b) do, at most one for each node: from the node to its smallest relative."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        before = root.copy()
        for side in (u, v, before[u], before[v]):
            np.minimum.at(root, side, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _meetings(points: np.ndarray, flips: np.ndarray, balls: dict[int, np.ndarray], max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant of a bucket and differ in `max_distance` bits at most.

    At each shared variant everyone links to the fingerprint that needed the fewest
    flips.  Two that took the long way both and are near enough meet again at a
    closer variant, so no pair within the distance stays apart.
    """
    ordered = np.sort(points)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    marks = np.zeros(1 << 20, bool)
    marks[(shared * _MIX) << np.uint64(20) >> np.uint64(44)] = True
    maybe = np.flatnonzero(marks[(points * _MIX) << np.uint64(20) >> np.uint64(44)])
    points, flips = points[maybe], flips[maybe]
    at = np.searchsorted(shared, points)
    real = at < len(shared)
    real[real] = shared[at[real]] == points[real]
    at, points, flips = at[real], points[real], flips[real]
    longest = max(balls.values(), key=len)
    owner = points ^ longest[flips]
    order = np.lexsort((owner, flips, at))
    at, owner = at[order], owner[order]
    hub = owner[np.searchsorted(at, at)]
    near = (np.bitwise_count(owner ^ hub) <= max_distance) & (owner != hub)
    return forest(owner[near], hub[near])


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `prints.fp` within `max_distance` (0 to 3) bits of each other."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    balls = {0: ball(max_distance, True), 1: ball(max_distance, False)}
    expected = prints.count() * sum(map(len, balls.values())) / 2
    bucket_bits = max(4, int(np.ceil(np.log2(max(1.0, expected / BUCKET_VARIANTS)))))

    def search(group: pa.Table) -> pa.Table:
        def packed(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(group.column(name).to_pylist()), kind)

        a, b = _meetings(packed("variants", np.uint64), packed("flips", np.uint16), balls, max_distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        prints.select("fp")
        .mapInArrow(lambda batches: _variants(batches, balls, bucket_bits), "bucket long, variants binary, flips binary")
        .groupBy("bucket").applyInArrow(search, "a long, b long")
    )


def simhash_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Groups of documents whose fingerprints are linked: rows (`id_col`, fingerprint, component_id).

    `fingerprint` is 16 lower-case hex digits; `component_id` is the smallest id
    that chains of links within `max_distance` bits reach, the document's own
    included.  Equal fingerprints are searched once, however many documents
    share them.  NULL and blank texts have fingerprint 0 and link like any other.
    Repeated rows give repeated rows; a NULL id never names a group unless no
    member has an id.  An empty table gives no rows.
    """
    by_doc = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = stored(by_doc.groupBy("fp").agg(F.min("doc").alias("first")), "prints")
    roots = connected_components(near_links(prints, max_distance))
    members = stored(
        prints.join(roots, prints["fp"] == roots["node"], "left")
        .select("fp", "first", F.coalesce("root", "fp").alias("root")),
        "members",
    )
    named = stored(members.groupBy("root").agg(F.min("first").alias("component_id")), "named")
    classes = stored(members.join(named, "root").select("fp", "component_id"), "classes")
    return by_doc.join(classes, "fp").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )

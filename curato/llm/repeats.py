"""Remove passages that an earlier document already holds.

Every byte goes that is part of a `length`-byte string which also starts in a
document with a smaller id.  Equal strings must meet in one task, so strings are
dealt out by an anchor that their own bytes choose: the 16 bytes in them with
the smallest hash.  Neighbouring strings with the same anchor travel together, as
one stretch of text, and only if another document has the anchor too; equal
stretches of a block travel once.  Where stretches with one anchor differ, their
Burrows-Wheeler transforms are merged to see which strings they share.

    blocks    documents packed a few megabytes at a time, written once
    anchors   which anchors of a block does another document have?
    sources   which document is the first to hold each string of a stretch?
    removal   every block removes its bytes and hashes the rest
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from curato.llm.bwt import repeated_intervals
from curato.llm.common import stored

#: Bytes of text in a block and in the strings that one task compares, about.
BLOCK_BYTES = 3 << 20
#: Bytes of stretches whose transforms are merged at a time, about.
COMPARED_BYTES = 1 << 15
#: Bytes that are hashed at a time, so that they stay in the processor's cache.
PART = 1 << 14
ANCHOR = 16
#: Stands between documents; no UTF-8 text holds this byte.
GAP = 0xFF
NO_ID = (1 << 63) - 1

_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the 16 bytes from every place."""
    hashes = _BYTE[data]
    for size in (1, 2, 4, 8):
        hashes = hashes[:-size] * (_ODD ** np.uint64(size)) + hashes[size:]
    return _mix(hashes)


def _names(data: np.ndarray, start: np.ndarray, stop: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A hash of each stretch's bytes and anchor, from sums of byte codes times powers of an odd number.

    Stretches are in ascending order of where they start and stop.
    """
    names = np.empty(len(start), np.uint64)
    most = PART + int((stop - start).max(initial=0)) + 1
    powers = np.cumprod(np.full(most, _ODD), dtype=np.uint64)
    inverse = np.cumprod(np.full(most, np.uint64(pow(int(_ODD), -1, 1 << 64))), dtype=np.uint64)
    cuts = np.searchsorted(start, np.arange(0, len(data) + PART, PART)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            begin = start[a]
            codes = _BYTE[data[begin: stop[b - 1]]]
            codes *= powers[: len(codes)]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(codes, dtype=np.uint64)])
            names[a:b] = (sums[stop[a:b] - begin] - sums[start[a:b] - begin]) * inverse[start[a:b] - begin]
    return _mix(names + _mix(key + (stop - start).astype(np.uint64)))


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of `length` bytes: the first place of each run of strings with one anchor, the anchor's place and its hash."""
    places, window, last = len(data) - length + 1, length - ANCHOR + 1, -1
    found = []
    for begin in range(0, places, PART):
        hashes = _anchor_hashes(data[begin: begin + PART + length - 1])
        least, size = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * size <= window:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if window > size:
            least = np.minimum(least[: size - window], least[window - size:])
        at = (least & _LOW).view(np.int64)
        new = np.append(at[0] + begin != last, at[1:] != at[:-1])
        last, first = at[-1] + begin, np.flatnonzero(new)
        found.append((first + begin, at[first] + begin, hashes[at[first]]))
    first, anchor, key = map(np.concatenate, zip(*found))
    return first, anchor, key


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    return (key >> np.uint64(33)) % np.uint64(buckets)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, ids, sizes, data); the data are the texts, with a gap after each."""
    number = TaskContext.get().partitionId() << 32
    ids: list[int] = []
    texts: list[bytes] = []
    filled = 0

    def block() -> pa.RecordBatch:
        data = zstandard.compress(b"".join(t + b"\xff" for t in texts), 3)
        return pa.RecordBatch.from_pydict({
            "block": [number], "ids": [np.array(ids, np.int64).tobytes()], "sizes": [np.array([len(t) for t in texts], np.int64).tobytes()],
            "data": pa.array([data], pa.binary()), "bytes": [filled],
        })

    for batch in batches:
        for doc, text in zip(batch.column("doc"), batch.column("text")):
            ids.append(NO_ID if (doc := doc.as_py()) is None else doc)
            texts.append((text.as_py() or "").encode())
            filled += len(texts[-1]) + 1
            if filled >= BLOCK_BYTES:
                yield block()
                number, ids, texts, filled = number + 1, [], [], 0
    if ids:
        yield block()


class Block:
    """A block's documents, and its stretches: places `start` to `end` begin strings that share the anchor `key`."""

    def __init__(self, row: dict, length: int) -> None:
        self.ids, self.sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
        n = len(self.data)
        self.start = self.end = self.doc = np.zeros(0, np.int64)
        self.key = self.name = np.zeros(0, np.uint64)
        if n < length:
            return
        first, anchor, key = _anchors(self.data, length)
        # Stretches also end where strings would reach into the next document.
        ends, places = np.cumsum(self.sizes + 1) - 1, n - length + 1
        start = np.sort(np.concatenate([first, np.maximum(ends - length + 1, 0), ends + 1]))
        start = start[np.append(True, start[1:] != start[:-1]) & (start < places)]
        doc = np.searchsorted(ends, start)
        real = ends[doc] >= start + length
        run = np.searchsorted(first, start[real], "right") - 1
        self.start, self.end = start[real], np.append(start[1:], places)[real]
        self.anchor, self.key, self.doc = anchor[run] - self.start, key[run], self.ids[doc[real]]
        self.name = _names(self.data, self.start, self.end + length - 1, self.key)


def _dealt(key: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that brings the keys of each bucket together, and (bucket, from, to) in that order."""
    bucket = _bucket(key, buckets)
    order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
    bucket = bucket[order]
    cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
    return order, [(int(bucket[a]), a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _owner(table: pa.Table, name: str, width: int) -> np.ndarray:
    """For every item of the packed column, the row it comes from."""
    return np.repeat(np.arange(len(table)), [len(x.as_py()) // width for x in table.column(name)])


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by the columns, the first one leading, and where in it each group of equal values starts."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    return order, np.flatnonzero(new)


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for `size[0]` numbers, then the same for the next."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def first_holders(texts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For every string of `length` bytes in the stretches `texts`, the smallest of `docs` whose stretch holds it, one after the other."""
    starts = np.cumsum(sizes) - sizes
    places = sizes - length + 1
    half = np.arange(len(sizes)) % 2
    parts, classes = [], []
    for side in (0, 1):
        own = half == side
        size = sizes[own] + 1
        text = np.full(int(size.sum()), GAP, np.uint8)
        at = np.cumsum(size) - size
        text[_spread(at, sizes[own])] = texts[_spread(starts[own], sizes[own])]
        parts.append(text)
        classes.append(_spread(at, places[own]))
    found = repeated_intervals(*parts, length)
    out = np.zeros(int(places.sum()), np.int64)
    string = np.cumsum(places) - places
    number = np.zeros(len(out), np.int64)
    for side in (0, 1):
        own = half == side
        number[_spread(string[own], places[own])] = found[side][classes[side]]
    holder = np.repeat(docs, places)
    least = np.full(int(number.max()) + 1, NO_ID)
    np.minimum.at(least, number, holder)
    out[:] = least[number]
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """What is left of every document without the passages of earlier ones.

    Returns rows (`id_col`, n_bytes, n_removed, n_spans, kept): the text's UTF-8
    bytes, how many go, in how many runs, and the bytes that stay.  Strings are
    judged on the texts as given, not on what is left of them, and never reach
    from one text into another.  `length` is a number from 16 up.  NULL texts are empty.  Documents with the same
    id don't remove from each other; those with a NULL id come after all others.
    """
    blocks = stored(
        docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
        .mapInArrow(_pack, "block long, ids binary, sizes binary, data binary, bytes long"), "blocks",
    )
    total = blocks.agg(F.sum("bytes")).first()[0] or 1
    buckets = max(8, -(-total // BLOCK_BYTES))
    packed = blocks.drop("bytes")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, length)
            if not len(block.key):
                continue
            order, first = _groups(block.key)
            doc = block.doc[order]
            key, several = block.key[order][first], np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
            order, parts = _dealt(key, buckets)
            key, several = key[order], several[order]
            yield pa.RecordBatch.from_pydict({
                "bucket": [p[0] for p in parts], "block": [row["block"]] * len(parts),
                "keys": [key[a:b].astype(np.uint32).tobytes() for _, a, b in parts], "several": [several[a:b].tobytes() for _, a, b in parts],
            })

    def shared(table: pa.Table) -> pa.Table:
        # Within a bucket half of a key tells anchors apart well enough; a mix-up only sends a stretch in vain.
        key, several, owner = _joined(table, "keys", np.uint32), _joined(table, "several", bool), _owner(table, "keys", 4)
        order, first = _groups(key)
        count = np.diff(np.append(first, len(order)))
        common = (count > 1) | np.logical_or.reduceat(several[order], first)
        back = np.zeros(len(key), bool)
        back[order] = np.repeat(common, count)
        ends = np.searchsorted(owner, np.arange(len(table) + 1))
        keys = [key[a:b][back[a:b]].tobytes() for a, b in zip(ends, ends[1:])]
        return pa.table({"bucket": table.column("bucket"), "block": table.column("block"), "keys": pa.array(keys, pa.binary())})

    common = (
        packed.mapInArrow(anchors, "bucket long, block long, keys binary, several binary")
        .groupBy("bucket").applyInArrow(shared, "bucket long, block long, keys binary")
    )

    def stretches(block_rows: pa.Table, keys: pa.Table) -> pa.Table:
        out: dict[str, list] = {c: [] for c in ("bucket", "block", "anchors", "docs", "sizes", "texts")}
        known = np.array(keys.column("bucket").to_pylist(), np.uint64)[_owner(keys, "keys", 4)] << np.uint64(32)
        known = np.sort(known | _joined(keys, "keys", np.uint32))
        for row in block_rows.to_pylist():
            block = Block(row, length)
            if not len(known) or not len(block.key):
                continue
            wanted = (_bucket(block.key, buckets) << np.uint64(32)) | (block.key & _LOW)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            mine = np.flatnonzero(known[at] == wanted)
            order, first = _groups(block.name[mine])
            mine = mine[order]
            docs = np.minimum.reduceat(block.doc[mine], first)
            mine = mine[first]
            order, parts = _dealt(block.key[mine], buckets)
            mine, docs = mine[order], docs[order]
            sizes = block.end[mine] - block.start[mine] + length - 1
            for bucket, a, b in parts:
                text = block.data[_spread(block.start[mine[a:b]], sizes[a:b])]
                for c, v in zip(out, (bucket, row["block"], block.anchor[mine[a:b]].astype(np.uint16).tobytes(), docs[a:b].tobytes(),
                                      sizes[a:b].astype(np.uint16).tobytes(), zstandard.compress(text.tobytes(), 3))):
                    out[c].append(v)
        kinds = [pa.int64()] * 2 + [pa.binary()] * 4
        return pa.table({c: pa.array(v, k) for (c, v), k in zip(out.items(), kinds)})

    def sources(table: pa.Table) -> pa.Table:
        doc, owner = _joined(table, "docs", np.int64), _owner(table, "docs", 8)
        size = _joined(table, "sizes", np.uint16).astype(np.int64)
        text = np.frombuffer(b"".join(zstandard.decompress(t) for t in table.column("texts").to_pylist()), np.uint8)
        starts = np.cumsum(size) - size
        key = _anchor_hashes(text[_spread(starts + _joined(table, "anchors", np.uint16), np.full(len(starts), ANCHOR))])[::ANCHOR]
        name = _names(text, starts, starts + size, key)
        order, first = _groups(key, name)
        count = np.diff(np.append(first, len(order)))
        least, one = np.minimum.reduceat(doc[order], first), order[first]
        # Stretches whose anchor has no other stretch hold the same strings everywhere; the others are compared.
        new = np.ones(len(one), bool)
        new[1:] = key[one][1:] != key[one][:-1]
        mixed = np.repeat(np.diff(np.append(np.flatnonzero(new), len(one))) > 1, np.diff(np.append(np.flatnonzero(new), len(one))))
        places = size[one] - length + 1
        holder = np.repeat(least, places)
        string = np.cumsum(places) - places
        if mixed.any():
            some, docs = one[mixed], least[mixed]
            # Stretches with different anchors share no string, so they are compared a few anchors at a time, which suits the processor's cache.
            lead = np.flatnonzero(np.append(True, key[some][1:] != key[some][:-1]))
            part = np.repeat((np.cumsum(size[some])[lead] // COMPARED_BYTES), np.diff(np.append(lead, len(some))))
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(some)]
            holder[_spread(string[mixed], places[mixed])] = np.concatenate([
                first_holders(text[_spread(starts[s], size[s])], size[s], docs[a:b], length) for a, b in zip(cuts, cuts[1:]) for s in [some[a:b]]
            ])
        # Per stretch, where the first holder changes from one string to the next.
        change = np.ones(len(holder), bool)
        change[1:] = holder[1:] != holder[:-1]
        change[string] = True
        at = np.flatnonzero(change)
        stretch = np.repeat(np.arange(len(one)), places)[at]
        offset, holder = (at - string[stretch]).astype(np.int32), holder[at]
        begin = np.searchsorted(stretch, np.arange(len(one)))
        number = np.diff(np.append(begin, len(stretch)))
        of = np.zeros(len(name), np.int64)
        of[order] = np.repeat(np.arange(len(one)), count)
        out, ends = [], np.searchsorted(owner, np.arange(len(table) + 1))
        for a, b in zip(ends, ends[1:]):
            own = slice(a, b)
            u = of[own]
            pick = _spread(begin[u], number[u])
            out.append((np.repeat(name[own], number[u]).tobytes(), offset[pick].tobytes(), holder[pick].tobytes()))
        return pa.table({"block": table.column("block"), **{c: pa.array(v, pa.binary()) for c, v in zip(("names", "offsets", "holders"), zip(*out))}})

    holders = (
        packed.groupBy("block").cogroup(common.groupBy("block"))
        .applyInArrow(stretches, "bucket long, block long, anchors binary, docs binary, sizes binary, texts binary")
        .groupBy("bucket").applyInArrow(sources, "block long, names binary, offsets binary, holders binary")
    )

    def removal(block_rows: pa.Table, found: pa.Table) -> pa.Table:
        tables = []
        for row in block_rows.to_pylist():
            block = Block(row, length)
            gone = np.zeros(len(block.data) + 1, np.int32)
            name = _joined(found, "names", np.uint64)
            if len(name) and len(block.name):
                offset, holder = _joined(found, "offsets", np.int32), _joined(found, "holders", np.int64)
                order = np.lexsort((offset, name))
                name, offset, holder = name[order], offset[order], holder[order]
                low, high = np.searchsorted(name, block.name), np.searchsorted(name, block.name, "right")
                entry, run = _spread(low, high - low), np.repeat(np.arange(len(low)), high - low)
                start = block.start[run] + offset[entry]
                end = np.append(start[1:], 0)
                last = np.append(run[1:] != run[:-1], True)[: len(run)]
                end[last] = block.end[run[last]]
                take = holder[entry] < block.doc[run]
                np.add.at(gone, start[take], 1)
                np.add.at(gone, end[take] + length - 1, -1)
            gone = np.cumsum(gone[:-1]) > 0
            starts = np.cumsum(block.sizes + 1) - block.sizes - 1
            edge = gone & ~np.append(False, gone[:-1])
            keep = block.data[~gone]
            removed = np.add.reduceat(gone, starts, dtype=np.int64)
            ends = np.cumsum(block.sizes + 1 - removed)
            tables.append(pa.table({
                id_col: pa.array(block.ids, mask=block.ids == NO_ID), "n_bytes": block.sizes, "n_removed": removed,
                "n_spans": np.add.reduceat(edge, starts, dtype=np.int64),
                "kept": pa.array([keep[a: b - 1].tobytes() for a, b in zip((ends - block.sizes - 1 + removed).tolist(), ends.tolist())], pa.binary()),
            }))
        return pa.concat_tables(tables)

    return packed.groupBy("block").cogroup(holders.groupBy("block")).applyInArrow(
        removal, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary"
    )

"""Merge Burrows-Wheeler transforms and find what their texts repeat, without sorting the suffixes of both texts anew.

The transform of a text lists, in the order of its suffixes, the byte before
each; here it is the several bytes before each, which saves rounds.  Two
transforms are merged by refining how their rows interleave: sorting the rows of
one round by their bytes, ties kept, puts them in the order of that many more leading
bytes.  The same rounds tell which neighbours share those bytes, so in the end rows
with the same first `depth` bytes form an interval, whichever text they come from.
"""

from __future__ import annotations

import numpy as np

_BYTE = np.uint64(8)


def round_bytes(rows: int) -> int:
    """Bytes that a round can sort by: with the row's number they fill 64 bits."""
    return (64 - rows.bit_length()) // 8


def _sorted_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of `keys`, and the keys in that order; sorting keys and places as one number is much faster than `argsort`."""
    bits = np.uint64(len(keys).bit_length())
    packed = (keys << bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << int(bits)) - 1)).view(np.int64), packed >> bits


def transform(text: np.ndarray, depth: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of `text` (read as a ring) in the order of the `depth` bytes from there, and the `width` bytes before each as a number."""
    n = len(text)
    ring = np.concatenate([text, np.resize(text, 2 * width)])
    codes = np.zeros(n + width, np.uint64)
    for k in range(width):
        codes = (codes << _BYTE) | ring[k: k + len(codes)]
    known = min(width, depth)
    order, keys = _sorted_rows(codes[:n] >> np.uint64(8 * (width - known)))
    bits = n.bit_length()
    # Ranks by the first `known` bytes, those from several places side by side, give the order by as many times more bytes.
    several = max(2, (64 - bits) // bits)
    while known < depth:
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]), dtype=np.uint64)
        reach = min(depth, several * known)
        ranks = [np.roll(rank, -min(at, reach - known)) for at in range(0, reach, known)]
        if (len(ranks) + 1) * bits <= 64:
            packed = ranks[0]
            for more in ranks[1:]:
                packed = (packed << np.uint64(bits)) | more
            order, keys = _sorted_rows(packed)
        else:
            order = np.lexsort(ranks[::-1])
            keys = np.cumsum(np.append(False, np.any([r[order][1:] != r[order][:-1] for r in ranks], axis=0)))
        known = reach
    return order, codes[(order - width) % n]


def merge(first: np.ndarray, second: np.ndarray, depth: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """How the rows of two transforms interleave: for every merged row, whether it comes from the second one, and its interval.

    Rows of one interval start with the same `depth` bytes.  Each round splits the
    intervals of the round before: rows stay together if the bytes that it puts
    in front are equal and what follows those was in one interval.
    """
    n = len(first) + len(second)
    from_second = np.arange(n) >= len(first)
    interval = np.zeros(n, np.int64)
    before = np.empty(n, np.uint64)
    new = np.zeros(n, bool)
    for left in range(depth, 0, -width):
        before[~from_second], before[from_second] = first, second
        order, keys = _sorted_rows(before & np.uint64((1 << 8 * min(width, left)) - 1))
        from_second, interval = from_second[order], interval[order]
        np.not_equal(interval[1:], interval[:-1], out=new[1:])
        new[1:] |= keys[1:] != keys[:-1]
        np.cumsum(new, out=interval)
    return from_second, interval


def repeated_intervals(first: np.ndarray, second: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every place of the two texts, the number of the class of places that continue with the same `depth` bytes.

    A class is an interval of merged rows.
    """
    if not len(first) or not len(second):
        raise ValueError("both texts must have bytes")
    width = round_bytes(len(first) + len(second))
    (order_a, bwt_a), (order_b, bwt_b) = transform(first, depth, width), transform(second, depth, width)
    from_second, interval = merge(bwt_a, bwt_b, depth, width)
    numbers = np.empty(len(first), np.int64), np.empty(len(second), np.int64)
    numbers[0][order_a], numbers[1][order_b] = interval[~from_second], interval[from_second]
    return numbers

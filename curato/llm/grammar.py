"""Re-Pair grammar compression of id sequences, with access to any stretch of them.

Round by round, the most frequent pairs of neighbouring symbols become new
symbols, each defined by a rule.  A rule's expansion length is kept with it, so
a reader finds the symbols behind any range of ids without expanding the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Pairs that are looked up at a time, so that they stay in the processor's cache.
PART = 1 << 16


def _slot(pairs: np.ndarray) -> np.ndarray:
    """A 20-bit hash of each pair."""
    if pairs.dtype == np.uint32:
        return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(12)
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


@dataclass
class Grammar:
    """`symbols` below `first_rule` stand for themselves; symbol `first_rule + k` expands to the pair `rules[k]`."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    #: Where each sequence starts in `symbols`, and the end of the last.
    starts: np.ndarray


def _frequent_pairs(ordered: np.ndarray, least: int, most: int) -> np.ndarray:
    """The most frequent of the sorted values `ordered`, at most `most` of them, each seen `least` times or more."""
    # A value that is still the same `least - 1` places on is seen often enough.
    often = ordered[: 1 - least][ordered[least - 1:] == ordered[: 1 - least]] if least > 1 else ordered
    cuts = np.flatnonzero(np.concatenate([[True], often[1:] != often[:-1]])) if len(often) else np.zeros(0, np.int64)
    if len(cuts) > most:
        cuts = cuts[np.argsort(-np.diff(np.append(cuts, len(often))), kind="stable")[:most]]
    return often[cuts]


def compress(ids: np.ndarray, starts: np.ndarray, first_rule: int, rounds: int = 12, least: int = 16) -> Grammar:
    """Compress the sequences that lie one after the other in `ids` and begin at `starts` (which ends with len(ids)).

    Ends when no pair is seen `least` times any more, no symbol is free for another
    rule, or after `rounds` rounds.  Pairs never reach from one sequence into the next.  Symbols are 16-bit
    numbers while the ids leave room for rules there, else 32-bit ones.
    """
    wide = np.uint16 if first_rule < (1 << 16) else np.uint32
    room = np.iinfo(wide).max + 1 - first_rule
    half = np.dtype(wide).itemsize * 8
    code = np.uint32 if wide is np.uint16 else np.uint64
    symbols, rules = ids.astype(wide), np.zeros((0, 2), wide)
    lengths = np.zeros(0, np.uint32)
    filled = np.diff(starts) > 0
    begins = np.asarray(starts[:-1])[filled]
    for _ in range(rounds):
        if len(symbols) < 2 or len(rules) >= room:
            break
        pairs = symbols[:-1].astype(code)
        pairs <<= code(half)
        pairs |= symbols[1:]
        # No rule has the highest number yet, so this pair stands for none; it sorts last.
        pairs[begins[1:] - 1] = np.iinfo(code).max
        ordered = np.sort(pairs)
        chosen = _frequent_pairs(ordered[: len(pairs) - len(begins[1:])], least, min(room - len(rules), max(256, room // 4)))
        if not len(chosen):
            break
        # A pair's place in a small table; of pairs that share a place the most frequent one is kept.
        slots = np.zeros(1 << 20, np.int16 if len(chosen) < 1 << 15 else np.int32)
        place = _slot(chosen)
        slots[place[::-1]] = np.arange(len(chosen), 0, -1)
        at, rank = [], []
        for begin in range(0, len(pairs), PART):
            part = pairs[begin: begin + PART]
            found = slots[_slot(part)]
            here = np.flatnonzero(found)
            found = found[here].astype(np.int64) - 1
            same = chosen[found] == part[here]
            at.append(here[same] + begin)
            rank.append(found[same])
        at, rank = np.concatenate(at), np.concatenate(rank)
        # Of overlapping pairs in a row, every other one is replaced, from the left.
        run = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1] + 1])) if len(at) else at
        nth = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at, rank = at[nth % 2 == 0], rank[nth % 2 == 0]
        seen = np.bincount(rank, minlength=len(chosen)) > 0
        used, rank = np.flatnonzero(seen), (np.cumsum(seen) - 1)[rank]
        symbols[at] = (first_rule + len(rules) + rank).astype(wide)
        added = np.stack([chosen[used] >> code(half), chosen[used] & code((1 << half) - 1)], 1).astype(wide)
        # An id has length 1; the table's first entry stands for all of them.
        sizes = np.append(np.uint32(1), lengths)[np.maximum(added.astype(np.int64) - first_rule + 1, 0)]
        rules, lengths = np.concatenate([rules, added]), np.concatenate([lengths, sizes.sum(1, dtype=np.uint32)])
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        begins = begins - np.searchsorted(at, begins)
    at = np.full(len(starts), len(symbols), np.int64)
    at[:-1][filled] = begins
    # An empty sequence starts where the next one does.
    at = np.minimum.accumulate(at[::-1])[::-1]
    return Grammar(first_rule, rules, lengths, symbols, at)


def expansions(grammar: Grammar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All that symbols expand to, one after the other: the ids, and where each symbol's begin and how many they are."""
    sizes = np.concatenate([np.ones(grammar.first_rule, np.int64), grammar.lengths])
    starts = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.uint32)
    ids[: grammar.first_rule] = np.arange(grammar.first_rule)
    for k, (left, right) in enumerate(grammar.rules.tolist()):
        at = starts[grammar.first_rule + k]
        for part in (left, right):
            ids[at: at + sizes[part]] = ids[starts[part]: starts[part] + sizes[part]]
            at += sizes[part]
    return ids, starts, sizes


def expand(symbols: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids that `symbols` stand for, looked up in the table that `expansions` makes."""
    ids, starts, sizes = table
    size = sizes[symbols]
    ends = np.cumsum(size)
    return ids[np.repeat(starts[symbols] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def read_range(grammar: Grammar, table: tuple[np.ndarray, np.ndarray, np.ndarray], sequence: int, start: int, end: int) -> np.ndarray:
    """Ids `start` to `end` of one sequence, expanding only the symbols that cover them."""
    own = grammar.symbols[grammar.starts[sequence]: grammar.starts[sequence + 1]]
    ends = np.cumsum(table[2][own])
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(own[a:b], table)[max(0, start - skipped): max(0, end - skipped)]

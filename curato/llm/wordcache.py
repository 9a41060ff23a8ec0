"""Encode texts with a word-based tokenizer, each distinct word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that a Python worker remembers, at most; beyond that it starts afresh.
MAX_PIECES = 1_500_000


_ALNUM = np.array([chr(i).isalnum() for i in range(256)])
_MARK = np.array([chr(i) in ",." for i in range(256)])


def _spaced(text: str) -> str:
    """The text with spaces between pieces that no id joins; few distinct ones, if the text is in Latin letters.

    There small letters stand for capitals, and a comma or full stop between a
    word and a space is a piece of its own.
    """
    text = text.replace("\n", " ")
    try:
        data = np.frombuffer(text.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        return text
    text = text.lower()
    if _ALNUM[data[:-2][_MARK[data[1:-1]] & (data[2:] == 32)]].all():
        text = text.replace(", ", " , ").replace(". ", " . ")
    return text


#: The small letters of Latin-1; words of these alone are plain.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c == c.lower())
_PLAIN = re.compile(f"[{_LETTERS}]+").fullmatch


class CachedEncoder:
    """The ids of whole texts, for tokenizers that drop white space and never join what it separates.

    Such a tokenizer gives a text the ids of its space-separated pieces, one
    after the other.  Pieces recur, so their ids are kept.  Whether the tokenizer
    is of this kind is tried out when it is loaded; for others every text is
    encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        tried = "The End, a\n\nb c's  it's 12. ÉCOUTE, X."
        self.by_piece = self._plain([tried])[0] == sum(self._plain(_spaced(tried).split(" ")), [])
        names = self.tokenizer.get_vocab()
        # What the model sees of a plain word is its letters, one by one, as the tokenizer prepares them.  Tried with made-up words.
        self.model, before = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.letters = {ord(c): "".join(x for x, _ in before.pre_tokenize_str(c)) for c in _LETTERS} if before else {}
        known = sorted(w for name in names if _PLAIN(w := name.removesuffix("</w>")) and w.isascii())[::16]
        words = known + [a + c + b for a, b, c in zip(known, reversed(known), cycle(_LETTERS))]
        sizes, ids = self._modelled(words)
        found = self._plain(words)
        self.by_model = ids == sum(found, []) and sizes == list(map(len, found))
        self.forget()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _modelled(self, words: list[str]) -> tuple[list[int], list[int]]:
        """How many ids each plain word has, and the ids of all, straight from the model."""
        sizes: list[int] = []
        ids: list[int] = []
        for word in words:
            found = self.model.tokenize(word if word.isascii() else word.translate(self.letters))
            sizes.append(len(found))
            ids += [t.id for t in found]
        return sizes, ids

    def forget(self) -> None:
        self.place: dict[str, int] = {"": 0}
        self.size, self.used = np.zeros(1 << 16, np.int64), 1
        self.start = np.zeros(1 << 16, np.int64)
        self.store, self.filled = np.zeros(1 << 18, np.uint32), 0

    def _keep(self, pieces: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        while self.used + len(pieces) > len(self.size):
            self.size, self.start = (np.concatenate([x, np.zeros_like(x)]) for x in (self.size, self.start))
        while self.filled + len(ids) > len(self.store):
            self.store = np.concatenate([self.store, np.zeros_like(self.store)])
        self.place.update(zip(pieces, range(self.used, self.used + len(pieces))))
        now = slice(self.used, self.used + len(pieces))
        self.size[now], self.start[now] = sizes, self.filled + np.cumsum(sizes) - sizes
        self.store[self.filled: self.filled + len(ids)] = ids
        self.used, self.filled = now.stop, self.filled + len(ids)

    def _learn(self, pieces: list[str]) -> None:
        """Plain words go straight to the model; others are encoded many at a time, and the places of their ids in the text tell them apart."""
        if self.by_model:
            plain = list(filter(_PLAIN, pieces))
            sizes, ids = self._modelled(plain)
            self._keep(plain, np.array(sizes, np.int64), np.array(ids, np.uint32))
            pieces = [p for p in pieces if p not in self.place]
        for at in range(0, len(pieces), 4096):
            some = pieces[at: at + 4096]
            found = self.tokenizer.encode_batch([" ".join(some)], add_special_tokens=False)[0]
            ends = np.cumsum([len(p) + 1 for p in some])
            starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            self._keep(some, np.diff(np.searchsorted(starts, ends), prepend=0), np.array(found.ids, np.uint32))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        if not self.by_piece:
            ids = self._plain(texts)
            return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)
        if self.used > MAX_PIECES:
            self.forget()
        split = pc.split_pattern(pa.array([_spaced(t) for t in texts], pa.large_string()), " ")
        pieces = split.flatten().dictionary_encode()
        names = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = np.fromiter(map(self.place.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(place < 0)
        if len(new):
            unknown = [names[k] for k in new.tolist()]
            self._learn(unknown)
            place[new] = [self.place[p] for p in unknown]
        # The ids of the distinct pieces side by side, as bytes, of which each piece then takes its own.
        size = self.size[place]
        ends = np.cumsum(size)
        own = self.store[np.repeat(self.start[place] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        table = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(4 * np.append(0, ends)), pa.py_buffer(own)])
        taken = table.take(pieces.indices)
        until = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1] // 4
        ids = np.frombuffer(taken.buffers()[2], np.uint32)[: until[-1]]
        return ids, np.diff(until[split.offsets.to_numpy()])


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return CachedEncoder(path)

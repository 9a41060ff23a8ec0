"""CRC-32 of many short stretches of a buffer at once, from a table of positions.

Without its fixed start and end values a CRC is linear: it is the XOR of what each
byte contributes, which depends only on the byte and on its distance from the end
of the stretch.  A table of these contributions turns checksums into one lookup
for each byte and one XOR over each stretch; the start and end values add a
constant that depends on the length alone.  Stretches longer than the table are cut
into blocks, counted from their ends, and neighbouring blocks are folded together.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Distances that the table holds, and so the bytes of a block.
BLOCK = 64
_POLYNOMIAL = 0xEDB88320
#: Bytes whose positions are held at a time, about.
_AT_ONCE = 1 << 20


def _next_zero(state: np.ndarray) -> np.ndarray:
    """The states after one more zero byte."""
    for _ in range(8):
        state = (state >> np.uint32(1)) ^ np.where(state & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return state


def _position_table() -> np.ndarray:
    rows = [_next_zero(np.arange(256, dtype=np.uint32))]
    while len(rows) < BLOCK:
        rows.append(_next_zero(rows[-1]))
    return np.stack(rows)


#: What a byte (column) contributes when so many bytes (row) follow it.
POSITIONS = _position_table()


def _moved(states: np.ndarray, table: np.ndarray) -> np.ndarray:
    """States after the zero bytes that `table` stands for; it has a row for each byte of a state."""
    parts = [table[k][(states >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def _linear(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The checksums without start and end values."""
    ends = np.cumsum(lengths)
    place = np.arange(ends[-1])
    left = np.repeat(ends, lengths) - 1 - place
    values = POSITIONS.ravel()[(left % BLOCK) * 256 + data[np.repeat(starts - ends + lengths, lengths) + place]]
    blocks = -(-lengths // BLOCK)
    if blocks.max() == 1:
        return np.bitwise_xor.reduceat(values, ends - lengths)
    first = left % BLOCK == BLOCK - 1
    first[ends - lengths] = True
    states = np.bitwise_xor.reduceat(values, np.flatnonzero(first))
    owner, behind = np.repeat(np.arange(len(lengths)), blocks), left[first] // BLOCK
    # A state of four bytes acts like four more bytes at the start of what follows.
    table = POSITIONS[BLOCK - 1: BLOCK - 5: -1]
    while len(states) > len(lengths):
        states = np.where(behind & 1, _moved(states, table), states)
        behind >>= 1
        heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (behind[1:] != behind[:-1])))
        states, owner, behind = np.bitwise_xor.reduceat(states, heads), owner[heads], behind[heads]
        table = np.stack([_moved(row, table) for row in table])
    return states


def crc32_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of `data[start: start + length]` for each start and length; spans may overlap and be empty."""
    out = np.zeros(len(starts), np.uint32)
    sizes, at = np.unique(lengths, return_inverse=True)
    constants = np.array([zlib.crc32(bytes(int(n))) for n in sizes], np.uint32)
    filled = np.flatnonzero(lengths)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths[filled]) // _AT_ONCE)) + 1
    for some in np.split(filled, cuts):
        if len(some):
            out[some] = _linear(data, starts[some], lengths[some])
    return out ^ constants[at] if len(starts) else out

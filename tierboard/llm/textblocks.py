"""Whole texts of an Arrow batch as word and word-sequence hashes, a block at a time.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D.  Texts are hashed as UTF-8 bytes with array operations, a few
hundred kilobytes at once, so a task's memory follows ``BLOCK_BYTES`` (or its longest
text), not its partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
LONG_WORD = 512

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; grown by doubling and kept."""
    table = _powers.get(base, np.ones(1, np.uint64))
    while len(table) < n:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:n]


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data - np.uint8(9)) < 5)


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other bytes as they are."""
    return data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)


def _spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _is_space(data)
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``, a block at a time."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        if int(ends[to - 1]) - low <= 2 * BLOCK_BYTES:
            part = data[low:int(ends[to - 1])]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(part)), out=sums[1:])
            s, e = starts[at:to] - low, ends[at:to] - low
            back = _power_table(_BASE_INVERSE, len(part) + 1)
            out[at:to] = mix((sums[e] - sums[s]) * back[s] + (e - s).astype(np.uint64))
        at = to
    for i in np.flatnonzero(ends - starts >= LONG_WORD):  # such sums could be made to collide
        word = data[starts[i]:ends[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


def sequence_hashes(words: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """A hash of every ``n`` consecutive entries of ``words`` (``len(words) - n + 1`` values)."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    base = (0xC2B2AE3D27D4EB4F * (2 * seed + 1)) % (1 << 64) | 1
    total, covered, done = None, 0, len(words) - n + 1
    run, width = mix(words + np.uint64(seed)), 1
    while True:  # runs of 1, 2, 4, ... words make up n
        if n & width:
            part = run[covered:covered + done]
            total = part.copy() if total is None else total * np.uint64(pow(base, width, 1 << 64)) + part
            covered += width
        if covered == n:
            return mix(total)
        run = run[:-width] * np.uint64(pow(base, width, 1 << 64)) + run[width:]
        width *= 2


@dataclass
class Block:
    """Some rows of a batch: row i has bytes ``bounds[i]`` and words ``first[i]`` up to the next."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Row (within the block) and first word of each run of ``n`` words inside one text."""
        row = np.repeat(np.arange(len(self.first) - 1), self.counts())
        at = np.arange(max(0, len(row) - n + 1))
        at = at[row[:len(at)] == row[n - 1:]] if len(at) else at
        return row[at], at


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), at


def blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Block]:
    """Cut a text column into blocks of about ``BLOCK_BYTES``; a text is never cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, at = text_bytes(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        part = data[at[row]:at[to]]
        if lower:
            part = lowered(part)
        bounds = at[row:to + 1] - at[row]
        starts, ends = _spans(part)
        inner = bounds[1:-1]  # a text's end also ends its last word
        cut = inner[(inner > 0) & (inner < len(part))]
        if len(cut):
            joined = np.unique(cut[~_is_space(part[cut - 1]) & ~_is_space(part[cut])])
            starts, ends = np.sort(np.concatenate([starts, joined])), np.sort(np.concatenate([ends, joined]))
        yield Block(slice(row, to), part, bounds, starts, ends, np.searchsorted(starts, bounds))
        row = to

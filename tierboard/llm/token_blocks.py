"""Token ids in patched frame-of-reference blocks.

A file holds the ids of whole documents, one after the other, in blocks of 1,024 ids.  From
each block its least id is subtracted; the rest is packed at the bit width that holds 95 of 100
ids, and ids that need more are listed as exceptions.  An index gives each block's width, least
id and start, so any range of ids is read without unpacking what comes before it.

Layout (little-endian): the numbers of documents, ids and blocks; document ids; their lengths;
per block its least id, width, number of exceptions and start; packed bits; exceptions' places
and ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
PERCENTILE = 95
MAGIC = b"PFORIDS1"


def pack(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One file with the ids (below 2 ** 32) of some documents."""
    n_blocks = -(-len(ids) // BLOCK)
    table = np.zeros((n_blocks, BLOCK), "<u4")
    table.ravel()[:len(ids)] = ids
    if n_blocks:
        table.ravel()[len(ids):] = ids[-1]
    least = table.min(axis=1) if n_blocks else np.zeros(0, "<u4")
    table -= least[:, None]
    cut = BLOCK * PERCENTILE // 100 - 1
    typical = np.partition(table, cut, axis=1)[:, cut] if n_blocks else least
    widths = np.ceil(np.log2(typical.astype(np.int64) + 1)).astype(np.uint8)
    outliers = table >> widths[:, None].astype(np.uint32) > 0
    starts = np.cumsum(np.append(0, widths.astype(np.int64) * (BLOCK // 8)))
    packed = np.zeros(starts[-1], np.uint8)
    for w in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == w)
        bits = np.unpackbits(table[at].view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, count=int(w), bitorder="little")
        size = int(w) * (BLOCK // 8)
        packed[(starts[at][:, None] + np.arange(size)).ravel()] = np.packbits(bits.reshape(len(at), -1), axis=1).ravel()
    _, place = np.nonzero(outliers)
    return b"".join([
        MAGIC, np.array([len(doc_ids), len(ids), n_blocks], "<i8").tobytes(), doc_ids.astype("<i8").tobytes(),
        lengths.astype("<i8").tobytes(), least.astype("<u4").tobytes(), widths.tobytes(),
        outliers.sum(axis=1).astype("<u2").tobytes(), starts.astype("<i8").tobytes(), packed.tobytes(),
        place.astype("<u2").tobytes(), table[outliers].astype("<u4").tobytes()])


@dataclass
class TokenFile:
    """Reads a packed file: its documents, and any range of its ids."""

    body: bytes

    def __post_init__(self) -> None:
        if self.body[:8] != MAGIC:
            raise ValueError("not a file of packed token ids")
        self._at = 8
        n_docs, self.n_ids, n_blocks = self._read("<i8", 3).tolist()
        self.doc_ids, self.lengths = self._read("<i8", n_docs), self._read("<i8", n_docs)
        self._least, self._widths = self._read("<u4", n_blocks), self._read("u1", n_blocks)
        self._patches = np.cumsum(np.append(0, self._read("<u2", n_blocks).astype(np.int64)))
        self._starts = self._read("<i8", n_blocks + 1)
        self._packed = self._read("u1", int(self._starts[-1]))
        self._places, self._values = self._read("<u2", int(self._patches[-1])), self._read("<u4", int(self._patches[-1]))

    def _read(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self.body, kind, n, self._at)
        self._at += out.nbytes
        return out

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, as uint32; only their blocks are unpacked."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        out = np.zeros((last - first, BLOCK), np.uint32)
        widths = self._widths[first:last]
        for w in np.unique(widths[widths > 0]):
            at = np.flatnonzero(widths == w)
            size = int(w) * (BLOCK // 8)
            packed = self._packed[self._starts[first + at][:, None] + np.arange(size)]
            bits = np.unpackbits(packed, axis=1).reshape(len(at), BLOCK, w)
            total = bits[:, :, 0].astype(np.uint32)
            for k in range(1, w):
                total |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
            out[at] = total
        a, b = self._patches[first], self._patches[last]
        blocks = np.repeat(np.arange(last - first), np.diff(self._patches[first:last + 1]))
        out[blocks, self._places[a:b]] = self._values[a:b]
        out += self._least[first:last, None]
        return out.ravel()[start - first * BLOCK:stop - first * BLOCK]

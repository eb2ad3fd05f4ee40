"""Count-min sketches over whole tables.

Each task counts its hashes into cells and sends on the cells it touched, by slices of
65,536.  Slices are summed one batch at a time, spread over the cluster, and only the
finished sketch, of a fixed size, reaches the driver.  A cell's count is never below the
count of any hash that falls into it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierboard.llm.tables import stored
from tierboard.llm.textblocks import mix

SLICE = 1 << 16
FLUSH = 1 << 22


def cells_of(hashes: np.ndarray, bits: int, depth: int) -> np.ndarray:
    """The cell of each hash in each of ``depth`` rows, together ``2 ** bits`` cells."""
    row = np.uint64((1 << bits) // depth)
    return np.stack([mix(hashes + np.uint64(r + 1)) % row + np.uint64(r) * row for r in range(depth)])


def _partial(hashes: Iterable[np.ndarray], bits: int, depth: int) -> Iterator[pa.RecordBatch]:
    def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(parts), return_counts=True)
        slices, first = np.unique(cells >> 16, return_index=True)
        ends = [*first[1:], len(cells)]
        low, counts = (cells & (SLICE - 1)).astype(np.uint16), counts.astype(np.uint32)
        places, planes = [], []
        for a, b in zip(first, ends, strict=True):
            at, n = low[a:b], counts[a:b]
            if len(at) > SLICE // 4:  # most cells are touched: send all counts, and no places
                every = np.zeros(SLICE, np.uint32)
                every[at] = n
                at, n = at[:0], every
            places.append(at.tobytes())
            planes.append(n.view(np.uint8).reshape(-1, 4).T.tobytes())
        return pa.record_batch({"slice": pa.array(slices.astype(np.int32)), "cells": pa.array(places, pa.binary()),
                                "counts": pa.array(planes, pa.binary())})

    parts, size = [], 0
    for h in hashes:
        parts.append(cells_of(h, bits, depth).ravel().astype(np.uint32))
        size += len(parts[-1])
        if size >= FLUSH:
            yield flush(parts)
            parts, size = [], 0
    if size:
        yield flush(parts)


def has_bit(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Is the bit of each cell set, in every row of ``cells``?"""
    bits = bitmap[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)
    return (bits & 1).all(axis=0)


def count_sketch(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int, depth: int,
                 finish: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Count the hashes of all batches of ``df`` in ``2 ** bits`` cells (at most 2 ** 32).

    ``finish`` turns the counts of a slice (uint32) into the bytes to keep of it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partial((h for b in batches for h in hashes(b) if len(h)), bits, depth)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for s, cells, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                total = sums.setdefault(s, np.zeros(SLICE, np.uint32))
                planes = np.frombuffer(counts, np.uint8).reshape(4, -1)
                at = np.frombuffer(cells, np.uint16) if cells else slice(None)
                total[at] += np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        for s, total in sums.items():
            yield pa.record_batch({"slice": pa.array([s], pa.int32()),
                                   "kept": pa.array([finish(total).tobytes()], pa.binary())})

    partial = df.mapInArrow(count, "slice int, cells binary, counts binary")
    merged = stored(partial.repartition("slice").mapInArrow(add, "slice int, kept binary"))
    empty = finish(np.zeros(SLICE, np.uint32))
    out = np.tile(empty, max(1, (1 << bits) // SLICE))
    for row in merged.toLocalIterator():
        out[row.slice * len(empty):(row.slice + 1) * len(empty)] = np.frombuffer(row.kept, np.uint8)
    return out

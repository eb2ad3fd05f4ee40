"""Whiten embeddings: project them on their principal components, scaled to unit variance.

The fit uses each distinct vector once, so copies have no extra weight.  The components come from
Golub-Kahan-Lanczos bidiagonalisation of the centred rows X: starting from a direction v, it
alternates products Xv and X'u over the cluster, and keeps both sides orthogonal to all earlier
directions.  The singular values of the small bidiagonal matrix are the deviations along the
components.  A direction of rows, u, has an entry for each row and is never stored: it is always X
times some short vector, from which each task gets its part again.

One pass over the rows per step sums all that a step needs, in numbers that grow with the
dimensions alone; sums are made on the cluster, and the driver sees one total of each.

Vectors that are null, or hold null or non-finite entries, take no part; nor do vectors that have
another length than most (of equally frequent lengths, the longest counts).  Directions without
variance get no component: equal vectors, or a single one, give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.llm.tables import stored

TOP = 16
SCALE, SHIFT = 64, 1_000_000
# Directions whose deviation is below this share of the largest one count as flat.
FLAT = 1e-9


@dataclass(frozen=True)
class Fit:
    """Distinct vectors ``n``, their ``sums`` by dimension, ``components`` as columns by falling
    ``variances``, and the ``total`` variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` that take part, with ``x``: floor(64 c) + 1,000,000 of each entry c as a long.

    A column that ``rows`` already call ``x`` is replaced.
    """
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    valid = rows.where((F.size(vector) > 0) & F.forall(vector, entry)).withColumn(
        "x", F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))
    lengths = valid.groupBy(F.size("x").alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return valid.where(F.size("x") == F.lit(usual if usual is not None else -1))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(rows: DataFrame) -> DataFrame:
    """The vectors ``x`` as blocks of bytes, which later passes read at once."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                yield pa.record_batch({"width": pa.array([x.shape[1]]), "block": pa.array([x.tobytes()], pa.binary())})

    return rows.select("x").mapInArrow(pack, "width long, block binary")


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of what ``part`` makes of each, an array of one length."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = part(np.frombuffer(block, np.int64).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"at": pa.array(np.arange(len(total))), "value": pa.array(total)})

    sums = blocks.mapInArrow(parts, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])  # as many as ``part`` returns


def _without(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` less its share of each of ``others``, taken out twice for rounding's sake."""
    for _ in range(2):
        for other in others:
            vector = vector - (other @ vector) * other
    return vector


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n  # whole numbers up to the division


def fit(rows: DataFrame, seed: int = 1) -> Fit | None:
    """Principal components of the distinct vectors ``x`` of ``rows``; None where nothing varies."""
    distinct = stored(rows.select("x").distinct())
    n = distinct.count()
    if n < 2:
        return None
    blocks = _packed(distinct).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _bidiagonalised(blocks, n, seed)
    finally:
        blocks.unpersist()


def _bidiagonalised(blocks: DataFrame, n: int, seed: int) -> Fit:
    sums = _total(blocks, lambda x: x.sum(axis=0), "long")
    d, rng = len(sums), np.random.default_rng(seed)
    size = np.sqrt(_total(blocks, lambda x: np.array([(_centred(x, n, sums) ** 2).sum()]))[0])
    # X v = U b for each v; every u is X w, and back holds X'u.
    v, w, back, b = [], [], [], np.zeros((d, d))
    direction = rng.normal(size=d)
    for k in range(d):
        v.append(direction / np.linalg.norm(direction))
        given = np.column_stack([*w, v[k]])

        def products(x: np.ndarray, given: np.ndarray = given) -> np.ndarray:
            rows = _centred(x, n, sums)
            u = rows @ given
            return np.concatenate([u.T @ u[:, -1], rows.T @ u[:, -1]])

        found = _total(blocks, products)
        share, square, turned = found[:k], found[k], found[k + 1:]
        # What X v has of earlier u goes; by theory that is only the last one, so b is bidiagonal.
        alpha = np.sqrt(max(square - share @ share, 0.0))
        b[:k, k], b[k, k] = share, alpha
        flat = alpha <= FLAT * size
        w.append(np.zeros(d) if flat else (v[k] - sum(s * x for s, x in zip(share, w, strict=True))) / alpha)
        back.append(np.zeros(d) if flat else (turned - sum(s * x for s, x in zip(share, back, strict=True))) / alpha)
        direction = _without(back[k], v)
        if np.linalg.norm(direction) <= FLAT * size and k + 1 < d:  # nothing new that way: start again elsewhere
            direction = _without(rng.normal(size=d), v)
    _, deviations, mixed = np.linalg.svd(b)
    steep = deviations > FLAT * size
    return Fit(n, sums, (np.column_stack(v) @ mixed.T)[:, steep], deviations[steep] ** 2 / n, size ** 2 / n)


def identity_error(rows: DataFrame, found: Fit, top: int = TOP) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most."""
    axes = found.components[:, :top] / np.sqrt(found.variances[:top])

    def squares(x: np.ndarray) -> np.ndarray:
        z = _centred(x, found.n, found.sums) @ axes
        return np.concatenate([z.T @ z, z.sum(axis=0)[None]]).ravel()

    sums = _total(_packed(rows.select("x").distinct()), squares).reshape(-1, axes.shape[1]) / found.n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(axes.shape[1])).max())


def whiten(rows: DataFrame, found: Fit, top: int = TOP) -> DataFrame:
    """``rows`` of ``whole_vectors`` with ``whitened`` (an entry for each of the ``top`` components) and
    ``deviation``, the sum of (n x - S) squared over the dimensions (null beyond the range of a long)."""
    axes = found.components[:, :top] / np.sqrt(found.variances[:top])
    n, sums = found.n, found.sums

    @F.arrow_udf("whitened array<double>, deviation long")
    def project(x: pa.Array) -> pa.Array:
        if not len(x):
            return pa.array([], pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())]))
        apart = n * _matrix(x) - sums
        z = (apart / n) @ axes
        ends = np.arange(0, z.size + 1, z.shape[1], dtype=np.int32)
        beyond = (apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(z.ravel())),
                                           pa.array((apart ** 2).sum(axis=1), mask=beyond)], ["whitened", "deviation"])

    columns = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("whitened", "deviation")]
    return rows.select(*columns, project("x").alias("whitened")).select(
        *columns, F.col("whitened.whitened").alias("whitened"), F.col("whitened.deviation").alias("deviation"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding's first components, with what these explain and how white the result is."""
    rows = stored(whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")).select("vec_id", "x"))
    found = fit(rows)
    kinds = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return spark.createDataFrame([], kinds)
    shares = F.array(*[F.lit(float(e / found.total)) for e in found.variances[:TOP]])
    return (whiten(rows, found).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(rows, found)).alias("identity_error")))

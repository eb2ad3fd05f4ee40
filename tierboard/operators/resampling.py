"""How rankings would fall if the contest's days were drawn anew.

A draw takes as many days as the contest had, at random and with replacement, the same for all
traders.  The draws are a table of how often each day occurs in each, bounded by the calendar
and the number of draws.  Every task scores its own traders under all draws at once and passes on
only those that could be in a draw's top tier, so no draw's field is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig

CHUNK = 256  # traders scored at once


def drawn_metrics(returns: np.ndarray, counts: np.ndarray, rf: float) -> tuple[np.ndarray, np.ndarray]:
    """Geometric mean return and Sharpe ratio of each row of ``returns`` under each row of ``counts``.

    Missing returns are NaN and skipped.  The rules are those of the whole-period summary: a
    negative product of several factors has no mean, no volatility gives a signed infinity.
    """
    known = ~np.isnan(returns)
    r = np.where(known, returns, 0.0)
    factor = 1.0 + r
    days = counts.T.astype(float)
    n = known @ days
    with np.errstate(all="ignore"):
        logs = np.where(factor == 0, 0.0, np.log(np.abs(factor)))
        size = np.exp((logs @ days) / n)
        size[(factor == 0) @ days > 0] = 0.0
        negative = ((factor < 0) @ days) % 2 == 1
        gmrr = np.where(negative, np.where(n > 1, np.nan, -size), size) - 1.0
        gmrr[n == 0] = np.nan
        # Deviations from each trader's own mean keep constant returns at exactly zero.
        middle = np.where(known, r, 0).sum(axis=1, keepdims=True) / np.maximum(known.sum(axis=1, keepdims=True), 1)
        apart = np.where(known, r - middle, 0.0)
        square, total = (apart ** 2) @ days, apart @ days
        variance = (square - total ** 2 / n) / (n - 1)
        variance[variance <= 1e-12 * square / n] = 0.0  # what rounding leaves of equal returns
        vol = np.where(n > 1, np.sqrt(variance), np.nan)
        excess = gmrr - rf
        sharpe = np.where(vol == 0, np.where(excess == 0, np.nan, np.sign(excess) * np.inf), excess / vol)
    return gmrr, sharpe


def top_tier_draws(histories: DataFrame, n_days: int, draws: int, config: ContestConfig = DEFAULT, seed: int = 1) -> DataFrame:
    """account_id, draw, overall_rank of the top tier of every draw.

    ``histories`` has account_id and returns, an array with each of the ``n_days`` days' return.
    """
    counts = np.random.default_rng(seed).multinomial(n_days, np.full(n_days, 1 / n_days), size=draws)
    size, rf = config.tier_size, config.rf_daily

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                ids = part.column("account_id").to_numpy(zero_copy_only=False)
                values = part.column("returns").flatten().to_numpy(zero_copy_only=False).astype(float)
                gmrr, sharpe = drawn_metrics(values.reshape(len(part), n_days), counts, rf)
                # Highest return first, none last, ties by account; only the first ``size`` can matter.
                order = np.lexsort((np.broadcast_to(np.argsort(np.argsort(ids))[:, None], gmrr.shape), -gmrr), axis=0)[:size]
                draw = np.broadcast_to(np.arange(draws), order.shape)
                yield pa.record_batch({
                    "account_id": pa.array(ids[order.ravel()]), "draw": pa.array(draw.ravel().astype(np.int32)),
                    "gmrr": pa.array(np.take_along_axis(gmrr, order, 0).ravel(), from_pandas=True),
                    "sharpe": pa.array(np.take_along_axis(sharpe, order, 0).ravel(), from_pandas=True)})

    scored = histories.select("account_id", "returns").mapInArrow(score, "account_id string, draw int, gmrr double, sharpe double")
    field = Window.partitionBy("draw").orderBy(F.col("gmrr").desc_nulls_last(), "account_id")
    top = scored.withColumn("position", F.row_number().over(field)).filter(F.col("position") <= size)
    in_tier = Window.partitionBy("draw").orderBy(F.col("sharpe").desc_nulls_last(), "position")
    return top.select("account_id", "draw", F.row_number().over(in_tier).alias("overall_rank"))

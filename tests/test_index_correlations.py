"""Correlations with indices and one roster row per account, on a small made-up contest."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tierboard.operators import index_fits as X


def test_correlation_by_hand(spark):
    days = [dt.date(2026, 2, 9) + dt.timedelta(days=i) for i in range(5)]
    nav = [(a, d, v) for a, values in {"up": [100, 110, 99, 120, 130], "flat": [100] * 5, "new": [None, None, None, 10, 11]}.items()
           for d, v in zip(days, map(lambda x: x and float(x), values), strict=True) if v]
    closes = [("SAME", d, float(v)) for d, v in zip(days, [10, 11, 9.9, 12, 13], strict=True)]
    closes += [("INVERSE", d, 1000 / v) for d, v in zip(days, [10, 11, 9.9, 12, 13], strict=True)]
    got = X.index_correlations(spark.createDataFrame(nav, "account_id string, date date, nav double"),
                               spark.createDataFrame(closes, "symbol string, date date, close double"), spark.createDataFrame([("INVERSE",), ("SAME",)], "symbol string"))
    found = {(r.account_id, r.symbol): (r.n_dates, r.correlation) for r in got.collect()}
    assert found["up", "SAME"] == (4, pytest.approx(1)) and found["up", "INVERSE"] == (4, pytest.approx(-1))
    assert found["flat", "SAME"] == (4, None) and found["new", "SAME"] == (1, None)


def test_hundreds_of_symbols(spark):
    # Made-up closes: symbol k moves k / 100 times as much as the account does, and some miss a day.
    days = [dt.date(2026, 2, 9) + dt.timedelta(days=i) for i in range(9)]
    returns = [0.01, -0.02, 0.015, 0.0, 0.03, -0.01, 0.02, 0.005]
    path = lambda scale: [math.exp(scale * sum(returns[:i])) for i in range(9)]
    nav = spark.createDataFrame([("a", d, v) for d, v in zip(days, path(1.0))], "account_id string, date date, nav double")
    closes = [(f"S{k:03d}", d, v) for k in range(1, 501) for d, v in zip(days, path(k / 100)) if k % 7 or d != days[3]]
    df = spark.createDataFrame(closes, "symbol string, date date, close double")
    symbols = df.select("symbol").distinct().union(spark.createDataFrame([("NONE",)], "symbol string"))
    final = {r.symbol: r for r in X.final_fits(nav, df, symbols).collect()}
    running = X.multi_benchmark_alpha_beta(nav, df, symbols)
    assert len(final) == 501 and running.count() == 501 * 9
    assert final["NONE"].alpha is None and final["NONE"].beta is None
    last = {r.symbol: r for r in running.filter(running.date == days[-1]).collect()}
    for k in range(1, 501):
        name = f"S{k:03d}"
        assert final[name].beta == pytest.approx(100 / k) == last[name].beta
        assert final[name].alpha == pytest.approx(0, abs=1e-9)

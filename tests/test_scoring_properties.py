"""Running metrics against a plain Python loop over random series.

Each account gets a random NAV series (with unfunded zeros, negative values and
crashes) and the benchmark random closes with gaps; the Spark job must agree
with a direct transcription of the scoring rules, row by row.  Appending a day
must leave every earlier row unchanged.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from tierboard.config import ContestConfig
from tierboard.operators import index_fits as X
from tierboard.operators import metrics as M

START = dt.date(2026, 2, 9)
CFG = ContestConfig(start_date=START)


def _log_ratio(a, b):
    if a is None or b is None or b == 0:
        return None
    q = a / b
    return math.log(q) if q > 0 and math.isfinite(q) else None


def naive_scores(navs, closes, rf):
    navs = [1_000_000.0 if v == 0 else v for v in navs]
    out = []
    r = [None] + [_log_ratio(navs[i], navs[i - 1]) for i in range(1, len(navs))]
    b = [None] + [_log_ratio(closes[i], closes[i - 1]) for i in range(1, len(navs))]
    for i in range(len(navs)):
        n = i + 1
        rets = r[1:n]
        gmrr = vol = alpha = beta = None
        if n >= 2 and all(x is not None for x in rets):
            p = math.prod(1 + x for x in rets)
            if n == 2:
                gmrr = p - 1
            elif p >= 0:
                gmrr = p ** (1 / (n - 1)) - 1
            if n >= 3:
                vol = statistics.stdev(rets)
        if n >= 3:
            pairs = [(x, y) for x, y in zip(r[1:n], b[1:n]) if x is not None and y is not None]
            if pairs:
                xs, ys = [p_[1] for p_ in pairs], [p_[0] for p_ in pairs]
                my = sum(ys) / len(ys)
                mx = sum(xs) / len(xs)
                sxx = sum((x - mx) ** 2 for x in xs)
                if len(pairs) >= 2 and sxx > 0:
                    beta = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx
                    alpha = my - beta * mx
                else:
                    alpha = my
        excess = None if gmrr is None else gmrr - rf
        if excess is None or vol is None:
            sharpe = None
        elif vol == 0:
            sharpe = math.inf if excess > 0 else (-math.inf if excess < 0 else None)
        else:
            sharpe = excess / vol
        out.append((r[i], b[i], gmrr, vol, alpha, beta, excess, sharpe))
    return out


def _random_series(rng, n):
    navs, v = [], 1_000_000.0
    for _ in range(n):
        roll = rng.random()
        if roll < 0.05:
            navs.append(0.0)
            continue
        if roll < 0.07:
            navs.append(-rng.uniform(1, 1000))
            continue
        v *= 0.25 if roll < 0.09 else math.exp(rng.gauss(0, 0.02))
        navs.append(round(v, 2))
    return navs


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)


def test_running_metrics_match_a_python_loop(spark):
    rng = random.Random(20260209)
    days = 25
    dates = [START + dt.timedelta(days=i) for i in range(days)]
    closes = [None if rng.random() < 0.1 else round(4000 * math.exp(rng.gauss(0, 0.01) * i), 2)
              for i in range(days)]
    series = {f"ACC{a:03d}": _random_series(rng, rng.randint(1, days)) for a in range(60)}
    rows = [(acct, dates[i], v) for acct, navs in series.items() for i, v in enumerate(navs)]
    nav = spark.createDataFrame(rows, "account_id string, date date, nav double")
    prices = spark.createDataFrame([(d, c) for d, c in zip(dates, closes) if c is not None],
                                   "date date, close double")
    got = {}
    for r in M.score(nav, prices, CFG).collect():
        got[(r.account_id, r.date)] = (r.daily_return, r.benchmark_return, r.gmrr, r.vol,
                                       r.alpha, r.beta, r.excess_return, r.sharpe)
    assert len(got) == len(rows)
    for acct, navs in series.items():
        want = naive_scores(navs, closes[:len(navs)], CFG.rf_daily)
        for i, w in enumerate(want):
            g = got[(acct, dates[i])]
            assert all(_close(x, y) for x, y in zip(g, w)), (acct, i, g, w)


def test_appending_a_day_leaves_earlier_rows_unchanged(spark):
    rng = random.Random(7)
    dates = [START + dt.timedelta(days=i) for i in range(12)]
    rows = [(f"ACC{a}", d, 1e6 * math.exp(rng.gauss(0, 0.03))) for a in range(5) for d in dates]
    prices = spark.createDataFrame([(d, 4000.0 + 10 * i) for i, d in enumerate(dates)],
                                   "date date, close double")
    schema = "account_id string, date date, nav double"
    before = M.score(spark.createDataFrame([r for r in rows if r[1] < dates[-1]], schema), prices, CFG)
    after = M.score(spark.createDataFrame(rows, schema), prices, CFG).filter(f"date < '{dates[-1]}'")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_final_fits_equal_the_running_fit_on_the_last_row(spark):
    from pyspark.sql import functions as F

    from tests.compare import assert_same_rows
    from tests.conftest import data_dir
    from tierboard.plans.context import ContestData

    data = ContestData(spark, data_dir("odd"))
    symbols = data.symbols
    running = X.multi_benchmark_alpha_beta(data.nav, data.index_closes, symbols, data.config)
    last = (running.groupBy("account_id", "symbol")
            .agg(F.max_by(F.struct("alpha", "beta"), "date").alias("_f"))
            .select("account_id", "symbol", "_f.alpha", "_f.beta"))
    final = X.final_fits(data.nav, data.index_closes, symbols, data.config)
    assert_same_rows([tuple(r) for r in final.collect()], final.columns,
                     [tuple(r) for r in last.collect()], last.columns)

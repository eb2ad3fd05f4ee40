"""Season reports against plain Python over small made-up contests and the standings."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.landing import land_contest
from tierboard.operators.resampling import drawn_metrics
from tierboard.operators.season import season_records
from tierboard.plans import season

DAYS = [dt.date(2026, 2, 9) + dt.timedelta(days=i) for i in (0, 1, 2, 3, 4, 7, 8, 9)]


def test_gaps_follow_the_scoring_calendar(spark, tmp_path):
    worth = lambda days: {DAYS[i]: 1e6 + 1000 * i * i for i in days}
    # Dates 0 and 1 score nobody.  Bo drops out twice, the second time for good; the first gap spans a weekend.
    land_contest(spark, str(tmp_path), {
        "Ann": worth(range(8)), "Bo": worth([0, 1, 2, 3, 6]), "Cy": worth([1, 4, 5, 6, 7]), "Di": worth([5, 6, 7])}, DAYS)
    got = sorted(tuple(r) for r in season.missing_reports(spark, str(tmp_path)).collect())
    assert got == [("Bo", "A001", DAYS[4], DAYS[5], 2, False), ("Bo", "A001", DAYS[7], DAYS[7], 1, True),
                   ("Cy", "A002", DAYS[2], DAYS[3], 2, False)]


def _record(rows, dates):
    rows = sorted(rows, key=lambda r: r.date)
    tiers = {r.date: r.tier for r in rows}
    runs = [len(list(g)) for top, g in itertools.groupby(dates, lambda d: tiers.get(d) == 1) if top]
    best = min(rows, key=lambda r: (r.overall_rank, r.date))
    moves = [b.tier - a.tier for a, b in itertools.pairwise(rows)]
    return (len(rows), rows[-1].date, rows[-1].overall_rank, best.overall_rank, best.date, sum(r.tier == 1 for r in rows),
            max(runs, default=0), sum(m < 0 for m in moves), sum(m > 0 for m in moves))


def _expected_records(rows):
    dates = sorted({r.date for r in rows})
    return {n: _record([r for r in rows if r.trader_name == n], dates) for n in {r.trader_name for r in rows}}


def test_an_unranked_date_ends_a_run_in_the_top_tier(spark):
    tiers = {"a": [1, 1, None, 1, 2, 1, 1, 1], "b": [2, 3, 1, None, 4, 1, 1, None], "c": [None, None, 2, 2, 2, 2, 2, 2]}
    rows = [(DAYS[i], n, t, 10 * t + i) for n, ts in tiers.items() for i, t in enumerate(ts) if t]
    df = spark.createDataFrame(rows, "date date, trader_name string, tier int, overall_rank int")
    got = {r.trader_name: tuple(r)[1:] for r in season_records(df).collect()}
    assert got == _expected_records(df.collect()) and got["a"][6:] == (3, 1, 1) and got["b"][6:] == (2, 2, 2)


def test_prize_chances_add_up(spark):
    rows = season.prize_chances(spark, data_dir("sf0.01"), draws=200).collect()
    assert sum(r.prize_chance for r in rows) == pytest.approx(5) and sum(r.top_tier_chance for r in rows) == pytest.approx(10)
    assert all(0 <= r.prize_chance <= r.top_tier_chance <= 1 for r in rows)


def test_drawn_metrics_follow_the_period_summary():
    rng, nan = np.random.default_rng(2), float("nan")
    returns = rng.normal(0, 0.02, (7, 6))
    returns[1], returns[2, 3], returns[3, 1:], returns[4], returns[5, 0], returns[6, 2] = 0.0, nan, nan, 0.01, -1.4, -1.0
    counts = rng.multinomial(6, np.full(6, 1 / 6), size=40)
    gmrr, sharpe = drawn_metrics(returns, counts, 0.0001)
    for i, j in itertools.product(range(7), range(40)):
        drawn = [r for r in np.repeat(returns[i], counts[j]) if not np.isnan(r)]
        product = np.prod([1 + r for r in drawn])
        if not drawn or (product < 0 and len(drawn) > 1):
            assert np.isnan(gmrr[i, j]) and np.isnan(sharpe[i, j])
            continue
        mean = product if len(drawn) == 1 else product ** (1 / len(drawn))
        assert gmrr[i, j] == pytest.approx(mean - 1, abs=1e-12)
        if len(drawn) == 1:
            assert np.isnan(sharpe[i, j])
        elif len(set(drawn)) == 1:
            assert sharpe[i, j] == np.sign(mean - 1 - 0.0001) * np.inf
        else:
            assert sharpe[i, j] == pytest.approx((mean - 1 - 0.0001) / np.std(drawn, ddof=1), rel=1e-6)

"""Scoring and ranking rules on small hand-built series with known answers.

The seven-day series is a worked example whose expected values were computed
by hand from the formulas; the edge cases pin down how gaps, crashes, idle
accounts and flat benchmarks are scored, and how tiers and brackets are cut.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tierboard.config import ContestConfig
from tierboard.operators import metrics as M
from tierboard.operators import ranking as R
from tierboard.operators import roster as RO

D0 = dt.date(2021, 3, 15)
GOLDEN_CONFIG = ContestConfig(start_date=dt.date(2021, 3, 1), rf_daily=0.04 / 100 / 252)

# date, nav, close, daily_return, gmrr, vol, sharpe, alpha, beta
GOLDEN = [
    (dt.date(2021, 3, 15), 999950.0, 4000.0, None, None, None, None, None, None),
    (dt.date(2021, 3, 16), 999890.0, 3990.0, -6.000480040e-05, -6.000480040e-05, None, None, None, None),
    (dt.date(2021, 3, 17), 1000100.0, 4020.0, 2.100010508e-04, 7.498901298e-05, 1.909229683e-04,
     0.384457208, 7.623096240e-06, 0.027017331),
    (dt.date(2021, 3, 18), 1000050.0, 4010.0, -4.999625029e-05, 3.332552286e-05, 1.530805492e-04,
     0.207330203, 1.124921682e-05, 0.026534052),
    (dt.date(2021, 3, 19), 1000250.0, 4040.0, 1.999700052e-04, 7.498404030e-05, 1.502144516e-04,
     0.488613033, 1.011169639e-05, 0.026081868),
    (dt.date(2021, 3, 22), 1000075.0, 4015.0, -1.749715676e-04, 2.498792013e-05, 1.715216991e-04,
     0.136429494, 4.719695401e-06, 0.027090658),
    (dt.date(2021, 3, 23), 1000301.0, 4050.0, 2.259575209e-04, 5.848004924e-05, 1.739724971e-04,
     0.327021504, 3.299395320e-06, 0.026658004),
]


def _close(a, b, rel=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-15)


def _score(spark, navs, closes=None, config=None, start=D0):
    config = config or ContestConfig(start_date=start - dt.timedelta(days=30))
    days = [start + dt.timedelta(days=i) for i in range(len(navs))]
    nav = spark.createDataFrame([("ACC", d, v) for d, v in zip(days, navs)],
                                "account_id string, date date, nav double")
    close_rows = [(d, c) for d, c in zip(days, closes or [4000.0] * len(navs))]
    closes_df = spark.createDataFrame(close_rows, "date date, close double")
    return sorted(M.score(nav, closes_df, config).collect(), key=lambda r: r.date)


def test_golden_series(spark):
    nav = spark.createDataFrame([("ACC", r[0], r[1]) for r in GOLDEN],
                                "account_id string, date date, nav double")
    closes = spark.createDataFrame([(r[0], r[2]) for r in GOLDEN], "date date, close double")
    got = sorted(M.score(nav, closes, GOLDEN_CONFIG).collect(), key=lambda r: r.date)
    assert len(got) == len(GOLDEN)
    for row, want in zip(got, GOLDEN):
        actual = (row.daily_return, row.gmrr, row.vol, row.sharpe, row.alpha, row.beta)
        assert all(_close(a, w) for a, w in zip(actual, want[3:])), (row, want)


def test_golden_series_period_summary_equals_last_running_value(spark):
    rets = spark.createDataFrame([("ACC", r[0], r[3]) for r in GOLDEN],
                                 "account_id string, date date, daily_return double")
    row = M.period_summary(rets, GOLDEN_CONFIG.rf_daily).collect()[0]
    assert _close(row.gmrr, GOLDEN[-1][4]) and _close(row.vol, GOLDEN[-1][5])
    assert _close(row.sharpe, GOLDEN[-1][6])


def test_idle_account_has_negative_infinite_sharpe(spark):
    last = _score(spark, [1e6, 1e6, 1e6])[-1]
    assert last.gmrr == 0.0 and last.vol == 0.0 and last.sharpe == float("-inf")


def test_unfunded_days_count_as_starting_capital(spark):
    rows = _score(spark, [0.0, 0.0, 1010000.0])
    assert rows[0].daily_return is None and rows[1].daily_return == 0.0
    assert _close(rows[2].daily_return, 0.009950331, rel=1e-6)


def test_crash_gives_null_gmrr_while_the_product_is_negative(spark):
    rows = _score(spark, [1e6, 3e5, 3.1e5, 1e5])
    got = [r.gmrr for r in rows]
    assert got[0] is None and got[2] is None
    assert _close(got[1], -1.203973, rel=1e-6) and _close(got[3], -0.697498, rel=1e-6)


def test_negative_nav_blanks_the_running_metrics(spark):
    rows = _score(spark, [1e6, -5.0, 1e6, 1e6])
    assert all(r.gmrr is None and r.vol is None for r in rows)


def test_hole_blanks_running_metrics_but_not_later_returns(spark):
    rows = _score(spark, [1e6, None, 1e6, 1.01e6])
    assert rows[-1].daily_return is not None
    assert all(r.gmrr is None and r.vol is None for r in rows)


def test_single_row_has_no_metrics(spark):
    rows = _score(spark, [1e6])
    assert len(rows) == 1
    r = rows[0]
    assert (r.daily_return, r.gmrr, r.vol, r.alpha, r.beta, r.sharpe) == (None,) * 6


def test_flat_benchmark_gives_mean_return_as_alpha_and_no_beta(spark):
    last = _score(spark, [1e6, 1.01e6, 1.03e6], closes=[4000.0] * 3)[-1]
    assert _close(last.alpha, 0.014779401, rel=1e-6) and last.beta is None


def test_scores_do_not_depend_on_partitioning(spark):
    nav = spark.createDataFrame(
        [(f"A{a}", D0 + dt.timedelta(days=d), 1e6 + 1000 * ((a * 7 + d * 13) % 11))
         for a in range(6) for d in range(9)], "account_id string, date date, nav double")
    closes = spark.createDataFrame([(D0 + dt.timedelta(days=d), 4000.0 + d * d) for d in range(9)],
                                   "date date, close double")
    cfg = ContestConfig(start_date=D0)
    a = sorted(tuple(r) for r in M.score(nav, closes, cfg).collect())
    b = sorted(tuple(r) for r in M.score(nav.repartition(5).sortWithinPartitions("nav"), closes,
                                         cfg).collect())
    assert a == b


def _field(spark, n, gmrr=None, sharpe=None):
    gmrr = gmrr or (lambda i: (n + 1 - i) / 1000)
    sharpe = sharpe or (lambda i: i / 10)
    rows = [(D0, f"T{i:02d}", f"A{i:03d}", gmrr(i), 0.01, sharpe(i),
             None if gmrr(i) is None else gmrr(i) - 0.0001) for i in range(1, n + 1)]
    return spark.createDataFrame(
        rows, "date date, trader_name string, account_id string, gmrr double, vol double, "
              "sharpe double, excess_return double")


def _by_trader(df):
    return {r.trader_name: r for r in df.collect()}


def test_tiers_of_ten_then_sharpe_inside_a_tier(spark):
    got = _by_trader(R.daily_standings(_field(spark, 23)))
    assert (got["T10"].rank_label, got["T10"].overall_rank) == ("1.1", 1)
    assert (got["T01"].rank_label, got["T01"].overall_rank) == ("1.10", 10)
    assert (got["T23"].rank_label, got["T23"].overall_rank) == ("3.1", 21)
    assert sorted(r.overall_rank for r in got.values()) == list(range(1, 24))


def test_brackets_fold_the_remainder_into_the_last_full_bracket(spark):
    got = _by_trader(R.assign_brackets(_field(spark, 23), 10))
    assert got["T23"].label == "2-1" and got["T11"].label == "2-13"
    assert sum(1 for r in got.values() if r.bracket == 2) == 13


def test_seven_traders_form_one_short_tier(spark):
    got = _by_trader(R.daily_standings(_field(spark, 7)))
    assert {r.tier for r in got.values()} == {1}
    assert got["T07"].rank_label == "1.1"


def test_tie_across_a_tier_boundary_goes_to_the_smaller_account(spark):
    # Traders 10 and 11 share a return; the smaller account id takes the 10th place.
    field = _field(spark, 12, gmrr=lambda i: 0.5 if i in (10, 11) else (13 - i) / 1000 + (1 if i < 10 else 0))
    got = _by_trader(R.daily_standings(field))
    assert got["T10"].tier == 1 and got["T11"].tier == 2


def test_sharpe_order_puts_infinities_and_nulls_in_place(spark):
    sharpes = {1: None, 2: float("-inf"), 3: 0.5, 4: float("inf")}
    got = _by_trader(R.daily_standings(_field(spark, 4, sharpe=lambda i: sharpes[i])))
    order = sorted(got.values(), key=lambda r: r.tier_rank)
    assert [r.trader_name for r in order] == ["T04", "T03", "T02", "T01"]


def test_null_return_ranks_last(spark):
    got = _by_trader(R.daily_standings(_field(spark, 3, gmrr=lambda i: None if i == 1 else i / 100)))
    assert got["T01"].overall_rank == 3


def test_a_date_without_any_sharpe_is_not_ranked(spark):
    field = _field(spark, 3, sharpe=lambda i: None)
    assert R.daily_standings(field).count() == 0


def _fold(spark, rules, emails):
    rules_df = spark.createDataFrame(rules, "seq long, registrants_email string, "
                                            "ibkr_info_email string, ignore string")
    emails_df = spark.createDataFrame([(e,) for e in emails], "email string")
    return {r.email: r.final_email for r in RO.fold_email_rules(emails_df, rules_df).collect()}


@pytest.mark.parametrize("rules, expected", [
    ([(1, "a", "b", None), (2, "b", "c", None)], "c"),
    ([(1, "b", "c", None), (2, "a", "b", None)], "b"),
    ([(1, "a", None, None), (2, None, "z", None)], "a"),
])
def test_override_rules_apply_in_order(spark, rules, expected):
    assert _fold(spark, rules, ["a"])["a"] == expected


def test_ties_need_equal_return_and_sharpe(spark):
    gm = {1: 0.01, 2: 0.01, 3: 0.01, 4: 0.02, 5: None, 6: None}
    sh = {1: 0.5, 2: 0.5, 3: 0.4, 4: 0.5, 5: 0.5, 6: 0.5}
    field = _field(spark, 6, gmrr=lambda i: gm[i], sharpe=lambda i: sh[i])
    got = sorted((r.trader_name, r.group_size) for r in R.find_ties(field).collect())
    assert got == [("T01", 2), ("T02", 2)]


@pytest.mark.parametrize("n", [7, 23, 41])
def test_tiers_match_a_plain_sort(spark, n):
    field = _field(spark, n, sharpe=lambda i: (i * 7919 % 13) / 10 if i % 5 else None)
    rows = sorted(field.collect(), key=lambda r: (r.gmrr is None, -(r.gmrr or 0), r.account_id))
    want = {r.trader_name: at // 10 + 1 for at, r in enumerate(rows)}
    assert {r.trader_name: r.tier for r in R.daily_standings(field).collect()} == want

"""Running and whole-period performance metrics.

Running metrics use one growing frame per account (start of history to the
current row).  Spark updates such frames incrementally, so the cost is linear
in the number of rows after the per-account sort.  Rules that define a score:

* The geometric mean return compounds daily **log** returns as if they were
  simple ones: ``prod(1 + r)^(1/n) - 1``.
* One missing return blanks the running return and volatility from then on.
  Spark aggregates skip nulls, so the running count of returns must equal the
  number of rows so far minus one.
* A negative product has no real root beyond the first return: null.
* Zero volatility gives a signed infinite Sharpe ratio, and ``0 / 0`` null.
* With one complete (return, benchmark) pair or a constant benchmark the
  regression has no slope; alpha is then the mean return.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig
from tierboard.functions.columns import log_ratio, round_half_away, signed_divide
from tierboard.operators.returns import by_account, scoring_nav, with_log_return

SCORE_COLUMNS = ["account_id", "date", "nav", "benchmark_close", "daily_return",
                 "benchmark_return", "gmrr", "vol", "alpha", "beta", "excess_return", "sharpe"]


def _growing(keys: Sequence[str]) -> Window:
    return by_account(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _geometric(product: Column, n: Column) -> Column:
    """``product^(1/n) - 1``; null for a negative product unless ``n`` is 1."""
    return F.when((product < 0) & (n > 1), F.lit(None).cast("double")).otherwise(
        F.pow(product, F.lit(1.0) / n) - 1)


def _return_windows(r: str, keys: Sequence[str], with_vol: bool) -> dict[str, Column]:
    run = _growing(keys)
    cols = {
        "_i": F.row_number().over(by_account(keys)),
        "_nr": F.count(r).over(run),
        "_p": F.product(F.lit(1.0) + F.col(r)).over(run),
    }
    if with_vol:
        cols["_sd"] = F.stddev_samp(r).over(run)
    return cols


def return_results(rf: float, with_vol: bool) -> dict[str, Column]:
    complete = F.col("_nr") == F.col("_i") - 1
    gmrr = F.when((F.col("_i") >= 2) & complete, _geometric(F.col("_p"), F.col("_i") - 1))
    out = {"gmrr": gmrr}
    if with_vol:
        vol = F.when((F.col("_i") >= 3) & complete, F.col("_sd"))
        excess = gmrr - F.lit(rf)
        out.update({"vol": vol, "excess_return": excess, "sharpe": signed_divide(excess, vol)})
    return out


def _fit_windows(r: str, b: str, keys: Sequence[str]) -> dict[str, Column]:
    run = _growing(keys)
    return {
        "_j": F.row_number().over(by_account(keys)),
        "_n": F.regr_count(r, b).over(run),
        "_a": F.regr_intercept(r, b).over(run),
        "_s": F.regr_slope(r, b).over(run),
        "_m": F.regr_avgy(r, b).over(run),
    }


def fit_results() -> dict[str, Column]:
    ready = F.col("_j") >= 3
    return {"alpha": F.when(ready & (F.col("_n") >= 1), F.coalesce("_a", "_m")),
            "beta": F.when(ready & (F.col("_n") >= 2), F.col("_s"))}


def _finish(staged: DataFrame, results: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    return staged.select(*keep, *[c.alias(n) for n, c in results.items()])


def running_return_stats(df: DataFrame, rf: float, r: str = "daily_return",
                         keys: Sequence[str] = ("account_id",),
                         with_vol: bool = True) -> DataFrame:
    """Add running gmrr (and vol, excess_return, sharpe) from the return column ``r``."""
    staged = df.select("*", *[c.alias(n) for n, c in _return_windows(r, keys, with_vol).items()])
    return _finish(staged, return_results(rf, with_vol), df.columns)


def score(nav: DataFrame, closes: DataFrame, config: ContestConfig = DEFAULT) -> DataFrame:
    """Score every account on every report day of the scoring period.

    ``nav`` is the clean table (account_id, date, nav); ``closes`` holds one
    benchmark close per date and is broadcast (bounded by the calendar).  The
    plan shuffles once, on ``account_id``; every window pass reuses that
    partitioning and sort order.  All running aggregates share one window
    operator, built in as few projections as possible.
    """
    # Closes join after the shuffle, which then moves the account's own values only.
    joined = scoring_nav(nav, config).repartition("account_id").join(F.broadcast(closes.select("date", "close")), "date", "left")
    w = by_account()
    lagged = joined.select("account_id", "date", "nav", "close",
                           F.lag("nav").over(w).alias("_pn"), F.lag("close").over(w).alias("_pc"))
    with_returns = lagged.select(
        "account_id", "date", "nav", F.col("close").alias("benchmark_close"),
        log_ratio("nav", "_pn").alias("daily_return"),
        log_ratio("close", "_pc").alias("benchmark_return"))
    r, b, keys = "daily_return", "benchmark_return", ("account_id",)
    staged = with_returns.select("*", *[c.alias(n) for n, c in {
        **_return_windows(r, keys, True), **_fit_windows(r, b, keys)}.items()])
    results = {**return_results(config.rf_daily, True), **fit_results()}
    return _finish(staged, results, with_returns.columns).select(*SCORE_COLUMNS)


def running_returns(nav: DataFrame, config: ContestConfig = DEFAULT,
                    with_vol: bool = True) -> DataFrame:
    """NAV-only running metrics (no benchmark): daily_return, gmrr, vol, sharpe."""
    ret = with_log_return(scoring_nav(nav, config), "nav", "daily_return")
    return running_return_stats(ret, config.rf_daily, with_vol=with_vol)


def running_excess_gmrr(nav: DataFrame, config: ContestConfig = DEFAULT,
                        rf: float | None = None) -> DataFrame:
    """Running geometric mean of daily excess returns ``r - rf``."""
    rate = config.rf_daily if rf is None else rf
    ret = with_log_return(scoring_nav(nav, config), "nav", "daily_return")
    excess = ret.withColumn("_x", F.col("daily_return") - F.lit(rate))
    out = running_return_stats(excess, rate, r="_x", with_vol=False)
    return out.select("account_id", "date", F.col("gmrr").alias("excess_gmrr"))


def last_rows(df: DataFrame, key: str = "account_id") -> DataFrame:
    """Each key's row with the greatest date, as a grouped ``max_by``."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*others), "date").alias("_l"))
            .select(key, "_l.*"))


# ---- whole-period aggregates -------------------------------------------------

def returns_after_first(nav: DataFrame, config: ContestConfig = DEFAULT) -> DataFrame:
    """Each account's daily returns without its first row (which has no return)."""
    ret = with_log_return(scoring_nav(nav, config), "nav", "daily_return")
    i = F.row_number().over(by_account())
    return ret.withColumn("_i", i).filter(F.col("_i") > 1).drop("_i")


def geometric_mean_return(returns: DataFrame, r: str = "daily_return",
                          key: str = "account_id") -> DataFrame:
    """``prod(1 + r)^(1/n) - 1`` per key; a missing return anywhere gives null."""
    agg = returns.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.count(r).alias("_k"),
        F.product(F.lit(1.0) + F.col(r)).alias("_p"))
    return agg.select(key, F.when(F.col("_k") == F.col("_n"),
                                  _geometric(F.col("_p"), F.col("_n"))).alias("gmrr"))


def volatility(returns: DataFrame, r: str = "daily_return", key: str = "account_id") -> DataFrame:
    """Sample standard deviation per key; null with fewer than two or any missing."""
    agg = returns.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.count(r).alias("_k"), F.stddev_samp(r).alias("_sd"))
    return agg.select(key, F.when((F.col("_k") == F.col("_n")) & (F.col("_n") >= 2),
                                  F.col("_sd")).alias("vol"))


def period_summary(returns: DataFrame, rf: float, r: str = "daily_return",
                   key: str = "account_id") -> DataFrame:
    """Whole-period gmrr, excess return, volatility and Sharpe over non-null returns."""
    agg = (returns.filter(F.col(r).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.product(F.lit(1.0) + F.col(r)).alias("_p"),
        F.stddev_samp(r).alias("_sd")))
    return (agg
            .withColumn("gmrr", _geometric(F.col("_p"), F.col("n_returns")))
            .withColumn("excess_return", F.col("gmrr") - F.lit(rf))
            .withColumn("vol", F.when(F.col("n_returns") >= 2, F.col("_sd")))
            .withColumn("sharpe", signed_divide("excess_return", "vol"))
            .select(key, "n_returns", "gmrr", "excess_return", "vol", "sharpe"))


def excess_sharpe(returns_with_rf: DataFrame, key: str = "account_id") -> DataFrame:
    """Second Sharpe: geometric mean of daily excess returns over raw volatility.

    Accounts need two or more returns, all present.
    """
    agg = returns_with_rf.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.count("daily_return").alias("_k"),
        F.count("rf").alias("_kr"),
        F.product(F.lit(1.0) + F.col("daily_return") - F.col("rf")).alias("_p"),
        F.stddev_samp("daily_return").alias("vol"))
    ok = (F.col("_n") >= 2) & (F.col("_k") == F.col("_n")) & (F.col("_kr") == F.col("_n"))
    return (agg.filter(ok)
            .withColumn("excess_gmrr", _geometric(F.col("_p"), F.col("_n")))
            .withColumn("sharpe", signed_divide("excess_gmrr", "vol"))
            .select(key, "excess_gmrr", "vol", "sharpe"))


def benchmark_fit(scored: DataFrame, config: ContestConfig = DEFAULT,
                  places: int = 3) -> DataFrame:
    """Whole-period least-squares fit of account returns on benchmark returns.

    Alpha is annualised; both are rounded half away from zero.  Accounts with
    fewer than two pairs or a constant benchmark have no slope and are left out.
    """
    r, b = "daily_return", "benchmark_return"
    agg = scored.groupBy("account_id").agg(
        F.regr_count(r, b).alias("n_pairs"),
        F.regr_intercept(r, b).alias("_a"), F.regr_slope(r, b).alias("_s"))
    return (agg.filter((F.col("n_pairs") >= 2) & F.col("_s").isNotNull())
            .select("account_id", "n_pairs",
                    round_half_away(F.col("_a") * config.periods_per_year, places).alias("alpha"),
                    round_half_away("_s", places).alias("beta")))

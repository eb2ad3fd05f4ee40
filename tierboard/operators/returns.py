"""Daily log returns of accounts and indices, and the risk-free rate.

Every per-account time series is a long table keyed ``(account_id, date)``;
"previous day" is ``lag`` over a window partitioned by account and ordered by
date, so the only shuffle is the hash exchange on the account key and each
account's history (one row per report day) is sorted inside one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig
from tierboard.functions.columns import log_ratio, round_half_away
from tierboard.session import cut_lineage


def by_account(keys: Sequence[str] = ("account_id",)) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def scoring_nav(nav: DataFrame, config: ContestConfig = DEFAULT) -> DataFrame:
    """Clean NAV restricted to the scoring period, with unfunded days filled.

    Every value of zero becomes the initial capital, not only leading ones.
    """
    return nav.filter(F.col("date") >= F.lit(config.start_date)).select(
        "account_id", "date",
        F.when(F.col("nav") == 0, F.lit(config.initial_capital))
        .otherwise(F.col("nav")).alias("nav"))


def with_log_return(df: DataFrame, value: str, out: str,
                    keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Add ``ln(value / previous value)`` over each key's rows by date."""
    lagged = df.select("*", F.lag(value).over(by_account(keys)).alias("_prev"))
    return lagged.select(*df.columns, log_ratio(F.col(value), F.col("_prev")).alias(out))


def log_returns(nav: DataFrame, config: ContestConfig = DEFAULT) -> DataFrame:
    """account_id, date, daily_return; the first row of each account is null."""
    return with_log_return(scoring_nav(nav, config), "nav", "daily_return").select(
        "account_id", "date", "daily_return")


def benchmark_returns(nav: DataFrame, closes: DataFrame,
                      config: ContestConfig = DEFAULT) -> DataFrame:
    """Benchmark close on each account row and its log return over the account's gap.

    The close is attached before the lag, so the return spans the account's
    own report gaps; a missing close blanks that row and the next.
    """
    joined = scoring_nav(nav, config).join(F.broadcast(closes), "date", "left")
    return with_log_return(joined, "close", "benchmark_return").select(
        "account_id", "date", F.col("close").alias("benchmark_close"), "benchmark_return")


def index_returns(closes: DataFrame) -> DataFrame:
    """symbol, date, close, index_return between consecutive quote dates."""
    return with_log_return(closes, "close", "index_return", keys=("symbol",)).select(
        "symbol", "date", "close", "index_return")


def align_returns(account_returns: DataFrame, index_ret: DataFrame) -> DataFrame:
    """Pairs of account and index return on shared dates, both non-null."""
    idx = index_ret.filter(F.col("index_return").isNotNull()).select("date", "index_return")
    return (account_returns.filter(F.col("daily_return").isNotNull())
            .join(F.broadcast(idx), "date", "inner")
            .select("account_id", "date", F.col("daily_return").alias("account_return"),
                    "index_return"))


def fridays(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Friday from ``first`` to ``last`` inclusive."""
    d = first + dt.timedelta(days=(4 - first.weekday()) % 7)
    out = []
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


DEFAULT_REPORT_DATES = (dt.date(2026, 2, 13), dt.date(2026, 8, 7))


def on_report_dates(nav: DataFrame, report_dates: Iterable[dt.date] | None = None,
                    config: ContestConfig = DEFAULT) -> DataFrame:
    """Log returns between listed report dates only, spanning the days between."""
    dates = list(report_dates) if report_dates is not None else fridays(*DEFAULT_REPORT_DATES)
    spark = nav.sparkSession
    listed = spark.createDataFrame([(d,) for d in dates], "date date").distinct()
    kept = (nav.select("account_id", "date",
                       F.when(F.col("nav") == 0, F.lit(config.initial_capital))
                       .otherwise(F.col("nav")).alias("nav"))
            .join(F.broadcast(listed), "date", "left_semi"))
    return with_log_return(kept, "nav", "period_return").select(
        "account_id", "date", "nav", "period_return")


def rate_series(rates: DataFrame, tenor: str) -> DataFrame:
    """date, rate_pct of one tenor: non-null quotes, one per date."""
    return (rates.filter((F.col("tenor") == tenor) & F.col("rate_pct").isNotNull())
            .groupBy("date").agg(F.max("rate_pct").alias("rate_pct")))


def fixed_risk_free_rate(rates: DataFrame, config: ContestConfig = DEFAULT,
                         start_date: dt.date | None = None) -> DataFrame:
    """The tenor's quote on the last date on or before the start, as a daily rate."""
    start = start_date or config.start_date
    s = rate_series(rates, config.rf_tenor).filter(F.col("date") <= F.lit(start))
    last = s.agg(F.max_by(F.struct("date", "rate_pct"), "date").alias("q"))
    return (last.filter(F.col("q").isNotNull())
            .select(F.col("q.date").alias("quote_date"), F.col("q.rate_pct").alias("rate_pct"))
            .withColumn("rf_daily", F.col("rate_pct") / 100 / config.periods_per_year))


def with_risk_free(returns: DataFrame, rates: DataFrame, config: ContestConfig = DEFAULT) -> DataFrame:
    """``returns`` with rf: the tenor's rate on the last quote date on or before each date, daily.

    Every quote is spread over the days until the next one, and later dates use the last day of this
    calendar, so the returns are read once and the window runs over one row for each quoted day.
    """
    quotes = cut_lineage(rate_series(rates, config.rf_tenor).select(
        "date", (F.col("rate_pct") / 100 / config.periods_per_year).alias("rf")))
    upto = F.coalesce(F.date_sub(F.lead("date").over(Window.orderBy("date")), 1), "date")
    calendar = quotes.withColumn("_upto", upto).select(F.explode(F.sequence("date", "_upto")).alias("_day"), "rf")
    day = F.least("date", quotes.agg(F.max("date")).scalar())
    return returns.withColumn("_on", day).join(
        F.broadcast(calendar), F.col("_on") == F.col("_day"), "left").drop("_on", "_day")


def account_ledger(nav: DataFrame, closes: DataFrame, rates: DataFrame,
                   config: ContestConfig = DEFAULT) -> DataFrame:
    """Per account, NAV, 3-month rate and benchmark close side by side, with log returns.

    Dates are the account's report dates plus benchmark dates between its first
    and last report.  The benchmark side holds one row per calendar day, so it
    is broadcast and keeps the days of each account's date range that it has.
    """
    reports = nav.filter(F.col("date") >= F.lit(config.start_date)).select(
        "account_id", "date", "nav")
    span = reports.groupBy("account_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    in_span = (span.select("account_id", F.explode(F.sequence("_lo", "_hi")).alias("date"))
               .join(F.broadcast(closes.select("date")), "date", "left_semi"))
    keys = reports.join(in_span, ["account_id", "date"], "full")
    rate = rate_series(rates, config.rf_tenor).select("date", F.col("rate_pct").alias("rate_3mo"))
    ledger = (keys.join(F.broadcast(closes.select("date", F.col("close").alias("_c"))), "date", "left")
              .join(F.broadcast(rate), "date", "left")
              .select("account_id", "date",
                      round_half_away("nav", 2).alias("nav"), "rate_3mo",
                      round_half_away("_c", 2).alias("benchmark_close")))
    w = by_account()
    return ledger.select(
        "account_id", "date", "nav", "rate_3mo", "benchmark_close",
        log_ratio(F.col("nav"), F.lag("nav").over(w)).alias("nav_return"),
        log_ratio(F.col("benchmark_close"), F.lag("benchmark_close").over(w)).alias("benchmark_return"))

"""Scoring jobs: landed statement rows to clean NAV, returns and metrics.

Every function takes a session and the folder holding the landed tables and
returns a DataFrame; the optional ``out`` folder makes a job also write its
table(s) there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig
from tierboard.functions.columns import is_finite
from tierboard.operators import metrics as M
from tierboard.operators import returns as RT
from tierboard.operators.index_fits import multi_benchmark_alpha_beta as multi_fits
from tierboard.plans.context import ContestData
from tierboard.session import cut_lineage, new_folder
from tierboard.sources import nav as N
from tierboard.sources import quotes as Q
from tierboard.sources.sinks import write_parquet
from tierboard.sources.yields import parse_yield_pages as _parse_yields


def load_nav_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean NAV per account and report date; invalid rows are quarantined.

    Writes ``<out>/nav`` and ``<out>/nav_quarantine`` (the rejected rows with
    their reason) and returns the written clean table.  ``out`` is a new folder
    in the shared checkpoint folder unless given.
    """
    out = out or new_folder(spark, "nav")
    checked = cut_lineage(N.checked_values(ContestData(spark, root).nav_rows))
    write_parquet(checked.filter("reason is not null").select(*N.REJECT_COLUMNS), f"{out}/nav_quarantine")
    write_parquet(checked.filter("reason is null").select(*N.CLEAN_COLUMNS), f"{out}/nav", partition_by=["date"])
    return spark.read.parquet(f"{out}/nav").select(*N.CLEAN_COLUMNS)


def nav_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that fail validation, with the first rule they break."""
    return N.nav_rejects(ContestData(spark, root).nav_rows)


def nav_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Account days delivered more than once with different totals."""
    return N.nav_conflicts(ContestData(spark, root).nav_rows)


def benchmark_closes(spark: SparkSession, root: str, symbol: str | None = None,
                     config: ContestConfig = DEFAULT) -> DataFrame:
    """Daily close of the benchmark index from the look-back start."""
    return Q.benchmark_closes(ContestData(spark, root, config).quotes, symbol, config=config)


def index_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log returns of every index symbol between consecutive quote dates."""
    return RT.index_returns(Q.daily_closes(ContestData(spark, root).quotes))


def log_returns(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Daily log return of each account's NAV against its previous report day."""
    return RT.log_returns(ContestData(spark, root, config).nav, config)


def benchmark_returns(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Benchmark close and log return over each account's own report gaps."""
    data = ContestData(spark, root, config)
    return RT.benchmark_returns(data.nav, data.closes, config)


def align_returns(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Account and benchmark-index daily returns paired on shared dates."""
    data = ContestData(spark, root, config)
    idx = RT.index_returns(Q.daily_closes(
        data.quotes.filter(F.col("symbol") == config.benchmark_symbol)))
    return RT.align_returns(RT.log_returns(data.nav, config), idx)


def running_gmrr(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Running geometric mean return of each account."""
    data = ContestData(spark, root, config)
    return M.running_returns(data.nav, config, with_vol=False).select("account_id", "date", "gmrr")


def running_volatility(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Running sample standard deviation of each account's daily log returns."""
    data = ContestData(spark, root, config)
    return M.running_returns(data.nav, config).select("account_id", "date", "vol")


def running_sharpe(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Running excess return and Sharpe ratio of each account."""
    data = ContestData(spark, root, config)
    return M.running_returns(data.nav, config).select(
        "account_id", "date", "excess_return", "sharpe")


def running_alpha_beta(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Running daily alpha and beta of each account against the benchmark."""
    return ContestData(spark, root, config).metrics.select("account_id", "date", "alpha", "beta")


def running_excess_gmrr(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Running geometric mean of each account's daily excess returns."""
    return M.running_excess_gmrr(ContestData(spark, root, config).nav, config)


def score_accounts(spark: SparkSession, root: str, config: ContestConfig = DEFAULT,
                   out: str | None = None) -> DataFrame:
    """Score every account on every report day and write ``<out>/metrics``.

    An account's rows lie together in one file, in date order, so reads of single
    accounts skip most row groups.  ``out`` is a new folder in the shared checkpoint
    folder unless given.
    """
    out = out or new_folder(spark, "metrics")
    metrics = ContestData(spark, root, config).metrics
    write_parquet(metrics.repartition("account_id").sortWithinPartitions("account_id", "date"),
                  f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def multi_benchmark_alpha_beta(spark: SparkSession, root: str,
                               config: ContestConfig = DEFAULT) -> DataFrame:
    """Running alpha and beta of every account against each index symbol."""
    data = ContestData(spark, root, config)
    return multi_fits(data.nav, data.index_closes, data.symbols, config)


def geometric_mean_return(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Whole-period geometric mean return per account, propagating gaps."""
    return M.geometric_mean_return(M.returns_after_first(ContestData(spark, root, config).nav, config))


def volatility(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Whole-period sample standard deviation of each account's returns."""
    return M.volatility(M.returns_after_first(ContestData(spark, root, config).nav, config))


def period_summary(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Whole-period return, excess return, volatility and Sharpe, skipping gaps."""
    data = ContestData(spark, root, config)
    return M.period_summary(RT.log_returns(data.nav, config), config.rf_daily)


def benchmark_fit(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Whole-period least-squares fit on the benchmark, alpha annualised, rounded."""
    return M.benchmark_fit(ContestData(spark, root, config).metrics, config)


def parse_yield_pages(spark: SparkSession, root: str) -> DataFrame:
    """Daily government yields by tenor from the rate pages."""
    return _parse_yields(ContestData(spark, root).table("yield_pages", ["page_id", "html"]))


def fixed_risk_free_rate(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Daily risk-free rate fixed from the 3-month yield on the start date."""
    return RT.fixed_risk_free_rate(parse_yield_pages(spark, root), config)


def excess_sharpe_report(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Second Sharpe per account (excess geometric mean over raw volatility), best first."""
    data = ContestData(spark, root, config)
    ret = M.returns_after_first(data.nav, config)
    scored = M.excess_sharpe(RT.with_risk_free(ret, parse_yield_pages(spark, root), config))
    roster = data.roster.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max(F.struct("trader_name", "organization")).alias("r")).select("account_id", "r.*")
    joined = scored.join(roster, "account_id", "full")
    return (joined.filter(is_finite("sharpe"))
            .select("account_id", "trader_name", "organization", "excess_gmrr", "vol", "sharpe")
            .orderBy(F.col("sharpe").desc(), "account_id"))


def account_ledger(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Per account: NAV, 3-month rate and benchmark close with both log returns."""
    data = ContestData(spark, root, config)
    return RT.account_ledger(data.nav, data.closes, parse_yield_pages(spark, root), config)


def on_report_dates(spark: SparkSession, root: str,
                    report_dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Log returns between listed report dates only (default: every Friday)."""
    return RT.on_report_dates(ContestData(spark, root).nav, report_dates)


def nest_statements(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Each account's scored history packed into one ordered list.

    A history holds one entry per report day, so a list is bounded by the
    calendar, not by the data volume.
    """
    m = ContestData(spark, root, config).metrics
    entry = F.struct("date", "nav", "daily_return", "gmrr", "vol", "sharpe")
    return (m.groupBy("account_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("history"))
            .select("account_id", F.size("history").cast("int").alias("n_days"), "history"))


def unnest_statements(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Packed histories unpacked again: one row per account and day, with the list length.

    The inverse of ``nest_statements``; a check that packing loses nothing.
    """
    packed = nest_statements(spark, root, config)
    return packed.select("account_id", "n_days", F.inline("history")).select(
        "account_id", "date", "nav", "daily_return", "gmrr", "vol", "sharpe", "n_days")

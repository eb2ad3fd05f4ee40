"""How accounts move with indices: running and final fits, and correlations, for any number of indices.

A symbol's return spans the account's own report gap.  Its closes on the two ends of a gap come
from a table with one row per date, which holds the closes of all symbols in one array and is
broadcast: it is bounded by the calendar and the list of symbols.  Rows are repeated per symbol
only after the shuffle by account, so what is shuffled doesn't grow with the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig
from tierboard.functions.columns import log_ratio
from tierboard.operators.returns import by_account, scoring_nav


def returns_by_symbol(nav: DataFrame, index_closes: DataFrame, symbols: DataFrame,
                      config: ContestConfig = DEFAULT) -> DataFrame:
    """account_id, date, place (of the row in the account's history), r, symbol, b.

    ``r`` is the account's return since its previous row and ``b`` the symbol's over the same
    days; null where a value or close is missing.  Every row appears once per symbol of ``symbols``.
    """
    names = symbols.agg(F.sort_array(F.collect_set("symbol")).alias("all")).scalar()
    found = F.map_from_entries(F.collect_list(F.struct("symbol", "close")))
    closes = (index_closes.groupBy("date", "symbol").agg(F.max("close").alias("close")).groupBy("date").agg(found.alias("found"))
              .withColumn("names", names)
              .select("date", F.transform("names", lambda s: F.try_element_at("found", s)).alias("closes")))
    w = by_account()
    # Rows are few bytes here but repeated for every symbol below, and sorted again.  The planner
    # doesn't foresee that and would gather them in few tasks, which then spill.
    n = int(nav.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = scoring_nav(nav, config).repartition(n, "account_id").select(
        "account_id", "date", F.row_number().over(w).alias("place"), F.lag("date").over(w).alias("from"),
        log_ratio(F.col("nav"), F.lag("nav").over(w)).alias("r"))
    ends = (rows.join(F.broadcast(closes.select("date", F.col("closes").alias("now"))), "date", "left")
            .join(F.broadcast(closes.select(F.col("date").alias("from"), F.col("closes").alias("before"))), "from", "left")
            .withColumn("names", names))
    each = ends.select("account_id", "date", "place", "r", "now", "before", F.posexplode("names").alias("at", "symbol"))
    return each.select("account_id", "date", "place", "r", "symbol", log_ratio(F.get("now", F.col("at")), F.get("before", F.col("at"))).alias("b"))


_FIT = {"_n": F.regr_count, "_a": F.regr_intercept, "_s": F.regr_slope, "_m": F.regr_avgy}


def _fitted(rows: str):
    """alpha and beta from the sums above; a fit needs three rows, and a slope two pairs."""
    ready = F.col(rows) >= 3
    return (F.when(ready & (F.col("_n") >= 1), F.coalesce("_a", "_m")).alias("alpha"),
            F.when(ready & (F.col("_n") >= 2), F.col("_s")).alias("beta"))


def multi_benchmark_alpha_beta(nav: DataFrame, index_closes: DataFrame, symbols: DataFrame,
                               config: ContestConfig = DEFAULT) -> DataFrame:
    """Running alpha and beta of every account against each index symbol.

    The windows reuse the partitioning by account.
    """
    run = Window.partitionBy("account_id", "symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = returns_by_symbol(nav, index_closes, symbols, config).select(
        "*", *[f("r", "b").over(run).alias(name) for name, f in _FIT.items()])
    return staged.select("account_id", "date", "symbol", F.col("b").alias("benchmark_return"), *_fitted("place"))


def final_fits(nav: DataFrame, index_closes: DataFrame, symbols: DataFrame, config: ContestConfig = DEFAULT) -> DataFrame:
    """account_id, symbol, alpha, beta: the running fit's values on each account's last row.

    A growing window's last value is the aggregate over the whole history, so this is a grouped fit.
    """
    fits = returns_by_symbol(nav, index_closes, symbols, config).groupBy("account_id", "symbol").agg(
        F.max("place").alias("_rows"), *[f("r", "b").alias(name) for name, f in _FIT.items()])
    return fits.select("account_id", "symbol", *_fitted("_rows"))


def index_correlations(nav: DataFrame, index_closes: DataFrame, symbols: DataFrame, config: ContestConfig = DEFAULT,
                       min_dates: int = 3) -> DataFrame:
    """account_id, symbol, n_dates and the Pearson correlation of account and index returns.

    Null below ``min_dates`` shared dates or where either side never changes.
    """
    both = returns_by_symbol(nav, index_closes, symbols, config).withColumns(
        {"x": F.when(F.col("b").isNotNull(), F.col("r")), "y": F.when(F.col("r").isNotNull(), F.col("b"))})
    moves = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    n = F.regr_count("r", "b")
    return both.groupBy("account_id", "symbol").agg(
        n.alias("n_dates"), F.when(moves & (n >= min_dates), correlation).alias("correlation"))

"""Index quotes: one close per symbol and day.

Quotes can repeat a day (same close, other high and low) and can have a null
close.  The per-day reduction is a grouped ``max`` of the non-null closes; the
result holds at most one row per symbol and calendar day, a size that does not
grow with the number of accounts, which is what lets it be broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig

QUOTE_COLUMNS = ["symbol", "quote_date", "close"]


def daily_closes(quotes: DataFrame) -> DataFrame:
    """symbol, date, close: one row per symbol and date that has a non-null close."""
    return (
        quotes.filter(F.col("close").isNotNull())
        .groupBy("symbol", F.col("quote_date").alias("date"))
        .agg(F.max("close").alias("close"))
    )


def benchmark_closes(quotes: DataFrame, symbol: str | None = None,
                     start_date: dt.date | None = None,
                     lookback_days: int | None = None,
                     config: ContestConfig = DEFAULT) -> DataFrame:
    """date, close of one symbol from ``lookback_days`` before the start date."""
    symbol = symbol or config.benchmark_symbol
    start = start_date or config.start_date
    back = config.benchmark_lookback_days if lookback_days is None else lookback_days
    first = start - dt.timedelta(days=back)
    picked = quotes.filter((F.col("symbol") == F.lit(symbol)) & (F.col("quote_date") >= F.lit(first)))
    return daily_closes(picked).select("date", "close")


def index_closes_since(quotes: DataFrame, config: ContestConfig = DEFAULT) -> DataFrame:
    """symbol, date, close of every symbol from the look-back start."""
    first = config.start_date - dt.timedelta(days=config.benchmark_lookback_days)
    return daily_closes(quotes.filter(F.col("quote_date") >= F.lit(first)))

"""What a whole season's standings say about each trader: gaps, records and streaks.

Dates are compared on the scoring calendar: consecutive scoring dates are neighbours, however
many days lie between them.  The calendar has one row per date and is broadcast; a trader has
at most one row per date, so windows by trader never grow with the field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_dates(dates: DataFrame) -> DataFrame:
    """date, k: each distinct date and its place, from 1, among them."""
    return dates.select("date").distinct().withColumn("k", F.row_number().over(Window.orderBy("date")))


def missing_stretches(metrics: DataFrame) -> DataFrame:
    """Stretches of scoring dates on which a trader has no row, after their first one.

    ``metrics`` has trader_name, account_id, date and sharpe; a scoring date is one on which
    anybody has a Sharpe ratio.
    """
    days = metrics.groupBy("date").agg((F.count("sharpe") > 0).alias("scoring"))
    calendar = (days.withColumn("k", F.count_if("scoring").over(Window.orderBy("date")))
                .withColumn("last", F.max("k").over(Window.partitionBy())))
    trader = Window.partitionBy("trader_name", "account_id")
    # A first row on no scoring date stands for the scoring date before it.
    present = (metrics.select("trader_name", "account_id", "date").join(F.broadcast(calendar), "date")
               .withColumn("started", F.min("date").over(trader)).filter(F.col("scoring") | (F.col("date") == F.col("started"))))
    gaps = (present.withColumn("next", F.lead("k").over(trader.orderBy("date")))
            .withColumn("until", F.coalesce(F.col("next") - 1, F.col("last"))).filter(F.col("until") > F.col("k")))
    dates = calendar.filter("scoring")
    begin = dates.select((F.col("k") - 1).alias("k"), F.col("date").alias("first_missing"))
    end = dates.select(F.col("k").alias("until"), F.col("date").alias("last_missing"))
    return gaps.join(F.broadcast(begin), "k").join(F.broadcast(end), "until").select(
        "trader_name", "account_id", "first_missing", "last_missing",
        (F.col("until") - F.col("k")).alias("n_dates"), F.col("next").isNull().alias("still_missing"))


def season_records(standings: DataFrame) -> DataFrame:
    """Per trader: ranked dates, last and best rank, time in the top tier, promotions and relegations."""
    by_trader = Window.partitionBy("trader_name").orderBy("k")
    top = F.col("tier") == 1
    before = F.lag("tier").over(by_trader)
    rows = standings.join(F.broadcast(numbered_dates(standings)), "date").select(
        "trader_name", "date", "k", "tier", "overall_rank",
        F.coalesce(F.col("tier") < before, F.lit(False)).alias("up"), F.coalesce(F.col("tier") > before, F.lit(False)).alias("down"),
        # Within an unbroken run of top dates, the calendar and the count of such dates move together.
        F.when(top, F.col("k") - F.count_if(top).over(by_trader)).alias("run"))
    place = F.row_number().over(Window.partitionBy("trader_name", "run").orderBy("k"))
    runs = rows.withColumn("in_run", F.when(F.col("run").isNotNull(), place).otherwise(0))
    last, best = F.max(F.struct("date", "overall_rank")), F.min(F.struct("overall_rank", "date"))
    return runs.groupBy("trader_name").agg(
        F.count(F.lit(1)).alias("n_dates"), last["date"].alias("last_date"), last["overall_rank"].alias("last_rank"),
        best["overall_rank"].alias("best_rank"), best["date"].alias("best_date"), F.count_if(top).alias("top_tier_dates"),
        F.max("in_run").cast("long").alias("longest_top_run"), F.count_if("up").alias("promotions"),
        F.count_if("down").alias("relegations"))

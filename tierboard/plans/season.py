"""Season reports: who stopped reporting, each trader's record, and luck against skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig
from tierboard.operators import resampling as RS
from tierboard.operators import season as S
from tierboard.plans.context import ContestData
from tierboard.session import cut_lineage


def missing_reports(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Stretches of scoring dates on which a participant has no account value and so isn't ranked."""
    return S.missing_stretches(ContestData(spark, root, config).participant_metrics)


def season_records(spark: SparkSession, root: str, config: ContestConfig = DEFAULT) -> DataFrame:
    """Each ranked trader's season: best and last rank, time in the top tier, promotions and relegations."""
    return S.season_records(ContestData(spark, root, config).standings)


def prize_chances(spark: SparkSession, root: str, draws: int = 1000, prizes: int = 5, seed: int = 1,
                  config: ContestConfig = DEFAULT) -> DataFrame:
    """How often each trader of the last standings would win a prize, or reach the top tier, if
    the contest's days were drawn anew ``draws`` times."""
    if prizes > config.tier_size:
        raise ValueError("prizes beyond the top tier are not supported")
    data = ContestData(spark, root, config)
    latest = cut_lineage(data.latest_standings().filter(F.col("gmrr").isNotNull()).select("trader_name", "account_id", "date", "overall_rank"))
    returns = (data.participant_metrics.select("account_id", F.col("date").alias("day"), "daily_return")
               .join(latest.select("account_id", "date"), "account_id")
               .filter((F.col("day") <= F.col("date")) & F.col("daily_return").isNotNull()).drop("date"))
    days = [r.day for r in returns.select("day").distinct().orderBy("day").collect()]  # bounded by the calendar
    if not days:  # nobody has a return, so there is nothing to draw
        return latest.select("trader_name", "overall_rank", F.lit(0.0).alias("prize_chance"), F.lit(0.0).alias("top_tier_chance"))
    found = F.map_from_entries(F.collect_list(F.struct("day", "daily_return")))
    histories = returns.groupBy("account_id").agg(found.alias("found")).select(
        "account_id", F.transform(F.lit(days), lambda d: F.try_element_at("found", d)).alias("returns"))
    top = RS.top_tier_draws(histories, len(days), draws, config, seed)
    chances = top.groupBy("account_id").agg((F.count_if(F.col("overall_rank") <= prizes) / draws).alias("prize_chance"),
                                            (F.count(F.lit(1)) / draws).alias("top_tier_chance"))
    return latest.join(chances, "account_id", "left").select(
        "trader_name", "overall_rank", F.coalesce("prize_chance", F.lit(0.0)).alias("prize_chance"),
        F.coalesce("top_tier_chance", F.lit(0.0)).alias("top_tier_chance"))

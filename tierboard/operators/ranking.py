"""Daily tiered rankings.

Each scoring date, participants are sorted by geometric mean return and cut
into tiers of ``tier_size``; inside a tier they are ordered by Sharpe ratio.
Two stages keep a tiny return with an even tinier volatility from winning.

Plan shape: each date's field is range-partitioned on ``(date, -gmrr, account_id)``
(see ``positions``), so a date with millions of traders is spread over many
tasks.  Ordering inside a tier is a window over
``(date, tier)``, whose groups hold at most ``tier_size`` rows (a bracket at
most ``2 * size - 1``).  Per-date tallies are grouped aggregates; the list of
dates they produce is bounded by the calendar and broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig
from tierboard.operators.positions import ordered_positions

log = logging.getLogger(__name__)

STANDINGS_COLUMNS = ["date", "trader_name", "account_id", "gmrr", "vol", "sharpe",
                     "tier", "tier_rank", "rank_label", "overall_rank"]


def roster_pairs(roster_clean: DataFrame) -> DataFrame:
    """Distinct (account_id, trader_name) pairs of the cleaned roster, both present."""
    return (roster_clean.filter(F.col("account_id").isNotNull() & F.col("trader_name").isNotNull())
            .select("account_id", "trader_name").distinct())


def one_account_per_trader(roster_clean: DataFrame, active_accounts: DataFrame) -> DataFrame:
    """Per roster name, the smallest account id that has statements, and how many it has."""
    pairs = roster_pairs(roster_clean).join(active_accounts, "account_id", "left_semi")
    return pairs.groupBy("trader_name").agg(
        F.min("account_id").alias("account_id"),
        F.count_distinct("account_id").alias("n_accounts"))


def participants(roster_clean: DataFrame, scored_accounts: DataFrame) -> DataFrame:
    """trader_name, account_id of the traders who are ranked: one account per name.

    Each name first keeps its smallest account among those with metrics; an account
    left with several names then keeps the smallest name, and its other names are not
    ranked.  The mapping is one to one, so no trader is ranked twice on a date.
    """
    chosen = one_account_per_trader(roster_clean, scored_accounts)
    return chosen.groupBy("account_id").agg(F.min("trader_name").alias("trader_name")).select(
        "trader_name", "account_id")


def scored_account_ids(nav: DataFrame, config: ContestConfig = DEFAULT) -> DataFrame:
    """Accounts that have metrics: those with a clean NAV row in the scoring period.

    Read from the clean NAV rather than the metrics so the windows run once.
    """
    return nav.filter(F.col("date") >= F.lit(config.start_date)).select("account_id").distinct()


def participant_metrics(metrics: DataFrame, parts: DataFrame) -> DataFrame:
    return metrics.join(parts, "account_id", "inner")


def scoring_dates(field: DataFrame) -> DataFrame:
    """date, n_traders, n_with_sharpe for dates where some participant has a Sharpe."""
    return (field.groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_traders"), F.count("sharpe").alias("n_with_sharpe"))
            .filter(F.col("n_with_sharpe") > 0))


def day_field(pm: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Participant rows, optionally only on ``dates`` (a table bounded by the calendar)."""
    if dates is None:
        return pm
    return pm.join(F.broadcast(dates.select("date")), "date", "left_semi")


def latest_scoring_date(pm: DataFrame, as_of=None) -> DataFrame:
    """One-row table: the last scoring date (on or before ``as_of`` if given)."""
    days = scoring_dates(pm)
    if as_of is not None:
        days = days.filter(F.col("date") <= F.lit(as_of))
    return days.agg(F.max("date").alias("date")).filter(F.col("date").isNotNull())


def _sharpe_then(position: str):
    # Sharpe descending puts +Infinity first, then finite values, -Infinity, null.
    return [F.col("sharpe").desc_nulls_last(), F.col(position).asc()]


def _positions_on_scoring_dates(field: DataFrame, key: str, materialized: bool = False) -> DataFrame:
    """Number each date's rows by ``key`` descending (ties by account) and drop
    dates where nobody has a Sharpe ratio; adds ``_pos`` and the date's ``_n``.

    ``materialized`` says the field already reads from a checkpoint (or a
    written table), so it need not be materialised again before numbering.
    """
    order = [F.col(key).desc_nulls_last(), F.col("account_id").asc()]
    pos = ordered_positions(field, ["date"], order, out="_pos",
                            group_counts={"_n": None, "_n_sharpe": "sharpe"},
                            materialize_input=not materialized)
    return pos.filter(F.col("_n_sharpe") > 0).drop("_n_sharpe")


def assign_tiers(field: DataFrame, tier_size: int = 10, materialized: bool = False,
                 accounts: DataFrame | None = None) -> DataFrame:
    """Tiers of ``tier_size`` by gmrr (ties by account), Sharpe order inside a tier.

    Only scoring dates (some participant has a Sharpe ratio) are ranked.  Rows come out in
    ranges of dates, so a table partitioned by date is written without another shuffle.
    With ``accounts``, a table of a few accounts, only the tiers that hold one of them come out.
    """
    positions = _positions_on_scoring_dates(field, "gmrr", materialized)
    if accounts is None:
        return _in_tiers(positions, tier_size, by_range=True).drop("_n")
    tiered = positions.withColumn("_tier", F.floor((F.col("_pos") - 1) / tier_size))
    theirs = tiered.join(F.broadcast(accounts), "account_id", "left_semi").select("date", "_tier")  # one row a day each
    return _in_tiers(tiered.join(F.broadcast(theirs), ["date", "_tier"], "left_semi"), tier_size).drop("_n", "_tier")


def _in_tiers(positions: DataFrame, tier_size: int, by_range: bool = False) -> DataFrame:
    """Tiers and ranks from each row's place by return, ``_pos``."""
    tiered = positions.withColumn("tier", (F.floor((F.col("_pos") - 1) / tier_size) + 1).cast("int"))
    if by_range:  # the window below takes any partitioning that keeps a tier together
        tiered = tiered.repartitionByRange("date", "tier")
    in_tier = Window.partitionBy("date", "tier").orderBy(*_sharpe_then("_pos"))
    return with_overall_rank(tiered.withColumn("tier_rank", F.row_number().over(in_tier)), tier_size).drop("_pos")


def with_overall_rank(tiered: DataFrame, tier_size: int) -> DataFrame:
    """Add the label and the overall rank that follow from ``tier`` and ``tier_rank``; null without them."""
    return (tiered.withColumn("rank_label", F.concat(F.col("tier").cast("string"), F.lit("."), F.col("tier_rank").cast("string")))
            .withColumn("overall_rank", ((F.col("tier") - 1) * tier_size + F.col("tier_rank")).cast("int")))


def leaders(day: DataFrame, k: int, config: ContestConfig = DEFAULT) -> DataFrame:
    """The first ``k`` places of one scoring date's field.

    Only the tiers that hold them can matter, so every task keeps that many of its rows and
    the rest is neither sorted nor shuffled.
    """
    size = config.tier_size
    order = [F.col("gmrr").desc_nulls_last(), F.col("account_id").asc()]
    first = day.orderBy(*order).limit(-(-k // size) * size)
    numbered = first.withColumn("_pos", F.row_number().over(Window.partitionBy("date").orderBy(*order)))
    return _in_tiers(numbered, size).filter(F.col("overall_rank") <= k).select(*STANDINGS_COLUMNS)


def daily_standings(pm: DataFrame, config: ContestConfig = DEFAULT, dates: DataFrame | None = None,
                    materialized: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Standings of every scoring date (or of ``dates`` only), with the columns ``keep`` of ``pm``."""
    field = day_field(pm, dates).select("date", "trader_name", "account_id", "gmrr", "vol", "sharpe", *keep)
    return assign_tiers(field, config.tier_size, materialized).select(*STANDINGS_COLUMNS, *keep)


def ranks_by_account(pm: DataFrame, config: ContestConfig = DEFAULT, materialized: bool = False,
                     accounts: DataFrame | None = None) -> DataFrame:
    """account_id, ranks: each ranked account's tier and place in it by scoring date, as a map.

    Only what decides a rank is shuffled.  See ``packed_ranks``.  With ``accounts``, a table of a
    few accounts, the whole field is still put in order, but only their ranks are returned.
    """
    field = pm.select("date", "account_id", "gmrr", "sharpe")
    ranked = assign_tiers(field, config.tier_size, materialized, accounts)
    return packed_ranks(ranked if accounts is None else ranked.join(F.broadcast(accounts), "account_id", "left_semi"))


def packed_ranks(standings: DataFrame) -> DataFrame:
    """The ranks of standings as one row for each account, which holds at most one entry a day.

    Scores lie with their account, so ranks in this form join them without a shuffle of the scores.
    """
    entry = F.struct("date", F.struct("tier", "tier_rank").alias("rank"))
    return (standings.select("account_id", "date", "tier", "tier_rank").repartition("account_id")
            .groupBy("account_id").agg(F.map_from_entries(F.collect_list(entry)).alias("ranks")))


def with_ranks(scores: DataFrame, tier_size: int) -> DataFrame:
    """Replace the map ``ranks`` by the rank columns of each row's date, null where it isn't ranked."""
    rank = F.try_element_at("ranks", F.col("date"))
    return with_overall_rank(scores.withColumns({"tier": rank["tier"], "tier_rank": rank["tier_rank"]}), tier_size).drop("ranks")


def assign_brackets(pm: DataFrame, size: int = 10, materialized: bool = False) -> DataFrame:
    """Variant ranking: brackets by excess return; the remainder joins the last full bracket."""
    field = pm.select("date", "trader_name", "account_id", "excess_return", "sharpe")
    pos = _positions_on_scoring_dates(field, "excess_return", materialized)
    last_full = F.greatest(F.floor(F.col("_n") / size), F.lit(1))
    bracketed = pos.withColumn("bracket", F.least(F.floor((F.col("_pos") - 1) / size) + 1,
                                                   last_full).cast("int"))
    w = Window.partitionBy("date", "bracket").orderBy(*_sharpe_then("_pos"))
    return (bracketed.withColumn("bracket_rank", F.row_number().over(w))
            .withColumn("label", F.concat_ws("-", F.col("bracket").cast("string"),
                                             F.col("bracket_rank").cast("string")))
            .select("date", "trader_name", "bracket", "bracket_rank", "label"))


def find_ties(standings: DataFrame) -> DataFrame:
    """Traders sharing exactly the same gmrr and Sharpe on a date.

    Group sizes are a partial aggregate joined back on the key; a tie group
    holding many traders (idle accounts all tie) is then a skewed join key,
    which adaptive execution splits, rather than one window partition.
    """
    known = standings.filter(F.col("gmrr").isNotNull() & F.col("sharpe").isNotNull())
    keys = ["date", "gmrr", "sharpe"]
    sizes = (known.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"))
             .filter(F.col("group_size") >= 2))
    return known.join(sizes, keys, "inner").select(
        "date", "trader_name", "gmrr", "sharpe", "group_size")


def warn_duplicate_rankings(standings: DataFrame) -> int:
    """Log a warning for each trader ranked twice on one date; return how many."""
    dup = standings.groupBy("date", "trader_name").count().filter(F.col("count") > 1)
    n = dup.count()
    if n:
        sample = [tuple(r) for r in dup.limit(20).collect()]
        log.warning("%d trader-days are ranked more than once, e.g. %s", n, sample)
    return n

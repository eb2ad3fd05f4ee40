"""Inputs and shared intermediate tables of the contest jobs.

``ContestData`` reads the landed tables under one folder and derives the
tables several jobs share (clean NAV, metrics, participants, standings).
Properties are built once per object.  Most are plain lazy DataFrames, so
Spark plans each job as a whole; the participants' metrics, which ranking and
reports both read, are materialised once in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.config import DEFAULT, ContestConfig
from tierboard.operators import metrics as M
from tierboard.operators import ranking as R
from tierboard.sources import nav as N
from tierboard.sources import quotes as Q
from tierboard.session import cut_lineage
from tierboard.sources.roster import KEY_COLUMNS, ROSTER_COLUMNS, clean_roster
from tierboard.sources.tables import path_exists, read_table, table_path


class ContestData:
    def __init__(self, spark: SparkSession, root: str, config: ContestConfig = DEFAULT,
                 roster: DataFrame | None = None, fetched_before: dt.datetime | None = None,
                 nav: DataFrame | None = None):
        self.spark = spark
        self._nav = nav
        self._roster = roster
        self._fetched_before = fetched_before
        self.root = root
        self.config = config

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    def has_table(self, name: str) -> bool:
        return path_exists(self.spark, table_path(self.root, name))

    # ---- landed inputs --------------------------------------------------
    @cached_property
    def nav_rows(self) -> DataFrame:
        """Landed statement rows, or those fetched before the given time."""
        rows = self.table("nav_rows", N.RAW_COLUMNS)
        return rows if self._fetched_before is None else rows.filter(F.col("fetched_at") < F.lit(self._fetched_before))

    @cached_property
    def quotes(self) -> DataFrame:
        return self.table("index_quotes", Q.QUOTE_COLUMNS)

    @cached_property
    def roster(self) -> DataFrame:
        """The cleaned roster: the one given, or the landed table."""
        return self._roster if self._roster is not None else clean_roster(self.table("roster", ROSTER_COLUMNS))

    @cached_property
    def trader_key(self) -> DataFrame:
        return self.table("trader_key", KEY_COLUMNS)

    # ---- derived tables -------------------------------------------------
    @cached_property
    def nav(self) -> DataFrame:
        """Clean NAV, one row per account and report date: the table given, or from the landed rows."""
        return self._nav if self._nav is not None else N.load_nav(self.nav_rows)

    @cached_property
    def closes(self) -> DataFrame:
        return Q.benchmark_closes(self.quotes, config=self.config)

    @cached_property
    def index_closes(self) -> DataFrame:
        return Q.index_closes_since(self.quotes, self.config)

    @cached_property
    def symbols(self) -> DataFrame:
        """Every index symbol, once."""
        return self.quotes.select("symbol").filter(F.col("symbol").isNotNull()).distinct()

    @cached_property
    def metrics(self) -> DataFrame:
        """Every account's scored days."""
        return M.score(self.nav, self.closes, self.config)

    @cached_property
    def _scoring_nav(self) -> DataFrame:
        """Clean NAV of the scoring period, in a stored table, so that landed rows are read once.

        Who is ranked depends on which accounts have values here, and the scores on who is ranked.
        """
        if self._nav is not None:
            return self._nav
        return cut_lineage(self.nav.filter(F.col("date") >= F.lit(self.config.start_date)).select("account_id", "date", "nav"))

    @cached_property
    def scores(self) -> DataFrame:
        """``metrics`` from the stored NAV, for jobs that need them more than once.

        They come out partitioned by account.  A second use scores again, which shuffles the
        values alone; stored scores would have to be shuffled whole to join anything by account.
        """
        return M.score(self._scoring_nav, self.closes, self.config)

    @cached_property
    def participants(self) -> DataFrame:
        return cut_lineage(R.participants(self.roster, R.scored_account_ids(self._scoring_nav, self.config)))

    @cached_property
    def participant_metrics(self) -> DataFrame:
        """Metrics rows of the ranked traders, with trader_name.

        Materialised once in the checkpoint folder: the ranking has to fix its input before it
        numbers rows, and the reports read the same rows again.  Scores leave their windows
        partitioned by account, so the names join them without another shuffle of the scores.
        """
        return cut_lineage(R.participant_metrics(self.scores, self.participants))

    @cached_property
    def standings(self) -> DataFrame:
        return R.daily_standings(self.participant_metrics, self.config, materialized=True)

    def standings_until(self, day: Column) -> DataFrame:
        """Standings of the scoring dates up to ``day``, which may be a scalar subquery.

        A score depends on its own day and those before it, so later values are neither scored
        nor ranked.  They still count for who takes part.
        """
        scores = M.score(self._scoring_nav.filter(F.col("date") <= day), self.closes, self.config)
        return R.daily_standings(R.participant_metrics(scores, self.participants), self.config)

    def leaders(self, k: int) -> DataFrame:
        """The first ``k`` traders on the last scoring date."""
        day = R.day_field(self.participant_metrics, R.latest_scoring_date(self.participant_metrics))
        return R.leaders(day, k, self.config)

    def latest_standings(self, as_of=None) -> DataFrame:
        """Standings of the last scoring date, ranking only that date's field."""
        day = R.latest_scoring_date(self.participant_metrics, as_of)
        return R.daily_standings(self.participant_metrics, self.config, dates=day,
                                 materialized=True)

    @cached_property
    def participant_profiles(self) -> DataFrame:
        """website and organization of each participant's roster row."""
        prof = self.roster.filter(F.col("account_id").isNotNull()).groupBy(
            "account_id", "trader_name").agg(F.max(F.struct("website", "organization")).alias("p")).select(
            "account_id", "trader_name", "p.*")  # both fields from one row
        return self.participants.join(prof, ["account_id", "trader_name"], "left")

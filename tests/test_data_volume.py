"""What the ranking and the fits shuffle, seen in their plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierboard.config import DEFAULT
from tierboard.operators import ranking as R
from tierboard.plans import  scoring
from tierboard.plans.context import ContestData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tiers_are_ranked_in_the_ranges_that_a_table_by_date_is_written_in(spark):
    field = spark.range(50).select(
        F.to_date(F.lit("2026-03-02")).alias("date"), F.format_string("t%02d", "id").alias("trader_name"),
        F.format_string("A%02d", "id").alias("account_id"), *[F.rand(1).alias(c) for c in ("gmrr", "vol", "sharpe", "nav")])
    plan = _plan(R.daily_standings(field, DEFAULT))
    assert re.search(r"rangepartitioning\(date#\d+ ASC NULLS FIRST, tier", plan)
    assert not re.search(r"hashpartitioning\(date#\d+, tier", plan) and "nav" not in plan


def test_names_join_scores_without_a_shuffle_of_the_scores(spark):
    data = ContestData(spark, data_dir("sf0.001"))
    assert set(data._scoring_nav.columns) == {"account_id", "date", "nav"}
    ranked = data.participant_metrics
    assert ranked.select("trader_name", "account_id").distinct().count() == data.participants.count() > 0


def test_rows_repeated_for_each_symbol_are_spread_over_all_partitions(spark):
    plan = _plan(scoring.multi_benchmark_alpha_beta(spark, data_dir("sf0.001")))
    n = spark.conf.get("spark.sql.shuffle.partitions")
    assert re.search(rf"hashpartitioning\(account_id#\d+, {n}\), REPARTITION_BY_NUM", plan)


def test_ranks_of_a_few_accounts_are_those_they_have_in_the_whole_field(spark):
    field = spark.range(120).select(
        F.to_date(F.lit("2026-03-02") + F.make_interval(days=F.col("id") % 3)).alias("date"), F.format_string("A%02d", F.floor(F.col("id") / 3)).alias("account_id"),
        F.round(F.rand(1), 1).alias("gmrr"), F.when(F.col("id") % 7 > 0, F.round(F.rand(2), 1)).alias("sharpe")).cache()
    few = spark.createDataFrame([("A05",), ("A31",), ("unknown",)], "account_id string")
    everyone = {r.account_id: r.ranks for r in R.ranks_by_account(field, DEFAULT).collect()}
    found = {r.account_id: r.ranks for r in R.ranks_by_account(field, DEFAULT, accounts=few).collect()}
    field.unpersist()
    assert len(everyone) == 40 and found == {a: everyone[a] for a in ("A05", "A31")}

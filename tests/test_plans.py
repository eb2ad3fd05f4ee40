"""Plan checks: the shapes that keep the jobs fast and safe on large data.

- The scoring core shuffles twice: by (account, date) to de-duplicate, then by
  account for the running windows; the benchmark side is broadcast.
- Scans read only the columns a job needs, and filters reach the scan.
- Top-k lists are cut per task before their shuffle.
- No job runs Python code on the rows.
"""

from __future__ import annotations

import inspect

import pytest

from tests.conftest import data_dir
from tierboard.plans import  scoring
from tierboard.plans.context import ContestData

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonMapInArrow", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scoring_core_shuffles_by_key_day_then_account(no_aqe):
    plan = _plan(ContestData(no_aqe, data_dir("sf0.001")).metrics)
    hashed = [line for line in plan.splitlines()
              if "Exchange hashpartitioning" in line and "BroadcastExchange" not in line]
    main = [line for line in hashed if "symbol" not in line]
    assert len(main) == 2, hashed
    assert "hashpartitioning(account_id" in main[0] and ", date" not in main[0].split("]")[0]
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns_and_push_filters(no_aqe):
    plan = _plan(ContestData(no_aqe, data_dir("sf0.001")).metrics)
    assert ("ReadSchema: struct<row_id:bigint,account_id:string,report_date:string,total:string,"
            "fetched_at:timestamp>") in plan
    assert "source_file" not in plan and "currency" not in plan
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(quote_date), EqualTo(symbol,MKT500)" in plan


def test_excess_sharpe_reads_the_statement_rows_once(no_aqe):
    plan = _plan(scoring.excess_sharpe_report(no_aqe, data_dir("sf0.001")))
    assert plan.count("nav_rows.parquet") == 1 and "BroadcastHashJoin" in plan

"""Report jobs over standings and metrics against their reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tierboard.plans import reports_sql, scoring, scoring_sql


RATE_CASES = {
    "parse_yield_pages": scoring_sql.PARSE_YIELD_PAGES,
    "fixed_risk_free_rate": scoring_sql.FIXED_RISK_FREE_RATE,
    "account_ledger": scoring_sql.ACCOUNT_LEDGER,
    "excess_sharpe_report": reports_sql.EXCESS_SHARPE_REPORT,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(RATE_CASES))
def test_rate_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(scoring, name)(spark, root)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(root, RATE_CASES[name])
    assert_same_rows(rows, df.columns, expected, cols)

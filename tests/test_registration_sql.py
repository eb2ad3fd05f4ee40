"""Sign-up and account jobs against their reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tierboard.plans import registration, registration_sql

CASES = {
    "parse_form_entries": registration_sql.PARSE_FORM_ENTRIES,
    "registrant_entry_counts": registration_sql.REGISTRANT_ENTRY_COUNTS,
    "registrant_profiles": registration_sql.REGISTRANT_PROFILES,
    "registration_summary": registration_sql.REGISTRATION_SUMMARY,
    "organization_counts": registration_sql.ORGANIZATION_COUNTS,
    "country_counts": registration_sql.COUNTRY_COUNTS,
    "distinct_organizations": registration_sql.DISTINCT_ORGANIZATIONS,
    "invite_batches": registration_sql.INVITE_BATCHES,
    "cleaned_accounts": registration_sql.CLEANED_ACCOUNTS,
    "reconcile_roster": registration_sql.RECONCILE_ROSTER,
    "address_lists": registration_sql.ADDRESS_LISTS,
    "emails_without_account": registration_sql.EMAILS_WITHOUT_ACCOUNT,
    "registration_status": registration_sql.REGISTRATION_STATUS,
    "chat_handles_by_account": registration_sql.CHAT_HANDLES_BY_ACCOUNT,
    "export_accounts_csv": registration_sql.EXPORT_ACCOUNTS_CSV,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(registration, name)(spark, root)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(root, CASES[name])
    assert_same_rows(rows, df.columns, expected, cols)

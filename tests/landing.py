"""Landing small tables that a test makes up, with the columns of the real ones."""

from __future__ import annotations

import datetime as dt

SCHEMAS = {
    "nav_rows": "row_id long, account_id string, report_date string, total string, currency string, "
                "fetched_at timestamp, source_file string",
    "statement_docs": "payload_id long, fetched_at timestamp, body string",
    "index_quotes": "symbol string, quote_date date, open double, high double, low double, close double, volume long",
    "roster": "account_id string, trader_name string, discord_username string, website string, organization string",
    "trader_key": "account_id string, tradername string, status string, participating boolean, email_ibkr string",
    "account_info": "account_id string, name string, master_name string, primary_email string, currency string, "
                    "date_opened string, fetched_at timestamp",
    "form_pages": "page_id long, fetched_at timestamp, body string",
    "email_rules": "seq long, registrants_email string, ibkr_info_email string, ignore string",
}
EVENING = dt.datetime(2026, 3, 1, 20, 0)


def land(spark, root, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as the landed table ``name``; short rows are filled up with nulls."""
    width = SCHEMAS[name].count(",") + 1
    full = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    spark.createDataFrame(full, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def land_contest(spark, root, values: dict[str, dict[dt.date, float]], days: list[dt.date]) -> None:
    """A contest in which the account of trader ``name`` has ``values[name]``; accounts follow the names' order."""
    names = sorted(values)
    rows = [(f"A{i:03d}", day, v) for i, n in enumerate(names) for day, v in values[n].items()]
    land(spark, root, "nav_rows", [(k, a, d.strftime("%Y%m%d"), str(v), "USD", EVENING, "f") for k, (a, d, v) in enumerate(rows)])
    land(spark, root, "index_quotes", [("MKT500", d, 1.0, 1.0, 1.0, 4000.0 + 7 * i * i, 1) for i, d in enumerate(days)])
    land(spark, root, "roster", [(f"A{i:03d}", n) for i, n in enumerate(names)])

"""The roster of registered traders and the private trader key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.functions.columns import blank_to_null, trim_ws

ROSTER_COLUMNS = ["account_id", "trader_name", "discord_username", "website", "organization"]
KEY_COLUMNS = ["account_id", "tradername", "status", "participating", "email_ibkr"]
# Status values that take a trader key row out of use.
RETIRED_STATUSES = ("deleted", "pending deletion")


def clean_roster(roster: DataFrame) -> DataFrame:
    """Trim every field (spaces, tabs, line breaks); empty and ``NA`` become null.

    One row per input row: rows that become identical all stay.
    """
    return roster.select(*[blank_to_null(c).alias(c) for c in ROSTER_COLUMNS])


def read_roster_csv(spark: SparkSession, path: str,
                    header_names: Mapping[str, str] | None = None) -> DataFrame:
    """A roster kept as header CSV, cleaned like the landed table.

    Every field is read as text; quoted commas, quotes and line breaks are
    kept, and padding (quoted or not) is trimmed afterwards, as are ``""`` and
    ``NA`` turned into null.  ``header_names`` maps file headers to roster
    columns (for example ``{"accountId": "account_id"}``).
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).csv(path))
    names = dict(header_names or {})
    renamed = raw.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in raw.columns])
    missing = [c for c in ROSTER_COLUMNS if c not in renamed.columns]
    if missing:
        raise ValueError(f"roster file lacks columns {missing}")
    return clean_roster(renamed)


def in_use(status: Column) -> Column:
    """A trader key row is in use unless deleted or pending deletion; null counts as in use."""
    return ~F.coalesce(status, F.lit("")).isin(*RETIRED_STATUSES)


def participating_accounts(trader_key: DataFrame) -> DataFrame:
    """Distinct account ids flagged as taking part (a null flag is not true)."""
    return (trader_key.filter(F.col("participating") & F.col("account_id").isNotNull())
            .select("account_id").distinct())


def participating_names(trader_key: DataFrame) -> DataFrame:
    """Trimmed trader names flagged as taking part and still in use."""
    return (trader_key.filter(F.coalesce(F.col("participating"), F.lit(False)) & in_use(F.col("status")))
            .select(trim_ws("tradername").alias("trader_name"))
            .filter(F.col("trader_name").isNotNull()).distinct())

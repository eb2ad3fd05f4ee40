"""Data-quality jobs over the trader key and account records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierboard.operators import quality as QC
from tierboard.sources.accounts import ACCOUNT_COLUMNS
from tierboard.sources.roster import KEY_COLUMNS
from tierboard.sources.tables import read_table


def _key(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trader_key", KEY_COLUMNS)


def duplicate_trader_names(spark: SparkSession, root: str) -> DataFrame:
    """Trader names repeated among trader key rows in use."""
    return QC.repeated(_key(spark, root), "tradername")


def duplicate_account_ids(spark: SparkSession, root: str) -> DataFrame:
    """Account ids repeated among trader key rows in use."""
    return QC.repeated(_key(spark, root), "account_id")


def traders_with_many_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Trader names holding several distinct active accounts."""
    return QC.many_active_accounts(_key(spark, root), "tradername")


def emails_with_many_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Broker e-mail addresses holding several distinct active accounts."""
    return QC.many_active_accounts(_key(spark, root), "email_ibkr")


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Account records without the columns that carry no information."""
    return QC.drop_empty_columns(read_table(spark, root, "account_info", ACCOUNT_COLUMNS))

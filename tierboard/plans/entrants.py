"""Jobs about the people behind the accounts: onboarding, several accounts, missing e-mail rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.functions.columns import blank_to_null
from tierboard.operators import linking as L
from tierboard.operators import quality as QC
from tierboard.operators import roster as RO
from tierboard.plans.context import ContestData
from tierboard.plans.registration import cleaned_accounts, parse_form_entries
from tierboard.session import cut_lineage
from tierboard.sources.roster import KEY_COLUMNS
from tierboard.sources.tables import read_table


def onboarding_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every registered name with its entries, matched accounts, first value and furthest stage.

    Names, addresses and accounts match many to many.  Entries are counted before that, and
    each account once for a name, so the matches inflate neither.
    """
    entries = parse_form_entries(spark, root).select(blank_to_null("trader_name").alias("trader_name"), "email")
    counted = cut_lineage(entries.filter(F.col("trader_name").isNotNull()).groupBy("trader_name", "email").agg(
        F.count(F.lit(1)).alias("n")))
    accounts = cleaned_accounts(spark, root).select("account_id", "primary_email")
    pairs = RO.match_entries(accounts, counted).select("trader_name", "account_id").distinct()
    started = ContestData(spark, root).nav.groupBy("account_id").agg(F.min("date").alias("first"))
    found = pairs.join(started, "account_id", "left").groupBy("trader_name").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.min("first").alias("first_report"))
    status = (F.when(F.col("first_report").isNotNull(), F.lit("reporting"))
              .when(F.col("n_accounts") > 0, F.lit("account")).otherwise(F.lit("registered")))
    return (counted.groupBy("trader_name").agg(F.sum("n").alias("n_entries")).join(found, "trader_name", "left")
            .select("trader_name", "n_entries", F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"),
                    "first_report", status.alias("status")))


def _comparable(c: str) -> Column:
    return F.lower(blank_to_null(c))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of entrants who hold several, found through shared addresses and trader names.

    Accounts that share either belong to one entrant, also through chains.  Accounts that the
    trader key lists only in rows out of use take no part.
    """
    key = read_table(spark, root, "trader_key", KEY_COLUMNS)
    used = QC.rows_in_use(key)
    retired = key.join(used.select("account_id"), "account_id", "left_anti").select("account_id")
    info = read_table(spark, root, "account_info", ["account_id", "primary_email"]).join(retired, "account_id", "left_anti")
    email, name = F.lit("email"), F.lit("name")
    values = cut_lineage(
        info.select("account_id", email.alias("kind"), _comparable("primary_email").alias("text"))
        .unionByName(used.select("account_id", email.alias("kind"), _comparable("email_ibkr").alias("text")))
        .unionByName(used.select("account_id", name.alias("kind"), _comparable("tradername").alias("text")))
        .filter(F.col("text").isNotNull()).distinct())
    groups = L.linked_groups(values.select(F.col("account_id").alias("node"), F.struct("kind", "text").alias("value")))
    groups = cut_lineage(groups.select(F.col("node").alias("account_id"), F.col("group").alias("entrant_id")))
    accounts = groups.groupBy("entrant_id").agg(F.count(F.lit(1)).alias("n_accounts")).filter(F.col("n_accounts") >= 2)
    texts = values.join(groups, "account_id").select("entrant_id", "kind", "text").distinct().groupBy("entrant_id").agg(
        F.count_if(F.col("kind") == email).alias("n_emails"), F.count_if(F.col("kind") == name).alias("n_names"))
    return groups.join(accounts, "entrant_id").join(texts, "entrant_id").select(
        "account_id", "entrant_id", "n_accounts", "n_emails", "n_names")


def suggest_email_rules(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    """Registrants without an account and unclaimed accounts whose addresses nearly agree.

    A rule that turns the account's address into the registrant's makes them match.
    """
    registered = cut_lineage(parse_form_entries(spark, root).select("email").filter(F.col("email").isNotNull()).distinct())
    accounts = cut_lineage(cleaned_accounts(spark, root).select("account_id", F.col("primary_email").alias("account_email"))
                           .filter(F.col("account_email").isNotNull()))
    matched = F.col("email") == F.col("account_email")
    people = registered.join(accounts, matched, "left_anti").select(
        F.col("email").alias("registrant_email"), _comparable("email").alias("left")).filter(F.col("left").isNotNull())
    unclaimed = accounts.join(registered, matched, "left_anti").withColumn("right", _comparable("account_email")).filter(
        F.col("right").isNotNull())
    near = L.nearly_equal(people, unclaimed, max_edits)
    return near.join(people, "left").join(unclaimed, "right").select("registrant_email", "account_id", "account_email", "edits")

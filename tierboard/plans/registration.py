"""Sign-up and account jobs: parsing payloads, reconciling the roster, admin reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.operators import roster as RO
from tierboard.session import cut_lineage, new_folder
from tierboard.sources import forms as FM
from tierboard.sources import statements as ST
from tierboard.sources.accounts import ACCOUNT_COLUMNS, latest_accounts
from tierboard.sources.roster import ROSTER_COLUMNS, clean_roster as _clean_roster
from tierboard.sources.sinks import read_csv, write_csv, write_separated
from tierboard.sources.tables import read_table

log = logging.getLogger(__name__)

EXPORT_COLUMNS = ["account_id", "name", "master_name", "primary_email", "currency", "date_opened"]
EXPORT_SCHEMA = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statement_docs", ["payload_id", "body"])


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "form_pages", ["page_id", "body"])


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_info", ACCOUNT_COLUMNS)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "email_rules",
                      ["seq", "registrants_email", "ibkr_info_email", "ignore"])


# ---- statements --------------------------------------------------------------

def parse_statements(spark: SparkSession, root: str, malformed_out: str | None = None) -> DataFrame:
    """Statement XML to one NAV row per payload, account and report date.

    Malformed payloads yield no rows; their ids are written to ``malformed_out``, a new
    folder unless given (``malformed_statement_payloads`` returns the same list).
    """
    lines = cut_lineage(ST.statement_lines(_docs(spark, root)))  # parsed once for both
    lines.filter("malformed").select("payload_id").write.mode("overwrite").parquet(malformed_out or new_folder(spark, "malformed"))
    return ST.typed_lines(lines)


def malformed_statement_payloads(spark: SparkSession, root: str) -> DataFrame:
    """payload_id of every statement payload that is not well-formed XML."""
    return ST.malformed_payloads(_docs(spark, root))


def parse_account_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Account descriptions from statement XML, one row per statement."""
    return ST.parse_account_attributes(_docs(spark, root))


# ---- form entries ------------------------------------------------------------

def parse_form_entries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sign-up entries with the five roster fields."""
    return FM.form_entries(_pages(spark, root))


def registrant_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries per page as landed, and how many are new (seen on no earlier page)."""
    return FM.entry_counts(_pages(spark, root))


def profiles(pages: DataFrame, university_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Cleaned registrant table: renamed fields, united work situation,
    canonical university and country.  The secret field is never selected."""
    f = FM.field
    return FM.distinct_entries(pages).select(
        FM.entry_id().alias("entry_id"),
        f("Field1").alias("first_name"), f("Field2").alias("last_name"),
        f("Field635").alias("email"), f("Field5").alias("trader_name"),
        f("Field532").alias("chat"), f("Field126").alias("website"),
        f("Field10").alias("graduate_program"), f("Field118").alias("gender"),
        f("Field120").alias("major"), f("Field124").alias("grad_year"),
        f("Field534").alias("agreement"),
        RO.work_situation([f("Field432"), f("Field433"), f("Field434")]).alias("work_situation"),
        RO.canonical(f("Field4"), university_aliases or {}).alias("university"),
        RO.canonical(f("Field116"), RO.COUNTRY_ALIASES).alias("country"))


def registrant_profiles(spark: SparkSession, root: str,
                        university_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Cleaned registrant table for the admin view."""
    return profiles(_pages(spark, root), university_aliases)


def registration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals: entries as landed, graduate and undergraduate, with shares."""
    pages = _pages(spark, root)
    # Both tallies are sums over one union, so the single output row comes from
    # one aggregate rather than a join of two one-row tables.
    landed = FM.page_entries(pages).select(
        F.col("n_entries").cast("bigint").alias("_t"), F.lit(0).cast("bigint").alias("_g"),
        F.lit(0).cast("bigint").alias("_u"))
    prof = profiles(pages).select(
        F.lit(0).cast("bigint").alias("_t"),
        (F.col("graduate_program").isNotNull() & (F.col("graduate_program") != ""))
        .cast("bigint").alias("_g"),
        (F.col("major").isNotNull() & (F.col("major") != "")).cast("bigint").alias("_u"))
    both = landed.unionByName(prof).agg(F.sum("_t").alias("total"), F.sum("_g").alias("graduate"),
                                        F.sum("_u").alias("undergraduate"))
    return both.select(
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("graduate", F.lit(0)).cast("bigint").alias("graduate"),
        F.coalesce("undergraduate", F.lit(0)).cast("bigint").alias("undergraduate"),
        RO.share(F.col("graduate"), F.col("total")).alias("grad_share"),
        RO.share(F.col("undergraduate"), F.col("total")).alias("undergrad_share"))


def organization_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registrants per university after canonical naming (empty string counted)."""
    p = profiles(_pages(spark, root))
    return (p.filter(F.col("university").isNotNull()).groupBy("university")
            .agg(F.count(F.lit(1)).alias("n")))


def country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registrants per country after canonical naming (empty string counted)."""
    p = profiles(_pages(spark, root))
    return (p.filter(F.col("country").isNotNull()).groupBy("country")
            .agg(F.count(F.lit(1)).alias("n")))


def distinct_organizations(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct university names (code-point order)."""
    p = profiles(_pages(spark, root))
    return (p.filter(F.col("university").isNotNull()).select("university").distinct()
            .orderBy("university"))


def invite_batches(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Comma-joined batches of registrant addresses, with the total count."""
    return RO.invite_batches(profiles(_pages(spark, root)).select("email"), size)


# ---- accounts and reconciliation ---------------------------------------------

def clean_roster(spark: SparkSession, root: str) -> DataFrame:
    """The roster with trimmed fields and empty values as null."""
    return _clean_roster(read_table(spark, root, "roster", ROSTER_COLUMNS))


def cleaned_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Latest account records with override rules applied and ignored accounts removed."""
    return RO.clean_accounts(latest_accounts(_accounts(spark, root)), _rules(spark, root))


def reconcile_roster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Match sign-up entries to cleaned accounts by e-mail: the roster.

    Writes raw and cleaned accounts and the roster as header CSV folders, and the
    matched and unmatched addresses as text, below ``out`` (a new folder unless given).
    """
    out = out or new_folder(spark, "reconciled")
    accounts = cut_lineage(cleaned_accounts(spark, root))
    pairs = cut_lineage(_matched_pairs(spark, root, accounts))
    roster = pairs.select(*ROSTER_COLUMNS)
    write_csv(_accounts(spark, root).select(*EXPORT_COLUMNS), f"{out}/accounts_raw")
    write_csv(accounts, f"{out}/accounts_clean")
    write_csv(roster, f"{out}/roster")
    _write_addresses(pairs, emails_without_account(spark, root), out)
    return roster


def _matched_pairs(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    """The roster row and the address of every (account, entry) pair that shares an e-mail."""
    entries = FM.form_entries(_pages(spark, root))
    return RO.match_entries(accounts, entries).select(*ROSTER_COLUMNS, "primary_email")


def address_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Addresses of people with a broker account (``matched``) and without (``unmatched``).

    One row per matched (account, entry) pair and per address without an account.  Both
    lists are also written below ``out``, sorted and separated by ``; ``.
    """
    pairs = cut_lineage(_matched_pairs(spark, root, cleaned_accounts(spark, root)))
    return _write_addresses(pairs, emails_without_account(spark, root), out or new_folder(spark, "addresses"))


def _write_addresses(pairs: DataFrame, unmatched: DataFrame, out: str) -> DataFrame:
    lists = {"matched": pairs.select(F.col("primary_email").alias("address")),
             "unmatched": cut_lineage(unmatched.select(F.col("email").alias("address")))}
    for name, addresses in lists.items():
        write_separated(addresses, f"{out}/{name}_addresses")
    named = [a.select(F.lit(name).alias("list_name"), "address") for name, a in lists.items()]
    return named[0].unionByName(named[1])


def emails_without_account(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registrant addresses that no account record has (before rules)."""
    entries = FM.form_entries(_pages(spark, root)).select("email").filter(F.col("email").isNotNull())
    known = _accounts(spark, root).select(F.col("primary_email").alias("email"))
    return entries.subtract(known)


def registration_status(spark: SparkSession, root: str) -> DataFrame:
    """Every registrant with the latest account record sharing its e-mail, if any."""
    p = profiles(_pages(spark, root))
    acc = latest_accounts(_accounts(spark, root)).filter(F.col("primary_email").isNotNull()).select(
        "account_id", F.col("name").alias("account_name"), F.col("primary_email").alias("_mail"))
    return p.join(acc, p["email"] == acc["_mail"], "left").select(
        "entry_id", "email", "trader_name", "account_id", "account_name")


def chat_handles_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Chat handle of every registrant, flagged by whether some account has its e-mail."""
    p = profiles(_pages(spark, root)).filter(F.col("chat").isNotNull())
    mails = (_accounts(spark, root).filter(F.col("primary_email").isNotNull())
             .select(F.col("primary_email").alias("_mail")).distinct()
             .withColumn("_has", F.lit(True)))
    return p.join(mails, p["email"] == mails["_mail"], "left").select(
        "entry_id", "chat", F.coalesce("_has", F.lit(False)).alias("has_account"))


def export_accounts_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write account records to a header CSV folder (null as NA) and read it back.

    Without ``out`` the folder is a new one under the session's checkpoint folder.
    """
    path = out or new_folder(spark, "accounts-csv")
    write_csv(_accounts(spark, root).select(*EXPORT_COLUMNS), path)
    return read_csv(spark, path, EXPORT_SCHEMA)

"""Roster reconciliation rules on small made-up rows.

All names, e-mail addresses and account ids below are invented for the test.
"""

from __future__ import annotations

import json
from tierboard.operators import ranking as R
from tierboard.operators import roster as RO
from tierboard.sources import forms as FM
from tierboard.sources.roster import clean_roster

ROSTER_SCHEMA = ("account_id string, trader_name string, discord_username string, website string, "
                 "organization string")


def test_clean_roster_trims_tabs_and_turns_blanks_into_null(spark):
    raw = spark.createDataFrame(
        [(" ABC000001\t", "  Ann Lee \n", "", "NA", "Uni, North"),
         ("ABC000002", "Bo", " NA ", None, "Ünï")], ROSTER_SCHEMA)
    got = sorted(tuple(r) for r in clean_roster(raw).collect())
    assert got == [("ABC000001", "Ann Lee", None, None, "Uni, North"),
                   ("ABC000002", "Bo", None, None, "Ünï")]


def test_one_account_per_name_and_one_name_per_account(spark):
    roster = spark.createDataFrame(
        [("ABC000003", "Ann", None, None, None), ("ABC000002", "Ann", None, None, None),
         ("ABC000009", "Ann", None, None, None),  # no statements: never chosen
         ("ABC000005", "Cy", None, None, None), ("ABC000005", "Bo", None, None, None)],
        ROSTER_SCHEMA)
    scored = spark.createDataFrame([("ABC000002",), ("ABC000003",), ("ABC000005",)], "account_id string")
    got = {r.trader_name: r.account_id for r in R.participants(roster, scored).collect()}
    assert got == {"Ann": "ABC000002", "Bo": "ABC000005"}


def test_a_name_takes_its_account_before_an_account_takes_its_name(spark):
    # b's smallest account is a's, whose smaller name a keeps it: b is not ranked with A2 instead.
    roster = spark.createDataFrame([("A1", "a", None, None, None), ("A1", "b", None, None, None),
                                    ("A2", "b", None, None, None)], ROSTER_SCHEMA)
    scored = spark.createDataFrame([("A1",), ("A2",)], "account_id string")
    assert [tuple(r) for r in R.participants(roster, scored).collect()] == [("a", "A1")]


def test_email_match_is_exact_and_nulls_never_match(spark):
    accounts = spark.createDataFrame(
        [("ABC000001", "a", "m", "Ann@Example.com"), ("ABC000002", "b", "m", None),
         ("ABC000003", "c", "m", "cy@example.com")],
        "account_id string, name string, master_name string, primary_email string")
    entries = spark.createDataFrame(
        [(1, "ann@example.com", "Ann", None, None, None), (2, None, "Bo", None, None, None),
         (3, "cy@example.com", "Cy", None, None, None), (4, "cy@example.com", "Cy2", None, None, None)],
        "entry_id long, email string, trader_name string, discord_username string, website string, "
        "organization string")
    got = sorted((r.account_id, r.trader_name) for r in RO.match_entries(accounts, entries).collect())
    assert got == [("ABC000003", "Cy"), ("ABC000003", "Cy2")]


def test_null_ignore_does_not_drop_everything(spark):
    latest = spark.createDataFrame(
        [("ABC000001", "a", "m", "a@example.com"), ("ABC000002", "b", "m", "b@example.com")],
        "account_id string, name string, master_name string, primary_email string")
    rules = spark.createDataFrame([(1, None, None, None), (2, None, None, "ABC000002")],
                                  "seq long, registrants_email string, ibkr_info_email string, "
                                  "ignore string")
    got = [r.account_id for r in RO.clean_accounts(latest, rules).collect()]
    assert got == ["ABC000001"]


def test_entry_repeated_on_two_pages_counts_once(spark):
    first = {"EntryId": "7", "Field635": "ann@example.com", "Field5": "Ann", "Field126": None}
    other = {"EntryId": "7", "Field635": "ann@example.com", "Field5": "Ann B"}
    pages = spark.createDataFrame(
        [(1, json.dumps({"Entries": [first, other]})), (2, json.dumps({"Entries": [first]})),
         (3, "{not json")], "page_id long, body string")
    entries = FM.form_entries(pages).collect()
    assert sorted(r.trader_name for r in entries) == ["Ann", "Ann B"]
    counts = {r.page_id: (r.n_entries, r.n_new) for r in FM.entry_counts(pages).collect()}
    assert counts == {1: (2, 2), 2: (1, 0), 3: (0, 0)}


def test_roster_csv_is_read_trimmed_with_blanks_as_null(spark, tmp_path):
    from tierboard.sources.roster import read_roster_csv

    # Made-up roster file: padded names, a quoted comma, an empty quoted field and NA.
    path = tmp_path / "roster.csv"
    path.write_text('accountId,trader_name,discord_username,website,organization\n'
                    'ABC000001,"  Ann Lee\t",NA,"","  Uni, North "\n'
                    ' ABC000002 ,Bo,bo_1,https://b.example,Ünï\n', encoding="utf-8")
    got = sorted(tuple(r) for r in read_roster_csv(
        spark, str(path), {"accountId": "account_id"}).collect())
    assert got == [("ABC000001", "Ann Lee", None, None, "Uni, North"),
                   ("ABC000002", "Bo", "bo_1", "https://b.example", "Ünï")]


def test_positions_match_a_plain_sort(spark):
    from pyspark.sql import functions as F

    from tierboard.operators.positions import ordered_positions

    rows = [(g % 3, f"k{(g * 37) % 101:03d}", g % 7 or None) for g in range(90)]
    df = spark.createDataFrame(rows, "grp int, key string, v int")
    got = ordered_positions(df, ["grp"], [F.col("key").asc()], out="p", group_counts={"n": None, "nv": "v"})
    for group in range(3):
        inside = sorted(r for r in rows if r[0] == group)
        known = sum(r[2] is not None for r in inside)
        want = [(*r, i + 1, len(inside), known) for i, r in enumerate(inside)]
        found = got.where(F.col("grp") == group).select("grp", "key", "v", "p", "n", "nv").orderBy("p")
        assert [tuple(r) for r in found.collect()] == want

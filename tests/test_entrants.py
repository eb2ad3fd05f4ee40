"""Onboarding, linked accounts and rule suggestions on made-up people."""

from __future__ import annotations

import datetime as dt
import json

from tests.conftest import data_dir
from tests.landing import EVENING, land
from tierboard.operators.linking import linked_groups, nearly_equal
from tierboard.plans import entrants, registration


def _page(page: int, entries: list[tuple[str | None, str | None]]) -> tuple:
    body = [{"EntryId": str(100 * page + i), "Field635": mail, "Field5": name} for i, (mail, name) in enumerate(entries)]
    return page, EVENING, json.dumps({"Entries": body})


def _people(spark, root: str) -> None:
    first = _page(1, [("ann@x.example", "Ann"), ("ann@x.example", " Ann "), ("ann2@x.example", "Ann"), ("bo@x.example", "Bo"),
                      ("bo@x.example", "Bobby"), ("cy@x.example", "Cy"), ("di@x.example", "NA"), ("old@x.example", "Di")])
    land(spark, root, "form_pages", [first, (2, *first[1:]), _page(3, [(None, "Ed")])])
    land(spark, root, "account_info", [
        (a, None, None, mail, "USD", None, EVENING) for a, mail in [
            ("A1", "ann@x.example"), ("A2", "ann@x.example"), ("A3", "ann2@x.example"), ("B1", "bo@x.example"), ("D1", "new@x.example"),
            ("Z1", "BO@x.example"), ("Z2", "xcy@x.example ")]])
    land(spark, root, "email_rules", [(1, "new@x.example", "old@x.example", None)])
    land(spark, root, "nav_rows", [(i, a, d, "5", "USD", EVENING, "f") for i, (a, d) in enumerate(
        [("A2", "20260303"), ("A3", "20260302"), ("B1", "20260305"), ("D1", "2026")])])


def test_onboarding_counts_are_not_inflated(spark, tmp_path):
    _people(spark, str(tmp_path))
    got = {r.trader_name: tuple(r)[1:] for r in entrants.onboarding_registry(spark, str(tmp_path)).collect()}
    assert got == {
        "Ann": (3, 3, dt.date(2026, 3, 2), "reporting"), "Bo": (1, 1, dt.date(2026, 3, 5), "reporting"),
        "Bobby": (1, 1, dt.date(2026, 3, 5), "reporting"),  # one account under two names
        "Cy": (1, 0, None, "registered"), "Di": (1, 1, None, "account"), "Ed": (1, 0, None, "registered")}


def test_every_name_on_the_roster_has_an_account(spark):
    root = data_dir("odd")
    got = {r.trader_name: r.n_accounts for r in entrants.onboarding_registry(spark, root).collect()}
    names = {(r.trader_name or "").strip() for r in registration.reconcile_roster(spark, root).collect()} - {"", "NA"}
    assert names and all(got[n] >= 1 for n in names)


def test_rule_suggestions_name_near_addresses_once(spark, tmp_path):
    _people(spark, str(tmp_path))
    got = sorted(tuple(r) for r in entrants.suggest_email_rules(spark, str(tmp_path)).collect())
    assert got == [("cy@x.example", "Z1", "BO@x.example", 2), ("cy@x.example", "Z2", "xcy@x.example ", 1),
                   ("di@x.example", "Z1", "BO@x.example", 2)]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_nearly_equal_matches_brute_force(spark):
    left = ["", "a", "ab", "abcdef", "é@x.example", "ann.lee@mail.example", "😀bc", "aaaaaa"]
    right = ["", "b", "ba", "abdefg", "e@x.example", "anne.le@mail.example", "ann.lee@post.example", "bc", "aaaa", "fedcba"]
    for most in (1, 2, 3):
        found = nearly_equal(spark.createDataFrame([(x,) for x in left], "left string"),
                             spark.createDataFrame([(x,) for x in right], "right string"), most)
        want = {(a, b, _distance(a, b)) for a in left for b in right if _distance(a, b) <= most}
        assert {tuple(r) for r in found.collect()} == want


def test_nearly_equal_sends_no_side_whole_to_every_worker(spark):
    names = spark.createDataFrame([("ann@x.example",), ("bo@x.example",)], "name string")
    found = nearly_equal(names.toDF("left"), names.toDF("right"), 2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_linked_groups_follow_chains(spark):
    chain = [(f"n{i:02d}", v) for i in range(40) for v in (i, i + 1)] + [("x", 100), ("y", 100), ("z", 101)]
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(chain, "node string, value long")).collect()}
    assert got == {f"n{i:02d}": "n00" for i in range(40)} | {"x": "x", "y": "x", "z": "z"}


def test_linked_accounts_share_addresses_or_names(spark, tmp_path):
    root = str(tmp_path)
    land(spark, root, "account_info", [(a, None, None, m, "USD", None, EVENING) for a, m in [
        ("A1", "ann@x.example"), ("A2", " ANN@x.example\t"), ("A2", "second@x.example"), ("C1", "cy@x.example"),
        ("D1", "cy@x.example"), ("E1", "NA"), ("E2", "NA"), ("F1", "bo")]])
    land(spark, root, "trader_key", [
        ("A3", "Zed", "active", True, "second@x.example"), ("A4", "zed ", None, None, None), ("D1", "Di", "deleted", None, None),
        ("G1", "bo", "active", None, None)])  # a name never equals an address
    got = {tuple(r) for r in entrants.linked_accounts(spark, root).collect()}
    assert got == {(a, "A1", 4, 2, 1) for a in ("A1", "A2", "A3", "A4")}

"""Jobs without reference SQL: packed histories, display strings, empty
columns and the CSV round trip, checked by exact round trips and small
hand-built inputs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tierboard.functions.columns import date_label, html_escape, percent_label, signif
from tierboard.operators.returns import with_risk_free
from tierboard.plans import registration, scoring
from tierboard.sources.roster import clean_roster

HISTORY_FIELDS = ["date", "nav", "daily_return", "gmrr", "vol", "sharpe"]


def test_nest_statements_unpacks_to_the_scored_rows(spark):
    root = data_dir("odd")
    packed = scoring.nest_statements(spark, root)
    assert packed.filter(F.col("n_days") != F.size("history")).count() == 0
    unpacked = packed.select("account_id", F.inline("history")).select("account_id", *HISTORY_FIELDS)
    scored = scoring.score_accounts(spark, root).select("account_id", *HISTORY_FIELDS)
    assert_same_rows([tuple(r) for r in unpacked.collect()], unpacked.columns,
                     [tuple(r) for r in scored.collect()], scored.columns)
    dates = packed.select(F.transform("history", lambda h: h["date"]).alias("d")).collect()
    assert all(r.d == sorted(r.d) for r in dates)


def test_scoreboard_strings(spark):
    rows = spark.createDataFrame(
        [("A&B <x>", "https://a.example/?q=\"1\"", 0.0123456, 1.23456, dt.date(2026, 2, 9)),
         ("plain", "javascript:alert(1)", None, float("inf"), dt.date(2026, 2, 9))],
        "name string, site string, g double, s double, d date")
    got = rows.select(html_escape("name").alias("n"), html_escape("site").alias("u"),
                      percent_label("g").alias("p"), signif("s", 4).alias("s4"),
                      date_label("d").alias("dl")).collect()
    assert got[0].n == "A&amp;B &lt;x&gt;" and got[0].u == "https://a.example/?q=&quot;1&quot;"
    assert got[0].p == "1.2346%" and got[0].s4 == 1.235 and got[0].dl == "Mon, 09 Feb 2026"
    assert got[1].p is None and got[1].s4 == float("inf")


def test_export_accounts_csv_reads_back_unchanged(spark):
    root = data_dir("odd")
    back = registration.export_accounts_csv(spark, root)
    src = spark.read.parquet(f"{root}/account_info.parquet").select(*back.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_address_lists_are_written_as_separated_text(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "out")
    rows = registration.address_lists(spark, root, out).collect()
    for name in ("matched", "unmatched"):
        files = sorted((tmp_path / "out" / f"{name}_addresses").glob("part-*"))
        text = "".join(f.read_text(encoding="utf-8") for f in files)
        assert text == "; ".join(sorted(r.address for r in rows if r.list_name == name))


def test_percent_label_always_has_four_decimal_places(spark):
    df = spark.createDataFrame([(0.0012,), (-0.00056789,), (1.234e-13,), (0.5,), (12.5,), (None,)], "x double")
    assert [r[0] for r in df.select(percent_label("x")).collect()] == [
        "0.1200%", "-0.0568%", "0.0000%", "50.0000%", "1250.0000%", None]


def test_risk_free_rate_holds_until_the_next_quote(spark):
    day = dt.date(2026, 1, 1)
    quotes = [(3, 2.52), (4, None), (10, 5.04)]  # made-up yields in percent, one of them missing
    rates = spark.createDataFrame([(day + dt.timedelta(n), "3_mo", y) for n, y in quotes],
                                  "date date, tenor string, rate_pct double")
    returns = spark.createDataFrame([("A", day + dt.timedelta(n)) for n in range(0, 400, 3)], "account_id string, date date")
    got = {(r.date - day).days: r.rf for r in with_risk_free(returns, rates).collect()}
    assert got == {n: None if n < 3 else pytest.approx(0.0001 if n < 10 else 0.0002) for n in range(0, 400, 3)}
    none = with_risk_free(returns, rates.limit(0)).collect()
    assert len(none) == len(got) and {r.rf for r in none} == {None}

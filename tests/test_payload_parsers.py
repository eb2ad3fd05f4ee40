"""Payload parsers against plain Python parsers over the same landed rows.

The statement XML is read with ``xml.etree`` and the yield pages with
``html.parser``; both are independent of the regular expressions and the XML
reader that the Spark jobs use.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tierboard.plans import registration, scoring

ACCOUNT_ATTRS = ["accountId", "name", "masterName", "primaryEmail", "currency", "dateOpened"]


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist()


def _statements(folder: str):
    for doc in _rows(folder, "statement_docs"):
        try:
            root = ET.fromstring(doc["body"])
        except ET.ParseError:
            continue
        for st in root.iter("FlexStatement"):
            yield doc["payload_id"], st


def _compact_date(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d").date()
    except ValueError:
        return None


def _to_float(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def expected_statement_rows(folder: str) -> list[tuple]:
    out = []
    for pid, st in _statements(folder):
        info = st.find("AccountInformation")
        acct = info.get("accountId") if info is not None else None
        for line in st.iter("EquitySummaryByReportDateInBase"):
            out.append((pid, acct, _compact_date(line.get("reportDate")), _to_float(line.get("total"))))
    return out


def expected_account_rows(folder: str) -> list[tuple]:
    out = []
    for pid, st in _statements(folder):
        info = st.find("AccountInformation")
        attrs = info.attrib if info is not None else {}
        out.append((pid, *[attrs.get(a) for a in ACCOUNT_ATTRS]))
    return out


class _FirstChart(HTMLParser):
    """Rows of cell texts of the first table whose class list holds ``t-chart``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self._depth = 0
        self._done = False
        self._row = None
        self._cell = None

    def handle_starttag(self, tag, attrs):
        if self._done:
            return
        if tag == "table":
            classes = (dict(attrs).get("class") or "").split()
            if self._depth or "t-chart" in classes:
                self._depth += 1
        elif self._depth and tag == "tr":
            self._row = []
        elif self._depth and tag in ("td", "th"):
            self._cell = []

    def handle_endtag(self, tag):
        if self._done or not self._depth:
            return
        if tag in ("td", "th") and self._cell is not None:
            self._row.append("".join(self._cell).strip())
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self.rows.append(self._row)
            self._row = None
        elif tag == "table":
            self._depth -= 1
            self._done = self._depth == 0

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def expected_yield_rows(folder: str) -> list[tuple]:
    out = []
    for page in _rows(folder, "yield_pages"):
        parser = _FirstChart()
        parser.feed(page["html"])
        if len(parser.rows) < 2:
            continue
        tenors = [re.sub(r"\s+", "_", h) for h in parser.rows[0][1:]]
        for row in parser.rows[1:]:
            try:
                day = dt.datetime.strptime(row[0], "%m/%d/%y").date()
            except (ValueError, IndexError):
                day = None
            for tenor, cell in zip(tenors, row[1:]):
                rate = None if cell in ("", "N/A") else _to_float(cell)
                out.append((day, tenor, rate))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_statements_matches_xml_parser(spark, folder):
    df = registration.parse_statements(spark, data_dir(folder))
    assert_same_rows([tuple(r) for r in df.collect()], df.columns,
                     expected_statement_rows(folder), ["payload_id", "account_id", "date", "nav"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_account_attributes_matches_xml_parser(spark, folder):
    df = registration.parse_account_attributes(spark, data_dir(folder))
    assert_same_rows([tuple(r) for r in df.collect()], df.columns,
                     expected_account_rows(folder),
                     ["payload_id", "account_id", "name", "master_name", "primary_email",
                      "currency", "date_opened"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_malformed_payloads_are_reported(spark, folder):
    bad = set()
    for doc in _rows(folder, "statement_docs"):
        try:
            ET.fromstring(doc["body"])
        except ET.ParseError:
            bad.add(doc["payload_id"])
    got = {r.payload_id for r in registration.malformed_statement_payloads(
        spark, data_dir(folder)).collect()}
    assert got == bad


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_yield_pages_matches_html_parser(spark, folder):
    df = scoring.parse_yield_pages(spark, data_dir(folder))
    assert_same_rows([tuple(r) for r in df.collect()], df.columns,
                     expected_yield_rows(folder), ["date", "tenor", "rate_pct"])


def test_yield_parser_reads_only_the_first_chart(spark):
    # Made-up page: a menu table, the chart, then a second chart that must be ignored.
    html = ('<html><table class="menu"><tr><td>x</td></tr></table>'
            '<table class="t-chart"><tr><th>Date</th><th>1 mo</th><th>3 mo</th></tr>'
            '<tr><td>03/15/21</td><td>N/A</td><td>0.04</td></tr>'
            '<tr><td>03/16/21</td><td>0.02</td><td></td></tr></table>'
            '<table class="t-chart"><tr><th>Date</th><th>1 mo</th></tr>'
            '<tr><td>03/17/21</td><td>9.99</td></tr></table></html>')
    from tierboard.sources.yields import parse_yield_pages
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = sorted(tuple(r) for r in parse_yield_pages(pages).collect())
    assert got == [(dt.date(2021, 3, 15), "1_mo", None), (dt.date(2021, 3, 15), "3_mo", 0.04),
                   (dt.date(2021, 3, 16), "1_mo", 0.02), (dt.date(2021, 3, 16), "3_mo", None)]

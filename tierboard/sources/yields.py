"""Government yield pages to a long table of (date, tenor, rate_pct).

Each page is HTML with a menu table, then a ``t-chart`` table of daily yields
(a Date column in ``MM/DD/YY`` and one column per tenor), then more tables.
Only the first ``t-chart`` table of a page is used.  The tables are flat, so
regular expressions on the JVM extract them; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierboard.functions.columns import parse_us_short_date, trim_ws

_FIRST_CHART = r'(?is)<table[^>]*class\s*=\s*["\']?[^"\'>]*\bt-chart\b[^>]*>(.*?)</table>'
_ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[hd][^>]*>(.*?)</t[hd]>"
_TAG = r"(?s)<[^>]*>"


def _cell_text(c):
    return trim_ws(F.regexp_replace(c, _TAG, ""))


def parse_yield_pages(pages: DataFrame) -> DataFrame:
    """date, tenor, rate_pct for every row and tenor of each page's first chart.

    ``N/A`` or a blank cell gives a null rate and the row stays.  Tenor names
    have spaces turned into underscores (``1 mo`` becomes ``1_mo``).
    """
    table = F.regexp_extract(F.col("html"), _FIRST_CHART, 1)
    rows = pages.select("page_id", F.regexp_extract_all(table, F.lit(_ROW), 1).alias("_rows"))
    rows = rows.filter(F.size("_rows") > 1)
    cells = rows.select(
        "page_id",
        F.transform(F.regexp_extract_all(F.col("_rows")[0], F.lit(_CELL), 1), _cell_text).alias("_head"),
        F.posexplode(F.slice("_rows", 2, F.size("_rows"))).alias("_r", "_row"))
    cells = cells.select(
        "page_id", "_head",
        F.transform(F.regexp_extract_all("_row", F.lit(_CELL), 1), _cell_text).alias("_vals"))
    tenors = F.transform(F.slice("_head", 2, F.size("_head")),
                         lambda h: F.regexp_replace(h, r"\s+", "_"))
    long = cells.select(
        parse_us_short_date(F.col("_vals")[0]).alias("date"),
        F.explode(F.arrays_zip(tenors.alias("tenor"),
                               F.slice("_vals", 2, F.size("_vals")).alias("cell"))).alias("_z"))
    value = F.col("_z.cell")
    rate = F.when(value.isNull() | (value == "") | (F.upper(value) == "N/A"),
                  F.lit(None).cast("double")).otherwise(value.try_cast("double"))
    return long.filter(F.col("_z.tenor").isNotNull()).select(
        "date", F.col("_z.tenor").alias("tenor"), rate.alias("rate_pct"))

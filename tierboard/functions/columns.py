"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")

# White space removed from both ends of a value: space, tab, line feed, carriage
# return, form feed and vertical tab.  Spark's one-argument ``trim`` removes
# only spaces.
_WHITE_SPACE = " \t\n\r\f\u000b"
# A plain decimal number: optional minus sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks.

    A character-set trim, not a regular expression: it runs on every landed
    row, so it is kept to a plain scan of the string's two ends.
    """
    return F.trim(col_(c), F.lit(_WHITE_SPACE))


def blank_to_null(c: str | Column, sentinels: tuple[str, ...] = ("", "NA")) -> Column:
    """Trim, then turn the empty string and the text ``NA`` into null."""
    t = trim_ws(c)
    return F.when(t.isin(*sentinels), F.lit(None).cast("string")).otherwise(t)


def is_plain_decimal(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(trim_ws(c).rlike(_PLAIN_DECIMAL), F.lit(False))


def parse_compact_date(c: str | Column) -> Column:
    """Parse ``yyyyMMdd``: exactly eight digits forming a real calendar date.

    Anything else is null.  The length test guards against a trailing line
    break, which ``$`` in a Java pattern would accept.  The digits are
    rearranged to ``yyyy-MM-dd`` and cast, which checks the calendar (no
    30 February) without a date formatter per row.
    """
    s = col_(c)
    # Year 0000 does not exist in the calendar (1 BC is followed by AD 1).
    ok = (F.length(s) == 8) & s.rlike(r"^[0-9]{8}$") & ~s.startswith("0000")
    iso = F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"),
                   F.substring(s, 7, 2))
    return F.when(ok, iso.try_cast("date"))


def parse_us_short_date(c: str | Column) -> Column:
    """Parse ``MM/DD/YY``; years 00 to 68 are in the 2000s, 69 to 99 in the 1900s."""
    s = trim_ws(c)
    parts = F.regexp_extract_all(s, F.lit(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"), 0)
    m = F.regexp_extract(s, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$", 1)
    d = F.regexp_extract(s, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$", 2)
    y = F.regexp_extract(s, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$", 3)
    yy = y.try_cast("int")
    year = F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)
    return F.when(F.size(parts) > 0,
                  F.try_to_date(F.format_string("%04d-%02d-%02d", year,
                                                m.try_cast("int"), d.try_cast("int")),
                                "yyyy-MM-dd"))


def log_ratio(num: str | Column, den: str | Column) -> Column:
    """``ln(num / den)``; null when the ratio is zero, negative or not finite."""
    ratio = F.try_divide(col_(num), col_(den))
    return F.when((ratio > 0) & (ratio < POS_INF), F.log(ratio))


def signed_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den`` where a zero denominator gives a signed infinity.

    ``0 / 0`` and a null on either side give null.  ANSI division would throw
    on a zero denominator, so the branch is explicit.
    """
    n, d = col_(num), col_(den)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0,
              F.when(n > 0, F.lit(POS_INF))
              .when(n < 0, F.lit(NEG_INF))
              .otherwise(F.lit(None).cast("double")))
        .otherwise(n / d)
    )


def is_finite(c: str | Column) -> Column:
    x = col_(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < POS_INF)


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(~F.isnan(x), x)


def signif(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` significant digits (infinities and null pass through)."""
    if digits < 1:
        raise ValueError("digits must be at least 1")
    x = col_(c)
    fmt = F.format_string(f"%.{digits - 1}e", x)
    return F.when(is_finite(x), fmt.try_cast("double")).otherwise(x)


def round_half_away(c: str | Column, places: int) -> Column:
    """Decimal rounding, half away from zero."""
    return F.round(col_(c), places)


def html_escape(c: str | Column) -> Column:
    """Escape the five characters that are special in HTML text and attributes."""
    x = col_(c)
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    x = F.replace(x, F.lit('"'), F.lit("&quot;"))
    return F.replace(x, F.lit("'"), F.lit("&#39;"))


def date_label(c: str | Column) -> Column:
    """A date as ``Mon, 09 Feb 2026``."""
    return F.date_format(col_(c), "EEE, dd MMM yyyy")


def percent_label(c: str | Column, places: int = 4) -> Column:
    """``100 * x`` as a plain decimal with exactly ``places`` decimal places, then ``%``."""
    x = col_(c)
    return F.when(x.isNotNull(), F.concat(F.format_string(f"%.{places}f", x * 100), F.lit("%")))

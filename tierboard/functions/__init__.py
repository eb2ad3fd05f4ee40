"""Column-level functions: parsing, null and infinity rules, display formats."""

from tierboard.functions.columns import (
    blank_to_null,
    date_label,
    html_escape,
    is_finite,
    is_plain_decimal,
    log_ratio,
    nan_to_null,
    parse_compact_date,
    parse_us_short_date,
    percent_label,
    round_half_away,
    signed_divide,
    signif,
    trim_ws,
)

__all__ = [
    "blank_to_null", "date_label", "html_escape", "is_finite", "is_plain_decimal",
    "log_ratio", "nan_to_null", "parse_compact_date", "parse_us_short_date",
    "percent_label", "round_half_away", "signed_divide", "signif", "trim_ws",
]

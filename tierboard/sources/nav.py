"""Landed statement rows to one clean net asset value per account and day.

The broker feed delivers equity-summary lines with text dates and totals.
Lines repeat (identical re-deliveries, later corrections), some are malformed,
and one house account is snapshotted all day.  Validation is a projection and
the de-duplication a ``max`` over ``(fetched_at, row_id)`` per key: Spark
combines it map-side, so a key holding a large share of the rows is reduced
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierboard.functions.columns import is_plain_decimal, parse_compact_date, trim_ws

RAW_COLUMNS = ["row_id", "account_id", "report_date", "total", "fetched_at"]
CLEAN_COLUMNS = ["account_id", "date", "nav", "fetched_at", "row_id"]
REJECT_COLUMNS = ["row_id", "account_id", "report_date", "total", "reason"]


def reject_reason(account_id: Column, report_date: Column, total: Column) -> Column:
    """The first validation rule a landed row breaks, or null for a valid row."""
    return (
        F.when(account_id.isNull() | (account_id == ""), F.lit("account"))
        .when(parse_compact_date(report_date).isNull(), F.lit("date"))
        .when(total.isNull() | ~is_plain_decimal(total), F.lit("total"))
    )


def with_reject_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "reason", reject_reason(F.col("account_id"), F.col("report_date"), F.col("total")))


def valid_rows(rows: DataFrame) -> DataFrame:
    """Valid landed rows, typed: account_id, date, nav, fetched_at, row_id."""
    return (
        with_reject_reason(rows)
        .filter(F.col("reason").isNull())
        .select(
            "account_id",
            parse_compact_date("report_date").alias("date"),
            trim_ws("total").try_cast("double").alias("nav"),
            "fetched_at",
            "row_id",
        )
    )


def nav_rejects(rows: DataFrame) -> DataFrame:
    """Rows failing validation, as landed, with the first rule they break."""
    return (
        with_reject_reason(rows)
        .filter(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def latest_per_key(valid: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the row with the latest ``fetched_at`` per key; ties go to the larger ``row_id``.

    Written as a ``max`` of a struct so the reduction is a partial aggregate:
    map-side combine shrinks hot keys before the exchange.  The result does not
    depend on the order rows arrive in, so an older re-delivery never changes it.
    """
    others = [c for c in valid.columns if c not in keys and c not in ("fetched_at", "row_id")]
    best = F.max(F.struct("fetched_at", "row_id", *others)).alias("_w")
    return valid.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in others],
        F.col("_w.fetched_at").alias("fetched_at"), F.col("_w.row_id").alias("row_id"))


def load_nav(rows: DataFrame) -> DataFrame:
    """One clean net asset value per ``(account_id, date)``."""
    return latest_per_key(valid_rows(rows), ["account_id", "date"]).select(*CLEAN_COLUMNS)


def checked_values(rows: DataFrame) -> DataFrame:
    """Clean values and rejected rows from one scan: ``CLEAN_COLUMNS``, report_date, total, reason.

    Rejected rows, told by their reason, pass through the aggregate that keeps the latest
    delivery as groups of their own; report_date and total are kept for them alone.
    """
    checked, bad = with_reject_reason(rows), F.col("reason").isNotNull()
    as_sent = [F.when(bad, F.col(c)).alias(c) for c in ("report_date", "total")]
    best = checked.groupBy("account_id", parse_compact_date("report_date").alias("date"), "reason", F.when(bad, F.col("row_id")).alias("own")).agg(
        F.max(F.struct("fetched_at", "row_id", F.when(~bad, trim_ws("total").try_cast("double")).alias("nav"), *as_sent)).alias("best"))
    return best.select("account_id", "date", "best.nav", "best.fetched_at", "best.row_id", "best.report_date", "best.total", "reason")


def nav_conflicts(rows: DataFrame) -> DataFrame:
    """Account days delivered more than once with different totals."""
    v = valid_rows(rows)
    first = F.min(F.struct("fetched_at", F.negative("row_id").alias("neg_id"), "nav"))
    last = F.max(F.struct("fetched_at", "row_id", "nav"))
    return (
        v.groupBy("account_id", "date")
        .agg(F.count(F.lit(1)).alias("deliveries"),
             F.count_distinct("nav").alias("distinct_totals"),
             first.alias("_first"), last.alias("_last"))
        .filter(F.col("distinct_totals") >= 2)
        .select("account_id", "date", "deliveries", "distinct_totals",
                F.col("_first.nav").alias("first_nav"), F.col("_last.nav").alias("last_nav"))
    )

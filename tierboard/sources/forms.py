"""Sign-up form pages (JSON) to entries.

A page body is ``{"Entries": [...]}``; each entry maps field names to strings
or null.  Pages overlap (an entry can be repeated on the next page) and people
register twice, so entries are compared whole: an entry's identity is its
sorted list of non-null (field, value) pairs, which Spark can group on (maps
cannot be grouping keys).  Parsing runs on the executors with ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = "Entries ARRAY<MAP<STRING, STRING>>"

# Form fields kept by the roster, and the column each becomes.
ROSTER_FIELDS = {
    "Field635": "email",
    "Field5": "trader_name",
    "Field532": "discord_username",
    "Field126": "website",
    "Field4": "organization",
}


def page_entries(pages: DataFrame) -> DataFrame:
    """page_id, n_entries: the length of each page's Entries array (0 if unreadable)."""
    parsed = pages.select("page_id", F.from_json("body", PAGE_SCHEMA).alias("_p"))
    return parsed.select("page_id", F.coalesce(F.size("_p.Entries"), F.lit(0)).cast("int")
                         .alias("n_entries"), F.col("_p.Entries").alias("entries"))


def landed_entries(pages: DataFrame) -> DataFrame:
    """page_id, pos, entry (map), entry_key: every entry as landed, repeats included."""
    exploded = page_entries(pages).select(
        "page_id", F.posexplode("entries").alias("pos", "entry"))
    key = F.array_sort(F.map_entries(F.map_filter("entry", lambda k, v: v.isNotNull())))
    return exploded.filter(F.col("entry").isNotNull()).withColumn("entry_key", key)


def distinct_entries(pages: DataFrame) -> DataFrame:
    """entry (map): one row per distinct entry, compared on every field.

    The de-duplication is a grouped aggregate on the entry's key, combined
    map-side, so repeats of one entry never meet in a single task.
    """
    return (landed_entries(pages).groupBy("entry_key").agg(F.count(F.lit(1)).alias("_n"))
            .select(F.map_from_entries("entry_key").alias("entry")))


def field(name: str):
    return F.col("entry").getItem(name)


def entry_id():
    return field("EntryId").try_cast("bigint")


def form_entries(pages: DataFrame) -> DataFrame:
    """Distinct entries with the five fields the roster uses, strings kept as given."""
    return distinct_entries(pages).select(
        entry_id().alias("entry_id"), *[field(f).alias(c) for f, c in ROSTER_FIELDS.items()])


def entry_counts(pages: DataFrame) -> DataFrame:
    """page_id, n_entries, n_new: entries identical to none on an earlier page or position."""
    first = (landed_entries(pages).groupBy("entry_key")
             .agg(F.min(F.struct("page_id", "pos")).alias("_first"))
             .groupBy(F.col("_first.page_id").alias("page_id"))
             .agg(F.count(F.lit(1)).cast("int").alias("n_new")))
    return (page_entries(pages).select("page_id", "n_entries")
            .join(first, "page_id", "left")
            .select("page_id", "n_entries", F.coalesce("n_new", F.lit(0)).cast("int").alias("n_new")))

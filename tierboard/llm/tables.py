"""Small helpers the corpus operators share: stored intermediate tables, names, let-bindings."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierboard.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WORD_GAP = "[\\x20\\x09-\\x0D]"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage, so a lost executor re-reads files instead of repeating the work,
    and tells the planner the table's real size, so that it broadcasts only small ones.
    Shuffle files of the write go as soon as it ends, since the table replaces them.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than space and 0x09 to 0x0D (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP + "+"), "")

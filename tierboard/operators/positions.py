"""Row positions inside large groups without sorting a group in one task.

``row_number()`` over a window partitioned by a date puts every row of that
date into one task; a day's field can be the whole contest.  Here the rows are
range-partitioned on ``(group, order...)`` instead, so one group spreads over
many tasks, and each row's position is

    rows of its group in earlier partitions + its place inside its partition.

The per-partition tallies form a small table with one row per (partition,
group) pair: at most ``partitions + groups`` rows, which is what makes it safe
to broadcast when the groups are few (dates, a single global order).  For many
small groups, a plain window is the better tool.

Two materialisations in the shared checkpoint folder keep this exact: the
input, so the upstream plan runs once for both the range sampling and the
shuffle; and the range-partitioned rows, so tallies and positions are computed
from one fixed partitioning even if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierboard.session import cut_lineage


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      out: str = "position", group_counts: Mapping[str, str | None] | None = None,
                      num_partitions: int | None = None,
                      materialize_input: bool = True) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group under ``order``.

    ``group_counts`` maps new column names to a column whose non-null values
    are counted over the whole group (``None`` counts rows); the totals are
    added to every row at no extra pass over the data.

    ``order`` must be a total order inside each group (end it with a unique
    key) for positions to be reproducible.  Group columns must not be null.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts_spec = dict(group_counts or {})
    source = cut_lineage(df) if materialize_input else df
    sort_spec = [F.col(g).asc() for g in group_cols] + list(order)
    ranged = (source.repartitionByRange(n, *sort_spec)
              .sortWithinPartitions(*sort_spec)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)

    tallies = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"),
        *[(F.count(F.lit(1)) if c is None else F.count(c)).alias(f"_c_{name}")
          for name, c in counts_spec.items()])
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    before = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tallies.select(
        "_pid", *group_cols, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *[F.sum(f"_c_{name}").over(whole).alias(name) for name in counts_spec])

    positioned = ranged.join(F.broadcast(offsets), ["_pid", *group_cols], "inner")
    pos = (F.col("_seq") - F.col("_first") + F.col("_before") + 1).cast("int")
    return positioned.withColumn(out, pos).drop("_pid", "_seq", "_first", "_before")

"""Finding records that belong together: shared values, and addresses that are nearly the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierboard.session import cut_lineage


def linked_groups(values: DataFrame) -> DataFrame:
    """node, group: the smallest node that each node reaches through shared values.

    ``values`` has a row for each ``node`` and ``value`` that it carries.  In every round a value
    passes on the smallest group among its nodes, and each group follows where its own
    smallest node has gone, so long chains shorten by half.  A value that a third of all nodes
    share is a single row of the aggregate; nodes are never paired with each other.
    """
    pairs = cut_lineage(values.select("node", "value").distinct())
    groups = cut_lineage(pairs.select("node", F.col("node").alias("group")).distinct())
    while True:
        least = pairs.join(groups, "node").groupBy("value").agg(F.min("group").alias("least"))
        near = pairs.join(least, "value").groupBy("node").agg(F.min("least").alias("near"))
        ahead = groups.select(F.col("node").alias("near"), F.col("group").alias("beyond"))
        step = near.join(ahead, "near").select("node", F.least("near", "beyond").alias("new"))
        moved = cut_lineage(groups.join(step, "node").select("node", "new", (F.col("new") != F.col("group")).alias("moved")))
        groups = moved.select("node", F.col("new").alias("group"))
        if moved.filter("moved").isEmpty():
            return groups


def shortened(text: str, deletions: int) -> Column:
    """Every string that ``text`` leaves when up to ``deletions`` characters are taken out."""
    def without_one(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)))

    found = F.array(F.col(text))
    for _ in range(deletions):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def nearly_equal(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """left, right, edits: pairs of strings at most ``most`` insertions, deletions or replacements apart.

    Two such strings have a common rest after at most ``most`` deletions on either side, so they
    meet on that rest.  It is nearly the whole string: a domain that many addresses share brings
    nothing together.  A string leaves hundreds of rests, far more data than the planner expects
    of a short column, so they are compared by hash, spread over all partitions, and joined by a
    sort on either side; no side is ever sent whole to the driver.
    """
    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rests(side: DataFrame, name: str) -> DataFrame:
        hashed = F.transform(shortened(name, most), lambda rest: F.xxhash64(rest))
        return side.select(name).repartition(n, name).distinct().select(name, F.explode(hashed).alias("rest"))

    met = rests(left, "left").hint("merge").join(rests(right, "right"), "rest").select("left", "right").distinct()
    return met.withColumn("edits", F.levenshtein("left", "right", most)).filter(F.col("edits") >= 0)

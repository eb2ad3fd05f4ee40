"""Connected components of an undirected graph, as joins that spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierboard.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every end of an edge (``a``, ``b``).

    Each step takes the least label among neighbours, then the label of that label, so that
    long chains halve; it ends when no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    total = None
    while True:
        change = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if change == total:
            return labels
        total = change
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(around, labels["node"] == around["a"]).select("node", F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("beyond"))
        labels = stored(nearer.join(jump, "to", "left").select(
            "node", F.least("to", F.coalesce("beyond", "to")).alias("component")))

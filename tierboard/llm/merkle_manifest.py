"""A Merkle manifest of a dataset: one root that proves every row.

Each row is a leaf, the SHA-256 of its columns.  The leaves of a branch (a source) ascend by id;
every three neighbours become the hash of their hex digests, until one, the branch's root, is
left.  The branch roots, in order of their names, make the dataset's root in the same way.

Only every ``LEVELS``-th level is written: its nodes, grouped by the aligned subtree that they
make up.  Proofs come from the top down.  Each subtree is computed again from its stored nodes,
which gives the siblings on the way to its top; the rest of the way is the proof of that top.
The nodes in between are never kept.  A subtree has at most ``3 ** LEVELS`` nodes, so a branch
with a third of all rows is spread over as many tasks as any other.

Rows that share an id, or have none, are ordered by their hash; equal rows are equal leaves.  A
null branch is a branch of its own and comes first.  An empty table has no root and no proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierboard.llm.tables import stored

FAN = 3
LEVELS = 5
BLOCK = FAN ** LEVELS
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
_STEPS = "array<struct<left: string, right: string>>"


def leaf(values: Sequence[Column]) -> Column:
    """SHA-256 over the values: ``-`` for null, else UTF-8 length, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def subtree(nodes: list[str], count: int) -> list[list[str]]:
    """All levels of an aligned subtree, from its ``nodes`` to its top.

    ``count`` is the number of nodes on the whole level: a branch ends where one is left.
    """
    levels = [nodes]
    while len(levels) <= LEVELS and count > 1:
        nodes = [_digest("".join(nodes[i:i + FAN])) for i in range(0, len(nodes), FAN)]
        count = -(-count // FAN)
        levels.append(nodes)
    return levels


def siblings(levels: list[list[str]], at: int) -> list[dict[str, str]]:
    """What stands left and right of node ``at`` and of each node above it, up to the top."""
    steps = []
    for level in levels[:-1]:
        first = at - at % FAN
        steps.append({"left": "".join(level[first:at]), "right": "".join(level[at + 1:first + FAN])})
        at //= FAN
    return steps


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0) within ``branch`` under ``order``, and the branch's ``count``.

    Rows are dealt out by range, so that no branch has to fit one task.
    """
    ranged = stored(rows.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
                    .withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}))
    parts = ranged.groupBy("branch", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    branch = Window.partitionBy("branch")
    earlier = branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("branch", "part", F.sum("n").over(branch).alias("count"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(offsets, ["branch", "part"]).withColumn("place", F.col("line") + F.col("shift")).drop(
        "part", "line", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """The nodes of a level by aligned subtree: ``branch``, ``block``, ``count`` and ``nodes``."""
    own = [c for c in nodes.columns if c not in ("branch", "count")]
    return stored(nodes.groupBy("branch", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.max("count").alias("count"), F.sort_array(F.collect_list(F.struct("place", *[c for c in own if c != "place"]))).alias("nodes")))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        branch, block, count, nodes = batch.columns
        tops = [subtree(n, c)[-1][0] for n, c in zip(nodes.to_pylist(), count.to_pylist(), strict=True)]
        left = [max(1, -(-c // BLOCK)) for c in count.to_pylist()]
        yield pa.record_batch({"branch": branch, "place": block, "count": pa.array(left, pa.int64()), "node": pa.array(tops, pa.string())})


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels from ``nodes`` up, and the root (``branch``, ``node``) of each branch."""
    levels, roots = [], None
    while True:
        levels.append(_blocks(nodes))
        tops = stored(levels[-1].select("branch", "block", "count", F.transform("nodes", lambda x: x["node"]).alias("nodes"))
                      .mapInArrow(_tops, "branch string, place long, count long, node string"))
        done = tops.where(F.col("count") == 1).select("branch", "node")
        roots = done if roots is None else roots.union(done)
        nodes = tops.where(F.col("count") > 1)
        if nodes.isEmpty():
            return levels, roots


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
    for batch in batches:
        for i in range(len(batch)):  # one subtree at a time: proofs are much longer than nodes
            nodes = batch.column("hashes")[i].as_py()
            levels = subtree(nodes, batch.column("count")[i].as_py())
            steps = pa.array([[siblings(levels, at) for at in range(len(nodes))]], kind)
            yield pa.record_batch([*batch.slice(i, 1).columns, steps], [*batch.schema.names, "steps"])


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level's nodes with their ``proof``, from the proofs of the branch roots in ``above``
    (``branch``, ``rest`` and columns that all nodes of the branch get)."""
    given = [c for c in above.columns if c not in ("branch", "rest")]
    tops = None
    for level in reversed(levels):
        last = level.where(F.col("count") <= BLOCK).join(above, "branch")
        rows = last if tops is None else last.unionByName(
            level.where(F.col("count") > BLOCK).join(tops, ["branch", "block"]))
        hashed = rows.withColumn("hashes", F.transform("nodes", lambda x: x["node"]))
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in hashed.schema)
        proven = hashed.mapInArrow(_prove, f"{kinds}, steps array<{_STEPS}>")
        each = proven.select("branch", *given, "rest", F.inline(F.arrays_zip("nodes", "steps")))
        found = each.select("branch", *given, "nodes.*", F.concat("steps", "rest").alias("proof"))
        tops = found.select("branch", F.col("place").alias("block"), *given, F.col("proof").alias("rest"))
    return found


def prove(leaves: DataFrame) -> DataFrame:
    """Each leaf's place, proof and roots.

    ``leaves`` has ``branch`` (string), ``id``, ``node`` (a hex digest) and any other columns, which
    are carried along.  Added, or replaced, are ``place``, ``subroot``, ``root`` and ``proof``: for each
    level up to the root, the digests left and right of the node in its run.
    """
    own = ["branch", "id", "node", "place", "subroot", "root", "proof"]
    other = [F.col(f"`{c}`") for c in leaves.columns if c.lower() not in own]
    # A null branch sorts first and still joins: names get a prefix, null becomes the empty string.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "branch"), F.lit("")).alias("branch"), "id", "node",
                          F.struct("id", *other).alias("carried"))
    levels, roots = _climb(_numbered(named, ["id", "node"]))
    tops = _numbered(roots.select(F.lit("").alias("branch"), F.col("branch").alias("name"), "node"), ["name"])
    upper, root = _climb(tops)
    start = root.select("branch", F.col("node").alias("root"), F.array().cast(_STEPS).alias("rest"))
    branches = stored(_descend(upper, start).select(
        F.col("name").alias("branch"), F.col("node").alias("subroot"), "root", F.col("proof").alias("rest")))
    found = _descend(levels, branches)
    branch = F.when(F.col("branch") != "", F.substr("branch", F.lit(2))).alias("branch")
    carried = [F.col("carried")[c].alias(c) for c in leaves.columns if c.lower() not in own]
    return found.select(branch, "id", "node", *carried, "place", "subroot", "root", "proof")


def folded(node: Column, proof: Column) -> Column:
    """The root that ``node`` and its proof lead to."""
    return F.aggregate(proof, node, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def verified_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's proof, tried on its text or, for half of them, on the text without line breaks."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(*LEAF_COLUMNS)
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    shown = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    node, claim = leaf([F.col(c) for c in LEAF_COLUMNS]), leaf([F.col(c) for c in LEAF_COLUMNS[:-1]] + [shown])
    proofs = prove(docs.select(F.col("source").alias("branch"), F.col("doc_id").alias("id"), node.alias("node"), claim.alias("claim")))
    steps = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select(
        F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", F.sha2(steps, 256).alias("proof_sha256"),
        folded(F.col("claim"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))

"""Exact top-k inner products with an impact-ordered index, read score at a time.

Vectors become whole numbers.  An index block holds the postings (row, dimension, value) of some
thousand vectors in segments by quantised impact: the number of bits of the value's size, largest
first.  A block of queries adds up segment after segment.  What the unread segments can still
change is bounded by the length of the query times the length of a vector's unread part, so
reading stops once few vectors can reach the k best; those are rescored exactly.

Each part of the index stays in one task, which holds it while all query blocks pass through and
keeps each query's best so far.  The index is shuffled once, the (far fewer) queries once for each part.

Vectors that are null or hold null, NaN or infinite numbers take no part; shorter vectors count
as ending in zeros.  Ties go to the smaller id, and rows with a query's id are not its answers.
Scores are exact up to 2 ** 53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierboard.llm.tables import stored

INDEX_ROWS = 8192
QUERY_ROWS = 512
PART_BLOCKS = 16  # index blocks that one task holds
FEW = 0.03  # share of vectors still possible at which they are rescored


def usable(vector: Column) -> Column:
    return vector.isNotNull() & F.coalesce(F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))), F.lit(False))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``ids`` and ``body`` (whole numbers, row by row) of up to ``size`` vectors, ``width`` numbers each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(part: pa.Table) -> pa.RecordBatch:
            lists = part["vector"].combine_chunks()
            counts = lists.value_lengths().to_numpy()
            values = np.zeros((len(counts), max(1, int(counts.max()))), "<i8")
            row = np.repeat(np.arange(len(counts)), counts)
            values[row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)] = lists.flatten().to_numpy()
            return pa.record_batch({"ids": pa.array([part["id"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                                    "body": pa.array([values.tobytes()], pa.binary())})

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= size:
                table = pa.Table.from_batches(held)
                while n >= size:
                    yield block(table.slice(0, size))
                    table, n = table.slice(size), n - size
                held = table.to_batches()
        if n:
            yield block(pa.Table.from_batches(held))

    return rows.mapInArrow(gather, "ids binary, body binary")


def impact_segments(values: np.ndarray) -> Iterator[np.ndarray]:
    """The postings of each impact level, highest first, as a table that is zero elsewhere."""
    level = np.ceil(np.log2(np.abs(values).astype(np.float64) + 1)).astype(np.int64)
    for impact in np.unique(level)[::-1]:
        if impact:
            yield np.where(level == impact, values, 0)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray,
                 k: int, needed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row and score of each query's k best rows, best first, ties to the smaller id.

    ``needed`` is the score that each query's k best elsewhere reach; rows below it may be left out.
    """
    width = max(queries.shape[1], values.shape[1])
    queries, values = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, values))
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    unread = (values.astype(np.float64) ** 2).sum(axis=1)
    exact = np.float32 if lengths.max() * np.sqrt(unread.max()) < 1 << 22 else np.float64
    scores = np.zeros((len(queries), len(values)), exact)
    own = query_ids[:, None] == ids[None, :]
    possible = ~own
    needed = np.full(len(queries), -np.inf) if needed is None else needed
    for segment in impact_segments(values):
        scores += queries.astype(exact) @ segment.astype(exact).T
        unread = np.maximum(0, unread - (segment.astype(np.float64) ** 2).sum(axis=1))
        slack = (lengths[:, None] * np.sqrt(unread)[None, :]).astype(exact) * exact(1.0001)
        at_least = needed
        if len(ids) > k:
            floor = np.where(own, -np.inf, scores - slack)
            at_least = np.maximum(needed, np.partition(floor, len(ids) - k, axis=1)[:, len(ids) - k])
        possible = (scores + slack >= at_least[:, None]) & ~own
        if possible.mean() <= FEW:
            break
    query, row = np.nonzero(possible)
    score = np.concatenate([np.einsum("ij,ij->i", queries[query[a:a + 65536]], values[row[a:a + 65536]])
                            for a in range(0, len(query), 65536)] or [np.zeros(0, np.int64)])
    top = _first_k(query, ids[row], score, k)
    return query[top], row[top], score[top]


def _first_k(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, in order."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def query_rows(rows: DataFrame) -> DataFrame:
    """The different rows that ask, found by all tasks of the scan and then dealt out in parts of a block each."""
    found = stored(rows.where("asks").select("id", "vector").dropDuplicates())
    return found.repartition(max(1, -(-found.count() // QUERY_ROWS)))


def top_matches(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the k best other rows for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; each number x counts as floor(scale * x).
    A query row that is repeated is answered once; rows with one id but other vectors, each.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks"))
    number = F.monotonically_increasing_id()
    asked = stored(_blocks(query_rows(rows), QUERY_ROWS).select(number.alias("block"), "ids", "body"))
    index, parts = _parts(stored(_blocks(rows.select("id", "vector"), INDEX_ROWS).select(number.alias("block"), "ids", "body")))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    met = index.select("part", F.lit(-1).cast("long").alias("block"), "ids", "body").unionByName(
        asked.select(every_part.alias("part"), "block", "ids", "body"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                ids, body = (np.frombuffer(batch.column(c)[row].as_buffer(), "<i8") for c in ("ids", "body"))
                values = body.reshape(len(ids), -1)
                if block < 0:  # the index comes first
                    held.append((ids.copy(), values.copy()))
                    continue
                place, vec_id, score = _best_of_part(values, ids, held, k)
                yield pa.record_batch({"block": pa.array(np.full(len(place), block)), "place": pa.array(place),
                                       "query_id": pa.array(ids[place]), "vec_id": pa.array(vec_id), "score": pa.array(score)})

    found = met.repartitionById(parts, "part").sortWithinPartitions("block").mapInArrow(
        search, "block long, place long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _parts(blocks: DataFrame) -> tuple[DataFrame, int]:
    """``blocks`` with the ``part`` each belongs to, and the number of parts: one for each core, or more if
    one would exceed ``PART_BLOCKS``."""
    task, place = F.shiftright("block", 33), F.col("block").bitwiseAND((1 << 33) - 1)  # as Spark builds these numbers
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).select(  # one row for each task
        "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    n = blocks.count()
    parts = max(1, min(n, blocks.sparkSession.sparkContext.defaultParallelism), -(-n // PART_BLOCKS))
    part = ((F.col("start") + place) % parts).cast("int")
    return blocks.join(F.broadcast(starts), task == F.col("task")).select(part.alias("part"), "ids", "body"), parts


def _best_of_part(queries: np.ndarray, query_ids: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector id and score of each query's k best rows among the blocks held."""
    query, found, score = np.zeros((3, 0), np.int64)
    needed = np.full(len(queries), -np.inf)
    for ids, values in held:
        q, row, s = best_matches(queries, query_ids, values, ids, k, needed)
        query, found, score = np.append(query, q), np.append(found, ids[row]), np.append(score, s)
        top = _first_k(query, found, score, k)
        query, found, score = query[top], found[top], score[top]
        last = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
        needed[last] = score[np.searchsorted(query, last, "right") - 1]
    return query, found, score


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most similar others of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return top_matches(vectors, F.col("vec_id") % 20 == 0, k=20)

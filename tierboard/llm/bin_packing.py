"""Pack documents into training sequences by best fit, keeping related texts apart.

A sequence holds up to ``capacity`` words.  Longer texts are cut into full sequences and a
rest.  Texts and rests are taken longest first; each goes to the open sequence that it fills
best, among those that have a place for its source and hold none of its duplicate cluster.  A
source has one place in each sequence, or as many as it needs if it has more texts than that.
Sequences are ordered by the room they have left and carry bitmaps of their sources and
clusters; the search goes from the tightest fit upwards until one is compatible.

Rows are dealt to tasks by a hash of id and text, so a frequent source spreads evenly, and
are packed in batches of about ``BATCH_BYTES`` of text: memory doesn't grow with the input.
Nothing is dropped.  Null and empty texts take no room but are listed in a sequence; a null
source conflicts with nothing; copies of a row form a cluster and so go to different sequences.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.llm.jaccard_join import near_duplicates, with_own_ids
from tierboard.llm.tables import stored

CAPACITY = 2048
BATCH_BYTES = 24 << 20
SLACK = 1.2  # places for a source in each sequence, over its mean number of texts there


@dataclass
class Bin:
    """One sequence: the pieces in it, the room left, and bitmaps of what it holds."""

    room: int
    pieces: list = field(default_factory=list)
    sources: int = 0
    clusters: int = 0


class BestFit:
    """Open sequences by the room they have left."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.bins: list[Bin] = []
        self._open: dict[int, list[Bin]] = defaultdict(list)
        self._rooms = 0  # bit r is set if a bin has room r
        self._with_source: Counter = Counter()  # bins by (source, room)

    def _move(self, b: Bin, room: int) -> None:
        if b.pieces:
            self._open[b.room].remove(b)
            if not self._open[b.room]:
                self._rooms &= ~(1 << b.room)
            self._count(b, -1)
        b.room = room

    def _count(self, b: Bin, by: int) -> None:
        left = b.sources
        while left:
            bit = left & -left
            self._with_source[bit, b.room] += by
            left ^= bit

    def add(self, piece: object, size: int, source: int = 0, cluster: int = 0) -> Bin:
        """Put a piece into the tightest compatible bin; ``source`` and ``cluster`` are single bits or 0."""
        best, rooms = None, self._rooms >> size << size
        while rooms and best is None:
            room = (rooms & -rooms).bit_length() - 1
            rooms &= rooms - 1
            if not source or self._with_source[source, room] < len(self._open[room]):
                best = next((b for b in self._open[room] if not b.sources & source and not b.clusters & cluster), None)
        if best is None:
            best = Bin(self.capacity)
            self.bins.append(best)
        self._move(best, best.room - size)
        best.pieces.append(piece)
        best.sources |= source
        best.clusters |= cluster
        self._open[best.room].append(best)
        self._rooms |= 1 << best.room
        self._count(best, 1)
        return best


def pack_texts(rows: Sequence[tuple], capacity: int) -> list[Bin]:
    """Bins for rows of (doc_id, text, source, cluster); pieces are (doc_id, first word, words, text)."""
    often = [c for c, n in Counter(r[3] for r in rows).items() if n > 1]
    clusters = {c: 1 << i for i, c in enumerate(often)}  # a cluster of one can't conflict
    full, rest = [], []
    for doc, text, source, cluster in rows:
        words = (text or "").encode().split()
        if len(words) <= capacity:
            rest.append(((doc, 0, len(words), text or ""), source, clusters.get(cluster, 0)))
            continue
        for a in range(0, len(words), capacity):
            part = words[a:a + capacity]
            piece = (doc, a, len(part), b" ".join(part).decode())
            if len(part) == capacity:
                full.append(Bin(0, [piece]))
            else:
                rest.append((piece, source, clusters.get(cluster, 0)))

    # A source with more texts than there are sequences has several places in each, and a bit for every place.
    least_bins = max(1.0, sum(r[0][2] for r in rest) / capacity)
    places = {s: -(-SLACK * n // least_bins) for s, n in Counter(r[1] for r in rest).items() if s is not None}
    bits: dict[tuple, int] = {}
    met: Counter = Counter()
    packer = BestFit(capacity)
    for piece, source, cluster in sorted(rest, key=lambda x: -x[0][2]):
        bit = 0
        if source is not None:
            bit = bits.setdefault((source, met[source] % places[source]), 1 << len(bits))
            met[source] += 1
        packer.add(piece, piece[2], bit, cluster)
    return full + packer.bins


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, cluster: Column | None = None, dealt: bool = False) -> DataFrame:
    """One row per sequence: ``doc_ids``, ``first_words``, ``sizes``, ``n_words`` and ``text``.

    The lists describe the pieces in order; ``text`` has them with an empty line between.
    ``cluster`` names each row's duplicate cluster; by default texts equal but for case are one.
    Rows that are ``dealt`` out already, by a hash of something that few of them share, stay there.
    """
    text = F.coalesce("text", F.lit(""))
    cluster = F.xxhash64(F.lower(text)) if cluster is None else cluster
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string").alias("source"),
                       cluster.alias("cluster"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(held: list[tuple]) -> Iterator[pa.RecordBatch]:
            bins = pack_texts(held, capacity)
            for a in range(0, len(bins), 500):
                part = [b.pieces for b in bins[a:a + 500]]
                yield pa.record_batch({
                    "doc_ids": pa.array([[p[0] for p in b] for b in part], pa.list_(pa.int64())),
                    "first_words": pa.array([[p[1] for p in b] for b in part], pa.list_(pa.int64())),
                    "sizes": pa.array([[p[2] for p in b] for b in part], pa.list_(pa.int64())),
                    "n_words": pa.array([sum(p[2] for p in b) for b in part], pa.int64()),
                    "text": pa.array(["\n\n".join(p[3] for p in b if p[2]) for b in part], pa.string())})

        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                size += len(row[1] or "")
                if size >= BATCH_BYTES:
                    yield from closed(held)
                    held, size = [], 0
        if held:
            yield from closed(held)

    spread = rows if dealt else rows.repartition(F.xxhash64("doc_id", "text"))
    return spread.mapInArrow(pack, "doc_ids array<long>, first_words array<long>, sizes array<long>, n_words long, text string")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of at most 2,048 words, near copies in different ones."""
    docs = with_own_ids(spark.read.parquet(f"{tables}/documents.parquet"), "own_id")
    near = near_duplicates(docs.select(F.col("own_id").alias("doc_id"), F.lower("text").alias("text")), 5, 80)
    copies = stored(near.where("component_id != doc_id").groupBy(F.col("doc_id").alias("own_id")).agg(
        F.min("component_id").alias("component_id")))
    # Texts are shuffled once: the join finds them dealt out by own_id, and so does the packing.
    clustered = docs.repartition("own_id").join(copies, "own_id", "left")
    return pack_documents(clustered, cluster=F.coalesce("component_id", "own_id"), dealt=True)

"""Similarity join of documents on their word shingles, by grouped prefixes.

Two documents link when the shared part of their sets of shingles is at least ``percent``
hundredths of the union.  Shingles have one order for all documents, in which those that are
frequent in the corpus come last; two linked documents then share one of the first few
shingles, the prefix.

1. Of equal texts only the first is looked at; the others take its result.  Documents with equal
   sets are one *node*; nodes with equal prefix and size are one *group*.
2. Each prefix shingle has a hub, the largest group there.  Every group is compared with the hub
   that it meets most often, and every node with the first of its group.  That is linear in the
   input, and joins the bulk of large families of copies.
3. What is still apart meets in pairs of groups, filtered by size, by how much their prefixes
   share and, for their members, by bitmaps that bound the difference of two sets from below.
   Pairs inside one component are not looked at again.  Survivors are verified on their whole sets.

No step drops a pair that could link, so components are exact up to collisions of hashes: of 64
bits across the corpus, of 48 bits between the two texts of a pair.  A text without words has an
empty set and links with nothing; one with fewer words than a shingle has its whole word sequence
as its only shingle.  Rows without a doc_id are returned with neither size nor component; rows with the same doc_id
are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tierboard.llm.components import connected_components
from tierboard.llm.sketches import cells_of, count_sketch, has_bit
from tierboard.llm.tables import fresh, stored
from tierboard.llm.textblocks import blocks, mix, sequence_hashes

BITMAP = 256
HASHED_IDS = 1 << 62
ROWS_AT_ONCE = 500
_BITS = [f"bits{i}" for i in range(BITMAP // 64)]


def _sets_by_block(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted distinct shingle hashes of some texts, one after the other, and where each text's begin and end."""
    for block in blocks(texts, lower=True):
        hashes, n = block.hashes(), block.counts()
        cuts = np.concatenate([[0], np.cumsum(np.where(n >= size, n - size + 1, np.minimum(n, 1)))])
        found = np.empty(cuts[-1], np.uint64)
        found[np.repeat(n >= size, np.diff(cuts))] = sequence_hashes(hashes, size)[block.windows(size)[1]]
        for i in np.flatnonzero((n > 0) & (n < size)):  # the whole sequence
            found[cuts[i]] = sequence_hashes(hashes[block.first[i]:block.first[i + 1]], int(n[i]), seed=3)[0]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found[a:b].sort()
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        new[cuts[:-1][np.diff(cuts) > 0]] = True
        yield found[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z."""
    for shingles, cuts in _sets_by_block(texts, size):
        yield from (shingles[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The sum of each text's values, modulo 2 ** 64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return (total[cuts[1:]] - total[cuts[:-1]]).view(np.int64)


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch.column(0).to_numpy().view(np.uint64)


def _marked(ids: pa.Array, bitmap: np.ndarray, bits: int) -> np.ndarray:
    """Which ids are in a bitmap (a few others are, too)."""
    return has_bit(bitmap, cells_of(ids.to_numpy(zero_copy_only=False).view(np.uint64), bits, 2))


def _chosen(batch: pa.RecordBatch, bitmap: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """The rows whose doc_id is in a bitmap, a few at a time, so that little text is copied at once."""
    marked = _marked(batch.column("doc_id"), bitmap, bits)
    for at in range(0, len(marked), ROWS_AT_ONCE):
        rows = marked[at:at + ROWS_AT_ONCE]
        if rows.any():
            yield batch.slice(at, ROWS_AT_ONCE).filter(pa.array(rows))


def _frequency_classes(texts: DataFrame, n_bytes: int, chosen: Callable, size: int) -> tuple[np.ndarray, int]:
    """By sketch cell: 0, or how many doublings its count lies above what most cells hold; and the sketch's bits.

    There is a cell for every 16 bytes of text, up to 128 MB of cells: with fewer, chance
    meetings in a cell hide which shingles are frequent, and these would end up in prefixes.
    """

    def shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in chosen(batch):
            for block in blocks(part.column("text"), lower=True):
                yield sequence_hashes(block.hashes(), size)[block.windows(size)[1]]

    bits = int(np.clip(np.ceil(np.log2(n_bytes / 16 + 1)), 20, 27))
    logs = count_sketch(texts.select("doc_id", "text"), shingles, bits, 1, lambda c: np.log2(c + 1.0).astype(np.uint8))
    usual = np.uint8(np.median(logs) + 1)
    return np.minimum(np.maximum(logs, usual) - usual, np.uint8(15)), bits


def _text_key(text: Column) -> dict[str, Column]:
    """128 bits that stand for a text."""
    text = F.coalesce(text, F.lit(""))
    return {"text1": F.xxhash64(text), "text2": F.xxhash64(F.lit(1), text)}


def document_sets(texts: DataFrame, named: DataFrame, size: int, percent: int) -> DataFrame:
    """Per different text: set size, a 128-bit signature and a bitmap of its set, and its prefix.

    ``named`` has the doc_id, key and length of every text.  A bitmap of the first doc_id of each
    picks the texts where they are read; a copy that it lets through as well does no harm.
    """
    firsts = stored(named.groupBy("text1", "text2").agg(F.min("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes")))
    n_texts, n_bytes = firsts.agg(F.count(F.lit(1)), F.sum("n_bytes")).first()
    wanted, id_bits = _bitmap(firsts.select("doc_id"), _ids, n_texts, least=1)

    def chosen(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return _chosen(batch, wanted.value, id_bits)

    frequent, cell_bits = _frequency_classes(texts, n_bytes or 0, chosen, size)
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value
        for batch in (part for b in batches for part in chosen(b)):
            sizes, first, second, bitmaps, prefixes = [], [], [], [], []
            for s, cuts in _sets_by_block(batch.column("text"), size):
                counts = np.diff(cuts)
                place = classes[cells_of(s, cell_bits, 1)[0]].astype(np.uint64) << np.uint64(59)
                order = place | (s >> np.uint64(5))
                keep = np.where(counts > 0, counts - -(-percent * counts // 100) + 1, 0)
                prefixes += [np.sort(np.partition(order[a:b], k - 1)[:k]).view(np.int64) if k else order[:0].view(np.int64)
                             for a, b, k in zip(cuts[:-1], cuts[1:], keep, strict=True)]
                sizes.append(counts)
                first.append(_sums(mix(s + np.uint64(11)), cuts))
                second.append(_sums(mix(s + np.uint64(12)), cuts))
                bit = np.repeat(np.arange(len(counts)) * BITMAP, counts) + (s & np.uint64(BITMAP - 1)).astype(np.int64)
                odd = (np.bincount(bit, minlength=len(counts) * BITMAP) & 1).astype(np.uint8)
                bitmaps.append(np.packbits(odd).view(np.int64).reshape(-1, len(_BITS)))
            names = [int.from_bytes(hashlib.blake2b(p.tobytes(), digest_size=8).digest(), "little") for p in prefixes]
            lengths = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            bits = np.concatenate(bitmaps)
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("doc_id", "text1", "text2")},
                "n": pa.array(np.concatenate(sizes).astype(np.int64)),
                "sum1": pa.array(np.concatenate(first)), "sum2": pa.array(np.concatenate(second)),
                **{b: pa.array(np.ascontiguousarray(bits[:, i])) for i, b in enumerate(_BITS)},
                "least": pa.array([int(x[0]) if len(x) else 0 for x in prefixes], pa.int64()),
                "prefix_hash": pa.array(np.array(names, np.uint64).view(np.int64)),
                "prefix": pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(prefixes)))})

    bits = "".join(f", {b} long" for b in _BITS)
    return stored(texts.withColumns(_text_key(F.col("text"))).mapInArrow(
        describe, f"doc_id long, text1 long, text2 long, n long, sum1 long, sum2 long{bits}, "
                  "least long, prefix_hash long, prefix array<long>"))


def _overlap(total: Column, percent: int) -> Column:
    """How many elements two sets that link share at least, given the sum of their sizes."""
    return F.ceil(percent * total / F.lit(float(100 + percent)) - 1e-6)


def _could_link(a: str, b: str, percent: int) -> Column:
    """Can sets of these sizes share enough?"""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return F.least(n, m) >= _overlap(n + m, percent)


def _share_enough(percent: int) -> Column:
    """Can two sets of ``n`` and ``m`` elements (``n`` the fewer) link that have ``shared`` ones in both prefixes?

    Up to the end of the prefix that ends first, all common elements are in both prefixes; after
    it, there are at most as many as that set has outside its prefix.
    """
    rest = F.ceil(percent * F.col("m") / F.lit(100.0) - 1e-6) - 1
    return F.col("shared") + rest >= _overlap(F.col("n") + F.col("m"), percent)


def _near_bitmaps(a: str, b: str, percent: int) -> Column:
    """Bits that differ are elements that differ: are there few enough?"""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    differ = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in _BITS[1:]),
                 F.bit_count(F.col(f"{a}.{_BITS[0]}").bitwiseXOR(F.col(f"{b}.{_BITS[0]}"))))
    return differ <= total - 2 * _overlap(total, percent)


def _repeated_tokens(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``group``, ``n``, ``token``, its ``place`` in the prefix and ``hub``, of shingles that several groups have.

    A sketch first drops shingles that only one document has in its prefix; these are most.
    """
    n_tokens = sets.agg(F.sum(F.size("prefix"))).first()[0] or 0

    def prefixes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column("prefix").flatten().to_numpy(zero_copy_only=False).view(np.uint64)

    shared, bits = _bitmap(sets.select("prefix"), prefixes, n_tokens, least=2)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            tokens = lists.flatten().to_numpy(zero_copy_only=False)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows] + 1
            at = np.flatnonzero(has_bit(shared.value, cells_of(tokens.view(np.uint64), bits, 2)))
            yield pa.record_batch({"group": batch.column("doc_id").take(pa.array(rows[at])),
                                   "token": pa.array(tokens[at]), "place": pa.array(place[at])})

    groups = nodes.where("node = group").select("group", "n", "n_docs")
    maybe = stored(sets.select("doc_id", "prefix").mapInArrow(repeated, "group long, token long, place long")
                   .join(groups, "group"))
    hubs = maybe.groupBy("token").agg(F.count(F.lit(1)).alias("n_groups"),
                                      F.max(F.struct("n_docs", -F.col("group"))).alias("top"))
    hubs = hubs.where("n_groups > 1").select("token", (-F.col("top.col2")).alias("hub"))
    return stored(maybe.join(hubs, "token"))


def _meetings(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (g, h) of groups, one of them ``away``, whose prefixes share enough for a link.

    Two sets that share ``k`` elements have a common one among the first ``n - k + 1`` of each.
    For the smaller set that is about half its prefix, whatever the other's size, so families
    of texts that are alike but don't link mostly don't meet here.
    """
    early = F.col("place") <= F.col("n") - _overlap(2 * F.col("n"), percent) + 1

    def meet(small: DataFrame, large: DataFrame) -> DataFrame:
        x, y = small.where(early).alias("x"), large.alias("y")
        both = _overlap(F.col("x.n") + F.col("y.n"), percent)
        return x.join(y, (F.col("x.token") == F.col("y.token")) & (F.struct("x.n", "x.group") < F.struct("y.n", "y.group"))
                      & (F.col("x.place") <= F.col("x.n") - both + 1) & (F.col("y.place") <= F.col("y.n") - both + 1)
                      ).select(F.col("x.group").alias("g"), F.col("y.group").alias("h"), F.col("x.n"), F.col("y.n").alias("m"))

    pairs = meet(met.where("away"), met).union(meet(met.where("not away"), met.where("away"))).distinct()
    prefixes = met.groupBy("group").agg(F.collect_list("token").alias("tokens"))
    return (pairs.join(prefixes.toDF("g", "left"), "g").join(prefixes.toDF("h", "right"), "h")
            .withColumn("shared", F.size(F.array_intersect("left", "right")))
            .where(_share_enough(percent)).select("g", "h"))


def _bitmap(rows: DataFrame, values: Callable, n: int, least: int) -> tuple[Broadcast, int]:
    """A broadcast bitmap, of 256 MB at most, of the values that occur ``least`` times (and a few others)."""
    bits = int(np.clip(np.ceil(np.log2(16 * n + 1)), 20, 31))
    sketch = count_sketch(rows, values, bits, 2, lambda c: np.packbits(c >= least))
    return rows.sparkSession.sparkContext.broadcast(sketch), bits


def _packed(shingles: np.ndarray) -> bytes:
    """The upper six bytes of each hash: enough to tell the shingles of two texts apart."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(shingles: pa.Scalar) -> np.ndarray:
    out = np.zeros((len(shingles.as_buffer()) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(shingles.as_buffer(), np.uint8).reshape(-1, 6)
    return out.view(">u8").ravel().astype(np.uint64)


@F.arrow_udf(BooleanType())
def _linked(a: pa.Array, b: pa.Array, percent: pa.Array) -> pa.Array:
    need = percent[0].as_py() if len(percent) else 0
    out = []
    for x, y in zip(a, b, strict=True):
        both = np.concatenate([_unpacked(x), _unpacked(y)])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= need * (len(both) - shared))
    return pa.array(out, pa.bool_())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least doc_id that links lead to."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = stored(texts.select("doc_id", F.octet_length("text").alias("n_bytes"), *[
        c.alias(name) for name, c in _text_key(F.col("text")).items()]))
    sets = document_sets(texts, named, size, percent)
    key = ["sum1", "sum2", "n"]
    group_key = ["n", "least", "prefix_hash"]
    distinct = stored(sets.where("n > 0").groupBy(*key).agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n_docs"),
        *[F.first(c).alias(c) for c in (*_BITS, *group_key[1:])]))
    groups = distinct.groupBy(*group_key).agg(F.min("node").alias("group"), F.count(F.lit(1)).alias("n_nodes"))
    nodes = stored(distinct.join(groups, group_key))

    tokens = _repeated_tokens(sets, nodes)
    crowded = nodes.where("n_nodes > 1").select("group").union(tokens.select("group")).distinct()
    members = stored(nodes.join(crowded, "group").select("node", "group", "n", *_BITS))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes whose whole sets link; each pair's two sets meet in one shuffle."""
        ends = stored(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node")))
        wanted, bits = _bitmap(ends.select("node"), _ids, ends.count(), least=1)

        def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (part for b in batches for part in _chosen(b, wanted.value, bits)):
                found = [_packed(s) for s in shingle_sets(part.column("text"), size)]
                yield pa.record_batch({"node": part.column("doc_id"), "shingles": pa.array(found, pa.binary())})

        # The bitmap picks the texts in question where they are read, so texts are not shuffled.
        whole = texts.mapInArrow(shingles, "node long, shingles binary")
        sets = F.struct("node", "shingles")
        both = whole.join(ends, "node").groupBy("a", "b").agg(F.min(sets).alias("left"), F.max(sets).alias("right"))
        return both.where(_linked("left.shingles", "right.shingles", F.lit(percent))).select("a", "b")

    def described(pairs: DataFrame) -> DataFrame:
        """Pairs whose sizes and bitmaps don't rule a link out."""
        a, b = members.alias("a"), members.alias("b")
        return (pairs.alias("p").join(a, F.col("p.a") == F.col("a.node")).join(b, F.col("p.b") == F.col("b.node"))
                .where(_could_link("a", "b", percent) & _near_bitmaps("a", "b", percent)).select("p.a", "p.b"))

    shared = tokens.where("group != hub").groupBy("group", "hub").agg(F.count(F.lit(1)).alias("n"))
    closest = shared.groupBy("group").agg((-F.max(F.struct("n", -F.col("hub")))["col2"]).alias("hub"))
    first = members.where("node != group").select(F.col("node").alias("a"), F.col("group").alias("b")).union(closest)
    links = stored(verified(described(first)))
    reached = connected_components(links)
    placed = stored(members.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node")))

    # Groups that meet at a shingle, at least one of them not wholly in the component of the hub there.
    spans = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    home = placed.select(F.col("node").alias("hub"), F.col("component").alias("home"))
    met = stored(tokens.join(spans, "group").join(home, "hub").withColumn(
        "away", (F.col("low") != F.col("home")) | (F.col("high") != F.col("home"))))
    pairs = _meetings(met, percent)
    within = spans.where("low != high").select(F.col("group").alias("g"), F.col("group").alias("h"))
    a, b = placed.alias("a"), placed.alias("b")
    apart = (pairs.union(within).alias("p").join(a, F.col("p.g") == F.col("a.group"))
             .join(b, (F.col("p.h") == F.col("b.group")) & (F.col("a.component") != F.col("b.component"))
                   & ((F.col("p.g") != F.col("p.h")) | (F.col("a.node") < F.col("b.node")))
                   & _could_link("a", "b", percent) & _near_bitmaps("a", "b", percent))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    late = stored(verified(apart.distinct()))
    of = placed.select("node", "component")
    bridges = late.join(of.toDF("a", "from"), "a").join(of.toDF("b", "to"), "b").select(
        F.col("from").alias("a"), F.col("to").alias("b"))
    joined = connected_components(bridges).select(F.col("node").alias("component"), F.col("component").alias("final"))
    final = placed.join(joined, "component", "left").select("node", F.coalesce("final", "component").alias("component_id"))

    labels = distinct.select(*key, "node").join(final, "node", "left").select(
        *key, F.coalesce("component_id", "node").alias("component_id"))
    of_text = sets.join(labels, key, "left").groupBy("text1", "text2").agg(
        F.first("n").alias("n_shingles"), F.first("component_id").alias("component_id"))
    found = named.join(of_text, ["text1", "text2"]).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    nothing = F.lit(None).cast("long")
    return found.union(docs.where("doc_id is null").select(
        nothing.alias("doc_id"), nothing.alias("n_shingles"), nothing.alias("component_id")))


def with_own_ids(docs: DataFrame, name: str, copies: bool = True) -> DataFrame:
    """``docs`` with a column ``name``: the doc_id if only one row has it, or else a hash of id and text.

    So only rows with equal doc_id and text share a value.  Hashes lie above all usual ids.
    Without ``copies``, a doc_id whose rows all have one text stays as well.
    """
    key, doc = fresh(docs, "repeated_id"), F.col("doc_id").cast("long")
    text = F.xxhash64("text")
    shared = F.count(F.lit(1)) > 1 if copies else F.min(text) < F.max(text)
    again = stored(docs.where(doc.isNotNull()).groupBy(doc.alias(key)).agg(shared.alias("shared")).where("shared").select(key))
    hashed = F.xxhash64(F.coalesce(doc, F.lit(-1)), F.coalesce("text", F.lit("")))
    above = F.shiftrightunsigned(hashed, 2).bitwiseOR(F.lit(HASHED_IDS))
    return docs.join(again, doc == F.col(key), "left").withColumn(
        name, F.when(doc.isNull() | F.col(key).isNotNull(), above).otherwise(doc)).drop(key)


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Of every component of near copies, only the document with the least doc_id.

    Rows without a doc_id take part too, after all others, and of rows with equal doc_id and text one stays.
    """
    own, name = fresh(docs, "own_id"), fresh(docs, "copy_of")
    rows = with_own_ids(docs, own)
    near = near_duplicates(rows.select(F.col(own).alias("doc_id"), "text"), size, percent)
    near = stored(near.select(F.col("doc_id").alias(name), (F.col("component_id") != F.col("doc_id")).alias("copy")))
    copies = near.where("copy").select(name).distinct()
    marked, bits = _bitmap(copies, _ids, near.where("copy").count(), least=1)

    @F.arrow_udf(BooleanType())
    def maybe_copy(ids: pa.Array) -> pa.Array:
        return pa.array(_marked(ids, marked.value, bits))

    # The bitmap decides nearly all rows where they are read; the few others that it holds are listed.
    spared = stored(near.where(maybe_copy(name)).groupBy(name).agg(F.max("copy").alias("copy")).where("not copy").select(name))
    kept = rows.join(spared, rows[own] == spared[name], "left").where(F.col(name).isNotNull() | ~maybe_copy(own)).drop(name)
    hashed = F.col(own) >= HASHED_IDS  # only these can occur more than once
    return kept.where(~hashed).union(kept.where(hashed).dropDuplicates([own])).drop(own)


def linked_documents(spark, tables: str) -> DataFrame:
    """Component of every document under three-word shingles that overlap by nine tenths."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), 3, 90)

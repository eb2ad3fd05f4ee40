"""Remove passages that already occur earlier in the corpus.

A window is ``size`` consecutive words of one document.  Each word covered by a window whose
word sequence also starts earlier (in a smaller doc_id, or earlier in the same document) is
removed.  Windows are judged on the input, not on what is left of it.

First pass: a count-min sketch.  Of every window it counts the anchor, the half-window with
the least hash inside it; neighbouring windows mostly share one, so there are far fewer
anchors than windows, while a window's copies all have the same.  The merged sketch of all
partitions never counts a repeated window's anchor below two.  Second pass: only windows
estimated as repeated are grouped exactly, by 64-bit hashes of their words, so none is lost.
Copies within a task are settled there, and a passage that many documents share reaches its
group once per task.

A null or empty text has no words.  Rows without a doc_id, and different texts that share one, come
after all others; rows that repeat an id and its text are one document.  Texts
without removed words stay as they are; of others the kept words are joined by one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierboard.llm.jaccard_join import with_own_ids
from tierboard.llm.sketches import cells_of, count_sketch, has_bit
from tierboard.llm.tables import fresh, stored, words_of
from tierboard.llm.textblocks import Block, blocks, sequence_hashes

WINDOW = 20
DEPTH = 2
MOST_BITS = 31  # 2 ** 31 one-bit cells are 256 MB; a fuller sketch sends more windows to the exact pass
CHUNK = 1 << 21


def _anchors(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its row, first word, hash, and the hash and place of its anchor."""
    hashes = block.hashes()
    rows, at = block.windows(size)
    half = size // 2
    least = sequence_hashes(hashes, half, seed=2)
    place = np.arange(len(least))
    span, width = size - half + 1, 1
    while width < span:  # least of 1, 2, 4, ... neighbours, the leftmost where equal
        step = min(width, span - width)
        smaller = least[step:] < least[:-step] if step else np.zeros(0, bool)
        least = np.where(smaller, least[step:], least[:-step])
        place = np.where(smaller, place[step:], place[:-step])
        width += step
    return rows, at, sequence_hashes(hashes, size)[at], least[at], place[at]


def _repeated_anchors(texts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """One bit per cell: does the merged sketch count two or more?"""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(np.clip(np.ceil(np.log2(n_bytes / 4 + 1)), 20, MOST_BITS))  # some eight cells for each anchor

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch.column("text")):
            _, _, _, least, place = _anchors(block, size)
            yield least[np.unique(place, return_index=True)[1]] if len(place) else least

    return count_sketch(texts.select("text"), anchors, bits, DEPTH, lambda c: np.packbits(c > 1)), bits


def repeated_starts(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``starts``: first words of its windows that also start earlier."""
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    bitmap, bits = _repeated_anchors(texts, size)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def settle(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        """The earliest place of each window goes on to its group; later ones are copies."""
        window, doc, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((at, doc, window))
        window, doc, at = window[order], doc[order], at[order]
        new = np.append(True, window[1:] != window[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        copy = (doc != doc[first]) | (at != at[first])
        yield pa.record_batch({"window": pa.array(window[new].view(np.int64)), "doc_id": pa.array(doc[new]),
                               "start": pa.array(at[new]), "copies": pa.nulls(int(new.sum()), pa.binary())})
        if not copy.any():
            return
        doc, at = doc[copy], at[copy]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        ids, cuts = np.unique(doc, return_index=True)
        lists = [at[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(at)], strict=True)]
        yield pa.record_batch({"window": pa.nulls(len(ids), pa.int64()), "doc_id": pa.array(ids),
                               "start": pa.nulls(len(ids), pa.int32()), "copies": pa.array(lists, pa.binary())})

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts, n = shared.value, [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                rows, at, window, least, _ = _anchors(block, size)
                found = has_bit(seen, cells_of(least, bits, DEPTH)).astype(bool)
                if found.any():
                    start = (at - block.first[rows])[found].astype(np.int32)
                    parts.append((window[found], ids[block.rows][rows[found]], start))
                    n += len(start)
                if n >= CHUNK:
                    yield from settle(parts)
                    parts, n = [], 0
        if n:
            yield from settle(parts)

    found = stored(texts.mapInArrow(candidates, "window long, doc_id long, start int, copies binary"))
    earliest = F.min(F.struct("doc_id", "start")).over(Window.partitionBy("window"))
    later = (found.where("window is not null").select("doc_id", "start", earliest.alias("first"))
             .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
             .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    settled = found.where("copies is not null").groupBy("doc_id").agg(F.collect_list("copies").alias("copies"))
    return later.join(settled, "doc_id", "full")


_CUT = StructType([StructField("text", StringType()), StructField("n_words", LongType()),
                   StructField("n_removed", LongType())])


@F.arrow_udf(_CUT)
def _cut(text: pa.Array, starts: pa.Array, copies: pa.Array, size: pa.Array) -> pa.Array:
    width = size[0].as_py() if len(size) else 0
    texts, n_words, n_removed = [], [], []
    for i in range(len(text)):
        whole = text[i].as_py()
        words = (whole or "").encode().split()
        at = [np.asarray(starts[i].values)] if starts[i].is_valid else []
        at += [np.frombuffer(x, np.int32) for x in (copies[i].as_py() or [])]
        n_words.append(len(words))
        removed = 0
        if at:
            edges = np.zeros(len(words) + 1, np.int64)
            at = np.unique(np.concatenate(at))
            at = at[at + width <= len(words)]
            edges[at] += 1
            edges[at + width] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            removed = int(gone.sum())
            if removed:
                whole = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        texts.append(whole)
        n_removed.append(removed)
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
        ["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, counts: bool = False) -> DataFrame:
    """``docs`` with ``text`` cut; ``counts`` adds ``n_words`` and ``n_removed``."""
    names = {n: fresh(docs, n) for n in ("passage_doc", "passage_starts", "passage_copies", "passage_cut")}
    own = fresh(docs, "passage_own")
    rows = with_own_ids(docs, own, copies=False)
    places = repeated_starts(rows.select(F.col(own).alias("doc_id"), "text"), size).toDF(*list(names.values())[:3])
    joined = rows.join(places, rows[own] == places[names["passage_doc"]], "left")
    cut = joined.withColumn(names["passage_cut"], _cut(
        F.col("text"), F.col(names["passage_starts"]), F.col(names["passage_copies"]), F.lit(size)))
    done = F.col(names["passage_cut"])
    kept = [done["text"].alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return cut.select(*kept, *([done["n_words"].alias("n_words"), done["n_removed"].alias("n_removed")] if counts else []))


def deduplicated_documents(spark, tables: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the words it keeps."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs, counts=True)
    kept = F.array_join(words_of(F.col("text")), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))

"""Name the language of whole texts with a recurrent network over their bytes.

The network is trained on a bounded sample of labelled rows: about ``SAMPLE`` rows of each
language, ``SNIPPET`` characters of each.  It then labels every byte of every text, in
stretches of ``STRETCH`` bytes, and a text's language is the one with the highest mean
probability over its bytes.

Only texts and labels are learned from.  Null texts and texts without a letter are ``und``
with score 0, as is everything when no row is labelled.  Repeated rows get equal answers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tierboard.llm.gru import ByteGru, softmax
from tierboard.llm.textblocks import lowered, text_bytes

SAMPLE = 400
SNIPPET = 256
STRETCH = 96
SIDE_BY_SIDE = 1024
HIDDEN = 8
STEPS = 120
SPACE = 32


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and length of the stretches that the texts are cut into."""
    sizes = np.diff(offsets)
    counts = -(-sizes // STRETCH)
    rows = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, offsets[:-1][rows] + number * STRETCH, np.minimum(STRETCH, sizes[rows] - number * STRETCH)


def _side_by_side(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches as columns, spaces after their end."""
    places = np.arange(STRETCH)[:, None]
    text = data[np.minimum(starts + places, len(data) - 1)]
    return np.where(places < sizes, lowered(text), np.uint8(SPACE))


def train_language_network(labelled: DataFrame, sample: int = SAMPLE, steps: int = STEPS) -> tuple[list[str], ByteGru]:
    """Languages and network from ``labelled`` rows with ``doc_id``, ``text`` and ``lang``."""
    usable = labelled.where("lang is not null and text is not null and length(text) > 0")
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return [], ByteGru(HIDDEN, 1)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))])
    draw = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - SNIPPET)) + 1
    rows = usable.where(draw < share[F.col("lang")]).select(
        "doc_id", "lang", F.substring(F.col("text"), place.cast("int"), F.lit(SNIPPET)).alias("text")).collect()
    rows.sort(key=lambda r: (r.doc_id if r.doc_id is not None else -1, r.lang, r.text))
    if not rows:
        return [], ByteGru(HIDDEN, 1)
    data, offsets = text_bytes(pa.array([r.text for r in rows]))
    at, starts, sizes = _stretches(data, offsets)
    classes = np.array([languages.index(r.lang) for r in rows])[at]
    network = ByteGru(HIDDEN, len(languages))
    network.train(_side_by_side(data, starts, sizes), classes, steps)
    return languages, network


def language_of(spark: SparkSession, text: Column, languages: list[str], network: ByteGru) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""
    shared = spark.sparkContext.broadcast(network)
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    @F.arrow_udf(kind)
    def label(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        rows, starts, sizes = _stretches(data, offsets)
        sums = np.zeros((len(texts), len(languages)))
        for a in range(0, len(rows), SIDE_BY_SIDE):
            part = slice(a, a + SIDE_BY_SIDE)
            chances = softmax(shared.value.logits(_side_by_side(data, starts[part], sizes[part])))
            inside = (np.arange(STRETCH)[:, None] < sizes[part]).astype(np.float32)
            np.add.at(sums, rows[part], np.einsum("tsc,ts->sc", chances, inside))
        means = sums / np.maximum(1, np.diff(offsets))[:, None]
        best = means.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([languages[i] for i in best], pa.string()),
             pa.array(np.clip(means[np.arange(len(best)), best], 0, 1))], ["lang", "score"])

    return label(text)


def label_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``."""
    languages, network = train_language_network(labelled)
    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not languages:
        return docs.select("doc_id", none["lang"].alias("lang_pred"), none["score"].alias("score"))
    named = docs.select("doc_id", "text", language_of(docs.sparkSession, F.col("text"), languages, network).alias("l"))
    known = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return named.select("doc_id", F.when(known, F.col("l.lang")).otherwise("und").alias("lang_pred"),
                        F.when(known, F.col("l.score")).otherwise(0.0).alias("score"))


def labelled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a third of them, by a checksum of the id, is not learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = label_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

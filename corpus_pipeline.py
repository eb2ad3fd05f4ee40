"""Raw documents to training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns what it keeps, with the columns of
``documents``; the last one returns packed sequences.  Between stages the rows are written as
Parquet, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierboard.llm.bin_packing import pack_documents
from tierboard.llm.jaccard_join import keep_one_of_each
from tierboard.llm.passage_dedup import remove_repeated_passages
from tierboard.llm.quality_ledger import keep_good
from tierboard.llm.source_mixing import mix_sources
from tierboard.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the standing quality policy rejects."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_of_each(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    return remove_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate documents so that sources reach their target weights, and shuffle."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over its share of
the input.  A document's number of copies is a Poisson draw with that mean, found by
inverting the distribution at a hash of the seed and the document id, so a rerun repeats
the same draw.  Copies are then shuffled across the whole output.

Sizes are characters of text.  A null source is a source of its own, null and empty texts
have no size and are drawn like the rest of their source, repeated rows get equal counts,
and an empty table stays empty.  All input columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierboard.llm.tables import fresh, stored

MOST_MEAN = 16.0  # larger means are drawn as a sum of this many or less each
TERMS = 80  # Poisson(16) exceeds 80 with a probability below 1e-27


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.7,
                 epochs: float = 1.0) -> DataFrame:
    """``source``, its size ``n_chars``, target ``share`` and mean repetition ``rate``.

    ``weights`` are relative target weights; a source that they don't name gets none of the
    output.  Without them a source weighs its size to the power ``temperature``.  The output
    has ``epochs`` times the characters of the input.
    """
    sizes = docs.groupBy(F.col("source").alias("source")).agg(
        F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n_chars"))
    if weights is None:
        raw = F.pow(F.col("n_chars").cast("double"), F.lit(temperature))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
        raw = F.coalesce(named[F.col("source")], F.lit(0.0)).cast("double") if weights else F.lit(0.0)
    weighed = sizes.withColumn("raw", F.when(F.col("n_chars") > 0, raw).otherwise(0.0))
    total = weighed.agg(F.sum("n_chars").alias("all_chars"), F.sum("raw").alias("all_raw"))
    share = F.coalesce(F.try_divide("raw", "all_raw"), F.lit(0.0))
    return weighed.crossJoin(total).select(  # one row of totals
        "source", "n_chars", share.alias("share"),
        F.when(F.col("n_chars") > 0, share * epochs * F.col("all_chars") / F.col("n_chars"))
        .otherwise(float(epochs)).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of a Poisson variable for k = 0 .. TERMS."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, lambda a, k: F.struct(
        (a.p * mean / k).alias("p"),
        F.concat(a.sums, F.array(F.element_at(a.sums, -1) + a.p * mean / k)).alias("sums")), lambda a: a.sums)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.7,
                epochs: float = 1.0, seed: int = 0, copy_column: str | None = None) -> DataFrame:
    """``docs`` replicated to the target weights, in random order across all partitions.

    ``copy_column`` names a column to add with a number that tells a row's copies apart.
    """
    rates = source_rates(docs, weights, temperature, epochs)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / MOST_MEAN)).cast("int")
    draws = stored(rates.select("source", parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("sums")))

    names = {n: fresh(docs, n) for n in ("mix_source", "parts", "sums", "part", "copy", "place")}
    draws = draws.toDF(*[names[n] for n in ("mix_source", "parts", "sums")])
    joined = docs.join(draws, F.col("source").eqNullSafe(draws[names["mix_source"]]), "left")
    col = {n: F.col(name) for n, name in names.items()}
    each = joined.withColumn(names["part"], F.explode(F.sequence(F.lit(1), col["parts"])))
    row = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))  # rows without an id draw by their text
    uniform = F.xxhash64(F.lit(seed), row, col["part"]) / F.lit(2.0 ** 64) + 0.5
    count = F.size(F.filter(col["sums"], lambda c: c < uniform))
    copies = each.withColumn(names["copy"], F.explode(F.when(count > 0, F.sequence(F.lit(1), count))))
    placed = copies.withColumn(names["place"], F.xxhash64(F.lit(seed + 1), row, col["part"], col["copy"]))
    mixed = placed.repartition(col["place"]).sortWithinPartitions(col["place"])
    extra = [((col["part"] - 1) * (TERMS + 1) + col["copy"]).alias(copy_column)] if copy_column else []
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns], *extra)


def mixed_documents(spark, tables: str) -> DataFrame:
    """All documents, replicated so that small sources weigh more than their size."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_sources(docs, copy_column="copy")

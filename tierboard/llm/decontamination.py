"""Find benchmark passages inside training documents by winnowed fingerprints.

A passage is ``size`` consecutive words of a benchmark item, or all words of a shorter item.
Words are compared with A-Z as a-z; letters, digits and everything beyond ASCII make words.

Winnowing: of every run of ``size`` words only the least hash among its ``GRAM``-word sequences
is kept, with its place.  Neighbouring runs mostly share it, so a document has far fewer
fingerprints than words, while two equal runs always have the same one.  Documents and passages
meet on fingerprints; each meeting is then extended to the whole passage and compared there, so
no shared run of ``size`` words is missed and no other is reported (up to collisions of two
64-bit hashes at once).  Items with fewer words than ``size`` give no such guarantee and meet on
single words instead.

A null text has no words, nor has one without word characters; such items are found nowhere and
such documents have no hits.  Repeated documents each get the full result.  Items that share an
item_id are one item; one without an id counts as an item and is listed as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierboard.llm.tables import stored

SIZE = 10
GRAM = 3
# Passages up to this number (some 40 bytes each) are sent to every task; more are shuffled.
MOST_BROADCAST = 4_000_000
# One byte for each cell that a passage's fingerprint may fall into; beyond this many the map fills up
# and lets more fingerprints through to the join.  Results stay the same.
MOST_CELLS = 1 << 20
_NO_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_UPPER_BEYOND_ASCII = "[\\p{javaUpperCase}\\p{javaTitleCase}&&[^A-Z]]"


def item_words(text: Column) -> Column:
    """Words with A-Z as a-z: runs of ASCII letters and digits and of characters beyond ASCII.

    ``lower`` is faster than ``translate``, but also changes capitals beyond ASCII.
    """
    lower = F.when(text.rlike(_UPPER_BEYOND_ASCII), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _NO_WORD), "")


def _hashed_words(text: Column) -> Column:
    return F.transform(item_words(text), lambda w: F.xxhash64(w))


def _grams(words: str, gram: int) -> Column:
    """The hash of every ``gram`` neighbouring words."""
    whole = F.slice(words, F.lit(1), F.greatest(F.size(words) - gram + 1, F.lit(0)))
    return F.transform(whole, lambda x, i: F.xxhash64(x, *[F.get(words, i + j) for j in range(1, gram)]))


def _passages(items: DataFrame, size: int) -> DataFrame:
    """``item_id`` and the word hashes of each of its passages."""
    words = items.select("item_id", _hashed_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return words.select("item_id", "all", F.explode(starts).alias("at")).select(
        "item_id", F.slice("all", F.col("at"), F.lit(size)).alias("words"))


def _marked(passages: DataFrame, gram: int) -> DataFrame:
    """Each distinct passage with the least hash of ``gram`` words in it, and where that is."""
    return (passages.select("words").distinct().select("words", _grams("words", gram).alias("grams"))
            .select(F.array_min("grams").alias("mark"), F.size("words").alias("length"),
                    (F.array_position("grams", F.array_min("grams")) - 1).cast("int").alias("offset"),
                    F.xxhash64("words").alias("passage")))


def _least_of(values: str, run: int) -> Column:
    return F.transform(values, lambda x, i: F.least(x, F.get(values, i + run)))


def _cells(wanted: DataFrame, n: int) -> bytes:
    """A map with a 1 wherever one of the ``n`` passages' fingerprints falls."""
    size = min(MOST_CELLS, 1 << (16 * n).bit_length())
    cells = bytearray(size)
    for row in wanted.select(F.pmod("mark", F.lit(size)).alias("cell")).distinct().toLocalIterator():
        cells[row.cell] = 1
    return bytes(cells)


def _fingerprints(docs: DataFrame, gram: int, span: int, size: int, cells: bytes) -> DataFrame:
    """Each document's fingerprints that a passage may have: ``place``, ``mark`` and the word
    hashes ``around`` it.

    One more row for each document has only its ``n_words``.
    """
    runs = docs.select("*", _grams("words", gram).alias("grams")).withColumn("least", F.col("grams"))
    width = 1
    while width < span:  # the least of 1, 2, 4, ... neighbours
        step = min(width, span - width)
        runs = runs.withColumn("least", _least_of("least", step))
        width += step

    def mark(x: Column, i: Column) -> Column:
        """A run's fingerprint, unless the run before has the same one."""
        new = (i == 0) | (x != F.get("least", i - 1)) | (x == F.get("grams", i - 1))
        place = i + F.array_position(F.slice("grams", i + 1, F.lit(span)), x).cast("int") - 1
        known = F.substring(F.lit(cells), F.pmod(x, F.lit(len(cells))).cast("int") + 1, F.lit(1)) == F.lit(b"\x01")
        return F.when(new & known, F.struct(place.alias("place"), x.alias("mark")))

    def row(place: Column, mark: Column, around: Column, n_words: Column) -> Column:
        return F.struct(place.alias("place"), mark.alias("mark"), around.cast("array<bigint>").alias("around"),
                        n_words.cast("int").alias("n_words"))

    around = lambda at: F.slice("words", F.greatest(at - size, F.lit(0)) + 1, F.least(at, F.lit(size)) + size)
    marks = F.transform(F.filter(F.transform("least", mark), lambda m: m.isNotNull()),
                        lambda m: row(m["place"], m["mark"], around(m["place"]), F.lit(None)))
    whole = row(F.lit(None).cast("int"), F.col("text_hash"), F.lit(None), F.size("words"))
    return runs.select("doc_id", "text_hash", F.inline(F.concat(marks, F.array(whole))))


def benchmark_spans(docs: DataFrame, items: DataFrame, size: int = SIZE) -> tuple[DataFrame, DataFrame]:
    """Where benchmark passages occur in ``docs``, and which items hold each passage.

    The first table has ``doc_id``, ``text_hash`` (tells texts that share an id apart), ``start``
    (word, from 0), ``length`` (words) and ``passage``, and for each document a row with only its
    ``n_words``.  The second has ``passage`` and ``item_id``.  Both are stored.
    """
    passages = stored(_passages(items.select("item_id", "text"), size))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _hashed_words(F.col("text")).alias("words"))

    def meet(some: Column, gram: int, span: int) -> DataFrame | None:
        wanted = stored(_marked(passages.where(some), gram))
        n = wanted.count()
        if n == 0 and gram == 1:
            return None
        marks, wanted = _fingerprints(hashed, gram, span, size, _cells(wanted, n)), wanted.withColumnRenamed("mark", "wanted")
        met = marks.join(F.broadcast(wanted) if n <= MOST_BROADCAST else wanted,
                         (F.col("mark") == F.col("wanted")) & F.col("place").isNotNull(), "left")
        start = F.col("place") - F.col("offset")
        inside = F.slice("around", F.greatest(F.least("place", F.lit(size)) - F.col("offset") + 1, F.lit(1)), F.col("length"))
        same = F.coalesce((start >= 0) & (F.xxhash64(inside) == F.col("passage")), F.lit(False))
        return met.where(same | F.col("place").isNull()).select(
            "doc_id", "text_hash", start.alias("start"), "length", "passage", "n_words")

    found = meet(F.size("words") == size, GRAM, size - GRAM + 1)
    short = meet(F.size("words") < size, 1, 1)
    if short is not None:
        found = found.unionByName(short.where(F.col("n_words").isNull()))
    return stored(found), stored(passages.select(F.xxhash64("words").alias("passage"), "item_id").distinct())


def contamination(docs: DataFrame, items: DataFrame, size: int = SIZE) -> DataFrame:
    """For each document: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside
    passages) and ``items``, the sorted ids of the items that they come from, as strings."""
    found, owners = benchmark_spans(docs, items, size)
    texts, spans = found.where(F.col("n_words").isNotNull()), found.where(F.col("n_words").isNull())
    key = ["doc_id", "text_hash"]
    end = F.col("start") + F.col("length")
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest("start", F.max(end).over(before))  # greatest skips the null of the first row
    hit = spans.select(*key, F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    name = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    named = (spans.select(*key, "passage").distinct().join(owners, "passage")
             .groupBy(*key).agg(F.sort_array(F.collect_set(name)).alias("items")))
    other = hit.join(named, (hit["doc_id"].eqNullSafe(named["doc_id"])) & (hit["text_hash"] == named["text_hash"])).select(
        hit["doc_id"].alias("hit_doc"), hit["text_hash"].alias("hit_text"), "n_hit", "items")
    return texts.join(other, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_hash") == F.col("hit_text")), "left").select(
        *key, F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmark(docs: DataFrame, items: DataFrame, most_hit: int = 0, size: int = SIZE) -> DataFrame:
    """``docs`` without the documents that have more than ``most_hit`` words inside passages."""
    taken = contamination(docs, items, size).where(F.col("n_hit") > most_hit).select(
        F.col("doc_id").alias("taken_doc"), F.col("text_hash").alias("taken_text"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_doc"])
                     & (F.xxhash64(docs["text"]) == taken["taken_text"]), "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's words inside benchmark passages, and a digest of the items concerned."""
    found = contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

"""Quality rules kept as a ledger: every rule is evaluated once per document.

``quality_ledger`` stores what was measured and one failure bit per rule.  Policies are
named, versioned sets of rules applied to the stored bits, so trying another policy, or
asking what each rule alone removes (``rule_ablations``), never reads a text again.

A null text counts as empty and so has too few words.  Repeated rows are judged alike, an
empty table gives an empty ledger, and other columns of the input are not looked at.
Texts are measured whole, inside their row: there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierboard.llm.tables import WORD_GAP, bind, fresh, words_of

WINDOW = 8
_WORD = WORD_GAP.replace("[", "[^")

# Name of each rule, and when a document with measurements ``m`` fails it; bits in this order.
RULES = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "exclamations": lambda m: 5 * m.n_exclamations > m.n_words,
    "few_letter_words": lambda m: 10 * m.n_letterless_words > 4 * m.n_words,
    "duplicate_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _repeat_words(words: Column) -> Column:
    """Words that lie in an eight-word window found at least twice in the text."""

    def covered(hashes: Column) -> Column:
        entries = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(entries, lambda s: F.filter(F.transform(s, lambda x, j: F.when(
            (x.h == F.get(s, j - 1).h) | (x.h == F.get(s, j + 1).h), x.i)), lambda i: i.isNotNull()))
        return bind(F.sort_array(repeated), lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    def runs(hashes: Column) -> Column:  # hashes of runs of 2, 4 and then 8 words
        for width in (1, 2, 4):
            hashes = bind(hashes, lambda h, k=width: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + k))))
        return hashes

    windows = F.slice(runs(F.transform(words, lambda w: F.xxhash64(w))), 1, F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) > WINDOW, bind(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)))).otherwise(0)


def measurements(text: Column) -> Column:
    """A struct of everything the rules look at, as longs."""
    text = F.coalesce(text, F.lit(""))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))
    in_words = bind(words_of(text), lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), F.coalesce(_repeat_words(w), F.lit(0)).alias("repeated")))
    in_lines = bind(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    letterless = F.regexp_count(text, F.lit(f"(?<!{_WORD})[^\\x20\\x09-\\x0D\\p{{L}}]++(?!{_WORD})"))
    parts = F.struct(in_words.alias("w"), in_lines.alias("l"))
    return bind(parts, lambda p: F.struct(*[c.cast("long").alias(name) for name, c in {
        "n_words": p.w.n,
        "word_chars": p.w.chars,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": p.l.repeated,
        "n_repeat_words": p.w.repeated,
        "n_lines": p.l.n,
        "n_exclamations": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
        "n_letterless_words": letterless}.items()]))


def failure_bits(m: Column) -> Column:
    """One bit for each rule that measurements ``m`` fail."""
    bits = [F.when(fails(m), F.lit(1 << i)).otherwise(0).cast("long") for i, fails in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return total


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and ``failures``: the bits of the rules it fails."""
    measured = docs.select("doc_id", measurements(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", failure_bits(F.col("m")).alias("failures"))


def passes(failures: Column, policy: Policy) -> Column:
    return failures.bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def rule_ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that it alone rejects.

    Counts are taken per distinct bit pattern first, of which there are few.
    """
    mask = F.lit(policy.mask).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failures")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in policy.rules])
    each = patterns.select("failures", "n", F.explode(rules).alias("r"))
    hit = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_by_it"))


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows whose text passes the policy, with their columns as they are."""
    failures = fresh(docs, "failures")
    bits = F.coalesce(bind(measurements(F.col("text")), failure_bits), F.lit(0))  # never null, so not checked for it
    judged = docs.withColumn(failures, bits)
    return judged.where(passes(F.col(failures), policy)).drop(failures)


def judged_documents(spark, tables: str) -> DataFrame:
    """Every document with its measurements and whether the standing policy keeps it."""
    ledger = quality_ledger(spark.read.parquet(f"{tables}/documents.parquet"))
    failures = F.col("failures")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(failures, BASE)).alias("base_failed"), passes(failures, STANDARD).alias("kept"), "failures")

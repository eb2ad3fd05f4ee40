"""Passage and near-duplicate removal against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tierboard.llm import jaccard_join
from tierboard.llm.components import connected_components
from tierboard.llm.jaccard_join import keep_one_of_each, near_duplicates
from tierboard.llm.passage_dedup import remove_repeated_passages

WORD = r"[^\x20\x09-\x0D]+"


def _texts() -> list[tuple]:
    """Made-up texts with copies, small edits, a shared passage, a periodic text and odd ones."""
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    base, passage = fresh(200), fresh(30)
    texts = [None, "", " \n ", "two Words", "TWO words", "a " * 60, " ".join(base), " ".join(base).upper()]
    for edits in (1, 1, 2, 3, 5, 8, 12):
        copy = list(base)
        for at in rng.sample(range(200), edits):
            copy[at] = fresh(1)[0]
        texts.append("\n".join(copy))
    texts += [" ".join(fresh(rng.randrange(5, 50)) + passage + fresh(20)) for _ in range(12)]
    return list(enumerate(texts))


def test_passages_match_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows] + [(6, rows[6][1], 1), (None, rows[6][1], 1)],
                                 "doc_id long, text string, n_words int")
    got = {r[0]: r for r in remove_repeated_passages(docs.select("doc_id", "text"), counts=True).collect() if r[0] is not None}
    seen: set[tuple] = set()
    for i, text in rows:
        words = re.findall(WORD, text or "")
        gone = set()
        for a in range(len(words) - 19):
            window = tuple(words[a:a + 20])
            if window in seen:
                gone.update(range(a, a + 20))
            seen.add(window)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone)), i
        assert " ".join(re.findall(WORD, got[i].text or "")) == kept
    assert remove_repeated_passages(docs).columns == docs.columns
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_repeated_only_across_partitions(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").repartitionByRange(2, "doc_id")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(docs, counts=True).collect()}
    assert got == {1: (40, 0), 2: (40, 40)}


def test_texts_that_share_an_id_lose_only_what_others_have(spark):
    first, second, tail = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    docs = [(5, f"{first} {tail}"), (5, f"x {second}"), (7, first), (None, second), (None, "new " * 3)]
    got = [r.text for r in remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()]
    for passage in (first, second, tail):
        assert sum(passage in t for t in got) == 1  # each stays once, wherever that is
    assert len(got) == 5


def test_rows_without_an_id_have_no_component(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str) == [(4, 2, 4), (None, None, None), (None, None, None)]


def test_near_duplicates_match_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for i, text in rows:
            words = re.findall(WORD, (text or "").lower())
            sets[i] = {tuple(words[a:a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()
        of = {i: i for i in sets}
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    old, new = max(of[a], of[b]), min(of[a], of[b])
                    of = {k: new if v == old else v for k, v in of.items()}
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
        assert got == {i: (len(s), of[i]) for i, s in sets.items()}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in of if of[i] == i}


def test_copies_of_a_text_are_described_once(spark, monkeypatch):
    described, store = [], jaccard_join.stored

    def stored(df):
        table = store(df)
        if {"doc_id", "prefix"} <= set(df.columns):
            described.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", stored)
    docs = spark.range(40).selectExpr("id as doc_id", "if(id < 37, 'a b c d e f g', concat('x y z u v ', id)) as text")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: 0 if i < 37 else i for i in range(40)}
    assert described == [4]


def test_repeated_rows_and_rows_without_id_leave_one(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(1, "one text here"), (1, "one text here"), (1, "quite another one"), (2, long), (None, long + " end"),
            (None, "no id at all"), (None, "no id at all"), (None, "NO id at all"), (3, None), (3, None)]
    got = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), (r.text or "").lower()) for r in got) == [
        ("1", "one text here"), ("1", "quite another one"), ("2", long), ("3", ""), ("None", "no id at all")]


def test_components_of_a_chain(spark):
    edges = spark.range(1, 40).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).union(
        spark.createDataFrame([(100, 101)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}

"""Benchmark passages in documents, against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tierboard.llm import decontamination as D

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _expected(docs, items, size=10):
    passages: dict[tuple, set] = {}
    for item, text in items:
        words = _words(text)
        for a in range(max(1, len(words) - size + 1) if words else 0):
            passages.setdefault(tuple(words[a:a + size]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for a in range(len(words)):
            for n in {len(p) for p in passages}:
                if a + n <= len(words) and (owners := passages.get(tuple(words[a:a + n]))):
                    hit.update(range(a, a + n))
                    found |= owners
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def _texts():
    rng = random.Random(5)
    some = lambda n, of=40: [f"w{rng.randrange(of)}" for _ in range(n)]
    items = [(i, " ".join(some(rng.randrange(10, 40)))) for i in range(12)]
    items += [(20, "É, une Phrase"), (21, "a a a a a a a a a a a"), (22, None), (23, " .,! "), (None, "Zz top"), (2, items[3][1])]
    docs = [(i, " ".join(some(rng.randrange(3, 120), 6))) for i in range(40)]
    for i in range(40, 80):  # whole items, cut ones, and passages that touch each other
        source = _words(items[rng.randrange(12)][1])
        a, b = rng.randrange(3), len(source) - rng.randrange(3)
        docs.append((i, ", ".join(some(rng.randrange(12)) + source[a:b] + source[a:a + rng.randrange(12)]).upper()))
    docs += [(90, None), (91, ""), (92, "é une phrase"), (93, "une É-une/phrase É une phrase"), (94, "a " * 50), (95, "zz top"),
             (None, items[0][1]), (41, items[1][1]), (41, items[1][1])]
    return docs, items


def test_contamination_matches_brute_force(spark):
    docs, items = _texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, words int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in D.contamination(df, bench).collect()), key=str)
    assert got == _expected(docs, items)
    kept = D.without_benchmark(df, bench)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, _, n, _ in _expected(docs, items) if n == 0)


def test_many_passages_are_shuffled_with_equal_results(spark, monkeypatch):
    docs, items = _texts()
    monkeypatch.setattr(D, "MOST_BROADCAST", 0)
    found = D.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str) == _expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:] for r in D.contamination(docs, items).collect()] == [(3, 0, [])]
    assert D.contamination(docs.where(F.lit(False)), items).count() == 0

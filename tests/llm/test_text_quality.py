"""Quality ledger, URL rules and source mixing against plain versions on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tierboard.llm.quality_ledger import BASE, STANDARD, keep_good, quality_ledger, rule_ablations
from tierboard.llm.source_mixing import mix_sources, source_rates
from tierboard.llm.url_rules import RULES, judge_urls

WORD = r"[^\x20\x09-\x0D]+"
# Made-up texts: odd white space, repeats, symbols, null and empty.
TEXTS = [None, "", " \t\n", "one", "a b c d e f g h\n" * 3, "x " * 40, "é ü # * ab\x0bcd\r\nef | <g>",
         " ".join(f"w{i}" for i in range(300)), "same line here\n\nsame line here\n \nother", "a b c d e f g h i a b c d e f g h"]


def test_ledger_matches_plain_counts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, "one", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, failures string")
    got = {r.doc_id: r for r in quality_ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(WORD, text or "")
        places = defaultdict(list)
        for a in range(len(words) - 7):
            places[tuple(words[a:a + 8])].append(a)
        repeated = {b for p in places.values() if len(p) > 1 for a in p for b in range(a, a + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
    kept = keep_good(docs, STANDARD)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {7}
    found = {r.rule: (r.n_failed, r.n_only_by_it) for r in rule_ablations(quality_ledger(docs), BASE).collect()}
    short = [r for r in quality_ledger(docs).collect() if r.n_words < 20]
    assert found["few_words"][0] == len(short)
    assert quality_ledger(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = ["http://example.org/es/x", "https://Sub.Example.ORG/en/17?q#f", "http://a.com/de/1", "http://com/fr/", "x", None,
            "http://notexample.org/es/", "http://a.net/casino/", "http://example.org", "http://a.com/dee/", ""]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] * 2, "page_id long, url string, token string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got[0] == ("example.org", "/es/x", "example.org/es/", "block")
    assert got[1] == ("sub.example.org", "/en/17", "example.org/en/1", "block")
    assert got[2] == ("a.com", "/de/1", "com/de/", "block")
    assert got[3] == ("com", "/fr/", "com/fr/", "allow")
    assert got[4] == got[5] == got[10] == ("", "", None, "allow")
    assert got[6][2:] == ("org/", "allow")
    assert got[7][2:] == (None, "block")
    assert got[8][2:] == got[9][2:] == (None, "allow")
    for i, url in enumerate(urls):  # every rule on every URL gives the same
        place = got[i][0] + got[i][1]
        fits = [r for r in RULES if re.search(r.pattern, place)]
        best = max(fits, key=lambda r: len(r.name or ""), default=None)
        assert got[i][2:] == ((best.name, best.verdict) if best else (None, "allow")), url


def test_mixing_reaches_the_target_shares(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else None, 1) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mix_sources(docs, temperature=0.0)
    assert mixed.columns == docs.columns
    n = Counter(r.source for r in mixed.collect())
    assert abs(n["big"] - 2500) < 250 and abs(n[None] - 2500) < 250  # five standard deviations
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(r.doc_id for r in mix_sources(docs, temperature=0.0).collect())
    only = mix_sources(docs, weights={"big": 1.0})
    assert {r.source for r in only.select("source").distinct().collect()} == {"big"}
    assert source_rates(docs.limit(0)).count() == 0 and mix_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_draw_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {i} of this source", "a") for i in range(1000)]
                                 + [(None, "x" * 25000, "b")], "doc_id long, text string, source string")
    n = mix_sources(docs, weights={"a": 3.0, "b": 1.0}).where("source = 'a'").count()
    rate = 0.75 * (sum(len(f"text {i} of this source") for i in range(1000)) + 25000) / sum(
        len(f"text {i} of this source") for i in range(1000))
    assert abs(n - 1000 * rate) < 200  # six deviations; one draw for all rows would give a multiple of 1,000

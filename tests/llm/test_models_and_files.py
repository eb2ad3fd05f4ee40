"""Language labels, scores, token files, search and packing on small made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierboard.llm.bin_packing import BestFit, pack_documents, packed_documents
from tierboard.llm.gru import ByteGru, softmax
from tierboard.llm.impact_index import QUERY_ROWS, _best_of_part, best_matches, query_rows, top_matches
from tierboard.llm.language_id import label_languages
from tierboard.llm.masked_scoring import (BATCH, LEAST_STEPS, WindowNetwork, count_windows, in_round, score_texts,
                                         text_windows, train_window_network, window_table)
from tierboard.llm.token_blocks import TokenFile, pack
from tierboard.llm.token_files import LETTERS, WordEncoder


def test_gradients_match_finite_differences():
    network, rng = ByteGru(3, 2), np.random.default_rng(1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    text, classes = rng.integers(97, 100, (5, 4)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss() -> float:
        return -np.log(softmax(network.logits(text))[:, np.arange(4), classes]).mean()

    for name, grad in network.gradients(text, classes).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        network.weights[name][at] += 1e-3
        up = loss()
        network.weights[name][at] -= 2e-3
        down = loss()
        network.weights[name][at] += 1e-3
        assert abs((up - down) / 2e-3 - grad[at]) < 1e-3


def test_languages_and_odd_texts(spark):
    rng = np.random.default_rng(0)  # two made-up languages with their own letters
    rows = [(i, " ".join("".join(rng.choice(list("abcde" if i % 2 else "vwxyz"), 5)) for _ in range(30)), "ab"[i % 2])
            for i in range(60)]
    docs = spark.createDataFrame(rows + [(90, None, None), (91, "", None), (92, "12 34", "a")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in label_languages(docs, docs.where("doc_id < 40")).collect()}
    assert sum(got[i].lang_pred == "ab"[i % 2] for i in range(40, 60)) >= 18
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (90, 91, 92))
    assert {r.lang_pred for r in label_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_scores_prefer_the_corpus(spark):
    usual = "the cat sat on the mat and the dog ran to the cat. " * 20
    docs = spark.createDataFrame([(i, usual) for i in range(8)] + [(8, "zq xj kv wq zzx"), (9, None), (10, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, train_window_network(docs, rounds=2)).collect()}
    assert got[0].mean_log_prob > got[8].mean_log_prob and got[0].n_symbols == len(usual)
    assert got[9].log_prob == got[10].log_prob == 0 and got[9].mean_log_prob is None
    assert isinstance(train_window_network(docs.limit(0)), WindowNetwork)


def test_scores_know_words_and_their_order_in_any_script(spark):
    usual, shuffled, other = "рыба плывёт вдоль берега реки", "реки вдоль рыба берега плывёт", "фыва йцукен ячсм хзщшг тьби"
    docs = spark.createDataFrame([(i, f"{usual} " * 20) for i in range(8)], "doc_id long, text string")
    asked = spark.createDataFrame([(0, usual), (1, shuffled), (2, other), (3, "中文字"), (4, " \n")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(asked, train_window_network(docs)).collect()}
    assert got[0].log_prob > got[1].log_prob + 1 and got[0].log_prob > got[2].log_prob + 1
    assert [got[i].n_tokens for i in range(5)] == [5, 5, 5, 3, 0] and got[4].mean_log_prob is None
    words = spark.range(500).select(F.format_string("w%d x%d", "id", "id").alias("text"))
    assert count_windows(words).count() == 1000


def test_window_table_adds_up_each_part_in_one_row(spark):
    words = spark.range(9000).repartition(4).select(F.format_string("w%d x%d", F.col("id") % 3000, F.col("id") % 3000).alias("text"))
    table = window_table(words)
    assert table.count() == table.select("part").distinct().count() < 4096
    codes = np.concatenate([c for c, _, _ in text_windows(pa.array([r.text for r in words.collect()]))])
    want = dict(zip(*(x.tolist() for x in np.unique(codes.view(np.int64), return_counts=True)), strict=True))
    assert {r.code: r.n for r in count_windows(words).collect()} == want


@pytest.mark.parametrize("n", [1, 50, 3 * BATCH * LEAST_STEPS])
def test_each_window_belongs_to_one_round_at_any_size(n):
    codes = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
    assert (sum(in_round(codes, k, 2).astype(int) for k in range(2)) == 1).all()


def test_training_passes_over_every_window():
    windows = np.random.default_rng(4).integers(0, 1 << 63, BATCH * LEAST_STEPS).astype(np.uint64)
    counts = np.where(np.arange(len(windows)) % 10, 1, 7)
    used = WindowNetwork().train(windows, counts, 0.1, seed=0)
    assert np.allclose(used[-1], counts.sum(), rtol=1e-3)
    rows = WindowNetwork()._forward(windows[-5000:])[0]
    assert (used[rows] > 0).all()


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
def test_token_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.where(rng.random(n) < 0.03, rng.integers(0, 1 << 32, n), rng.integers(500, 700, n))
    file = TokenFile(pack(np.array([5, 7]), np.array([n // 3, n - n // 3]), ids))
    assert (file.ids() == ids).all() and file.doc_ids.tolist() == [5, 7]
    assert (file.ids(n // 4, n // 2) == ids[n // 4:n // 2]).all()


def test_token_files_hold_whole_texts(spark):
    from tokenizers import Tokenizer

    from tierboard.llm.token_files import read_token_files, write_token_files
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {7: "Hello, World's  end x\n", 3: None, 1: "", 9: "ÉCOLE 123 " * 500, 4: " lead <|endoftext|> it"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in read_token_files(write_token_files(docs, path, 2)).collect()}
    start = 0
    for doc in sorted(texts):
        ids = np.array(Tokenizer.from_file(path).encode(texts[doc] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[doc].start, got[doc].n_tokens, zlib.crc32(got[doc].ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_keep_missing_ids(spark):
    from tierboard.llm.token_files import read_token_files, write_token_files
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "one"), (-1, "two"), (None, "three")], "doc_id long, text string")
    got = sorted((r.start, r.doc_id) for r in read_token_files(write_token_files(docs, path, 2)).collect())
    assert [doc for _, doc in got] == [None, None, -1]


def test_search_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, vectors[0].tolist()), (301, None), (302, [1.0, None]), (303, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_matches(frame, F.col("vec_id") % 20 == 0, 5).collect()))
    whole = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(int)
    want = []
    for q in range(0, 301, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(301), -scores)) if i != q][:5]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(best)]
    assert got == sorted(want)
    twice = frame.union(frame.where("vec_id = 20")).union(frame.where("vec_id = 40").withColumn("embedding", F.array(F.lit(1.0))))
    more = sorted((r.query_id, r["rank"]) for r in top_matches(twice, F.col("vec_id") % 20 == 0, 5).collect())
    assert more == sorted([(q, r) for q, r, _, _ in want] + [(40, r) for r in range(1, 6)])
    few = best_matches(whole[:2], np.array([0, 1]), whole[:3], np.arange(3), 20)
    assert len(few[0]) == 4


def test_best_of_several_blocks_are_the_best_of_all():
    rng = np.random.default_rng(5)
    values, ids = rng.integers(-9, 9, (900, 6)), rng.permutation(900)  # few different scores: many ties
    blocks = [(ids[a:b], values[a:b]) for a, b in [(0, 3), (3, 400), (400, 401), (401, 900)]]
    query, found, score = _best_of_part(values[:50], ids[:50], blocks, 7)
    for q in range(50):
        scores = values @ values[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        assert found[query == q].tolist() == ids[best].tolist()
        assert score[query == q].tolist() == scores[best].tolist()


def test_query_rows_are_dealt_by_their_number(spark):
    rows = spark.range(6 * QUERY_ROWS).select("id", F.array("id").alias("vector"), F.lit(True).alias("asks"))
    found = query_rows(rows.union(rows))
    assert (found.count(), found.rdd.getNumPartitions()) == (6 * QUERY_ROWS, 6)


def test_packing_keeps_every_word_and_conflicts_apart(spark):
    rows = [(i, " ".join([f"d{i}"] * (i % 17 * 3)), f"s{i % 5}" if i % 7 else None) for i in range(120)]
    rows += [(200, "long " * 130, "s0"), (3, rows[3][1], "s4"), (201, None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    bins = pack_documents(docs, capacity=50).collect()
    assert all(b.n_words <= 50 and sum(b.sizes) == b.n_words == len(b.text.split()) for b in bins)
    assert sum(b.n_words for b in bins) == sum(len((t or "").split()) for _, t, _ in rows)
    source = {i: s for i, _, s in rows if i != 3}
    for b in bins:
        named = [source[d] for d in b.doc_ids if source.get(d)]
        assert len(named) == len(set(named)) and b.doc_ids.count(3) < 2
    packer = BestFit(10)
    first, second = packer.add("a", 4, source=1), packer.add("b", 7, source=1)
    assert packer.add("c", 3, source=2) is second and packer.add("d", 3, source=1) not in (first, second)
    assert pack_documents(docs.limit(0)).count() == 0


def test_near_copies_are_packed_apart(spark, scratch_dir):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[:i * 9] + [f"new{i}"] + words[i * 9 + 1:]), f"s{i}") for i in range(6)]
    rows += [(7, "other text", "s7"), (None, " ".join(words), "s8"), (8, "ÉCOLE", "s9"), (9, "école", "s10"), (7, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{scratch_dir}/near/documents.parquet")
    bins = packed_documents(spark, f"{scratch_dir}/near").collect()
    near = {None, *range(6)}
    assert sorted(str(d) for b in bins for d in b.doc_ids) == sorted(str(r[0]) for r in rows)
    assert all(sum(d in near for d in b.doc_ids) < 2 and not {8, 9} <= set(b.doc_ids) for b in bins)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_get_the_ids_of_the_whole_tokenizer(file):
    with open(f"{os.environ['TOKENIZER_DIR']}/{file}", encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    rng = np.random.default_rng(3)
    signs = [*LETTERS, *".,;:!?'’<|>09-_", "\u0308", "ß", "ς", "\u1100", "\u1161", "한", "漢"]
    words = {"".join(rng.choice(signs if i % 2 else LETTERS, rng.integers(1, 9))) + rng.choice(["", ",", "?!", "..."])
             for i in range(20000)} | {"it's", "Straße.", "İstanbul", "<|endoftext|>", "a<|endoftext|>"}
    words = sorted(words)
    assert list(map(encoder._new_ids(words).get, words)) == encoder._encode(words)

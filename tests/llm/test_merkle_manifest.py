"""Proofs of every row of a small made-up dataset, against a plain Merkle tree."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from tierboard.llm import merkle_manifest as M


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the siblings left and right of it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            first = i - i % 3
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
        nodes, at = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def _rows():
    rows = [(i, f"line {i}\nend" if i % 3 else f"é {i}", "en" if i % 2 else None, "big", i) for i in range(800)]
    rows += [(1000 + i, None if i == 2 else "x\ny", "fr", None, None) for i in range(4)]
    rows += [(2000 + i, "z", "de", f"s{i}", 1) for i in range(5)] + [(3000 + i, "", "de", "Z", 0) for i in range(250)]
    return rows


def test_proofs_match_a_plain_tree(spark, tmp_path):
    rows = _rows()
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in M.verified_documents(spark, str(tmp_path)).collect()}
    sources = sorted({r[3] for r in rows}, key=lambda s: b"" if s is None else b"=" + s.encode())
    leaves = {s: sorted((r[0], _leaf(r[0], r[3], r[2], r[4], r[1]), r) for r in rows if r[3] == s) for s in sources}
    trees = {s: _tree([x[1] for x in leaves[s]]) for s in sources}
    root, tops = _tree([trees[s][0] for s in sources])
    want = {}
    for s, top in zip(sources, tops, strict=True):
        for (doc, node, r), path in zip(leaves[s], trees[s][1], strict=True):
            text = r[1].replace("\n", "") if r[1] and zlib.crc32(str(doc).encode()) % 2 == 0 else r[1]
            at = _leaf(r[0], r[3], r[2], r[4], text)
            for left, right in path + top:
                at = _h(left, at, right)
            want[doc] = (node, trees[s][0], root, _h(*[a + b for a, b in path + top]), at, at == root)
    assert got == want
    assert {x[-1] for x in got.values()} == {True, False}


def test_odd_tables(spark):
    schema = "branch string, id long, node string, count int"
    one = M.prove(spark.createDataFrame([("a", 1, "ab", 7)], schema)).first()
    assert (one.branch, one.node, one.subroot, one.root, one.proof, one["count"]) == ("a", "ab", "ab", "ab", [], 7)
    same = M.prove(spark.createDataFrame([(None, None, "ab", 1)] * 3 + [("", 2, "cd", 2)], schema))
    assert same.count() == 4 and {r.branch for r in same.collect()} == {None, ""}
    assert {r[0] for r in same.select(M.folded(F.col("node"), F.col("proof")) == F.col("root")).collect()} == {True}
    assert M.prove(spark.createDataFrame([], schema)).count() == 0

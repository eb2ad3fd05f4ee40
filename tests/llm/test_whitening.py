"""Whitened vectors against a dense eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tierboard.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, x string"


def _vectors(flat: bool):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + rng.normal(size=12)
    if flat:
        x[:, 3], x[:, 5] = 1.5, x[:, 6]
    return np.concatenate([x, x[:40]]).astype(np.float32)


@pytest.mark.parametrize("flat", [False, True])
def test_components_match_a_dense_decomposition(spark, flat):
    x = _vectors(flat)
    odd = [(900, None, ""), (901, [1.0, None] + [0.0] * 10, ""), (902, [float("nan")] * 12, ""), (903, [float("inf")] * 12, ""),
           (904, [1.0, 2.0], ""), (905, [], "")]
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)] + odd, SCHEMA).repartition(3)
    rows = W.whole_vectors(df)
    found = W.fit(rows)
    whole = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    once = np.unique(whole, axis=0)
    n, sums = len(once), once.sum(axis=0)
    centred = once - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    rank = 10 if flat else 12
    assert found.n == n and len(found.variances) == rank
    assert np.allclose(found.variances, variances[:rank], rtol=1e-9)
    assert np.isclose(found.total, variances.sum())
    assert np.allclose(np.abs(np.sum(found.components * axes[:, :rank], axis=0)), 1, atol=1e-10)
    assert W.identity_error(rows, found, 8) < 1e-9
    got = {r.vec_id: r for r in W.whiten(rows, found, 8).collect()}
    assert set(got) == set(range(len(x)))
    for i, r in got.items():
        want = (whole[i] - sums / n) @ axes[:, :8] / np.sqrt(variances[:8])
        assert np.allclose(np.abs(r.whitened), np.abs(want), atol=1e-8)
        assert r.deviation == sum(int(v) ** 2 for v in n * whole[i] - sums)


def test_nothing_varies(spark, tmp_path):
    for rows in ([], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert W.fit(W.whole_vectors(df)) is None
        df.write.mode("overwrite").parquet(str(tmp_path / "embeddings.parquet"))
        assert W.whitened_embeddings(spark, str(tmp_path)).count() == 0

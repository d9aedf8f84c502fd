"""Whitening against NumPy's own eigenvectors, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fleetcast.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def test_matches_a_direct_decomposition(spark):
    draw = np.random.default_rng(3)
    c = (draw.normal(size=(500, 40)) * np.linspace(3, 0.2, 40)).astype(np.float32)
    odd = [(900, None, ""), (901, [float("nan")] * 40, ""), (902, [None] + [1.0] * 39, ""), (903, [float("inf")] * 40, ""), (904, [1.0], "")]
    got = whitening.whiten(spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(c)] + odd, SCHEMA)).toPandas()
    x = np.floor(c.astype(float) * 64).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:32]
    expected = (x - x.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert table.shape == (500, 32) and set(got["n"]) == {500}
    assert np.allclose(np.abs(table.to_numpy()), np.abs(expected), atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), values[order] / values.sum())
    assert got["identity_error"].max() < 1e-9
    apart = 500 * x - x.sum(axis=0)
    assert got.groupby("vec_id")["deviation"].first().tolist() == (apart**2).sum(axis=1).tolist()


@pytest.mark.parametrize("size", [1, 2, 30])
def test_eigenvectors_of_repeated_eigenvalues(size):
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    for matrix in (turn * np.repeat([5.0, 2.0], [size // 2, size - size // 2]) @ turn.T, np.eye(size), np.zeros((size, size))):
        values, vectors = whitening.leading_components(matrix, size)
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-10)
        assert np.allclose(vectors * values @ vectors.T, matrix, atol=1e-10)


def test_vectors_without_variance_and_huge_ones(spark):
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], "")], SCHEMA)).collect()
    assert len(same) == 4 and {(r.deviation, r.whitened) for r in same} == {(0, None)}
    huge = whitening.whiten(spark.createDataFrame([(1, [1e30, 2.0], ""), (2, [-1e8, 1.0], ""), (None, [0.0, 0.0], "")], SCHEMA)).collect()
    assert len(huge) == 6 and huge[0].deviation is None
    for rows in ([], [(1, None, "")], [(1, [], "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0

"""Whitening against numpy's own eigenvectors on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from carelens.llm.whitening import leading_directions, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, n string"


def fixed(vectors):
    return np.floor(1024 * np.array(vectors, dtype=np.float32).astype(float)).astype(int) + 100000


def test_whitened_vectors_match_a_plain_computation(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 12)) * np.linspace(0.4, 0.05, 12) + 0.3).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(7, vectors[7], "x"), (None, vectors[8], None)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [0.1] * 11 + [None], "x"), (903, [0.1] * 11 + [float("inf")], "x"), (904, [float("nan")] * 12, "x"), (905, [0.1], "x")]
    got = whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    x = fixed([r[1] for r in rows])
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and {r.vec_id for r in got} == {*range(300), None}
    for k in range(1, 9):
        mine = sorted((r for r in got if r.component == k), key=lambda r: (r.vec_id is None, r.vec_id))
        want = (x - sums / n) @ directions[:, -k] / np.sqrt(values[-k])
        want = want[sorted(range(n), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))]
        have = np.array([r.whitened for r in mine])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-9)
        assert all(r.explained == pytest.approx(values[-k] / values.sum()) and r.n == n and r.identity_error < 1e-9 for r in mine)
    for r in got:
        if r.vec_id not in (None, 7):
            assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))


def test_vectors_without_variance_and_huge_ones(spark):
    assert whiten_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    alike = whiten_vectors(spark.createDataFrame([(i, [0.5, 0.25], "x") for i in range(4)], SCHEMA)).collect()
    assert len(alike) == 8 and all((r.whitened, r.deviation, r.explained) == (None, 0, 0.0) for r in alike)
    # Two points vary along one direction only.
    two = whiten_vectors(spark.createDataFrame([(0, [0.0, 1.0, 1e9], "x"), (1, [1.0, 0.0, -1e9], "x")], SCHEMA)).collect()
    x = fixed([[0.0, 1.0, 1e9], [1.0, 0.0, -1e9]])
    assert {abs(round(r.whitened, 6)) for r in two if r.component == 1} == {1.0} and {r.whitened for r in two if r.component > 1} == {None}
    assert {int(r.deviation) for r in two} == {sum((2 * int(a) - int(s)) ** 2 for a, s in zip(x[0], x.sum(axis=0)))}


@pytest.mark.parametrize("values", [[3, 3, 3, 1, 0], [5, 5 - 1e-9, 2, 2, 2, 1e-9], [1, 1, 1, 1], [2.0], [4, 1]])
def test_close_eigenvalues_keep_orthogonal_vectors(values):
    random = np.random.default_rng(1)
    turn = np.linalg.qr(random.standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_directions(matrix)
    assert np.allclose(found, values, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)

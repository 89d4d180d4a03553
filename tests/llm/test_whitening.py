"""Whitening, on vectors made up for the tests, against NumPy."""

import numpy as np
import pytest

from tessera.llm import whitening


def test_jacobi_finds_the_eigenvectors_of_a_singular_matrix():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (6, 6), (7, 3), (40, 25)):
        factor = rng.normal(size=(size, rank))
        matrix = factor @ factor.T
        values, components = whitening.one_sided_jacobi(whitening.pivoted_cholesky(matrix))
        assert len(values) == rank and (np.diff(values) <= 0).all()
        assert np.allclose(components @ components.T, np.eye(rank), atol=1e-12)
        assert np.allclose(components.T * values @ components, matrix, atol=1e-12 * matrix.max())
    assert len(whitening.pivoted_cholesky(np.zeros((3, 3))).T) == 0


def test_whitened_components_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    vectors += vectors[:1] * 150  # copies count once
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, whitened double")
    out = sorted(whitening.whiten(rows.repartition(5)).collect(), key=lambda r: (r.vec_id, r.component))
    steps = np.floor(np.array(vectors) * 256).astype(np.int64)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (steps - sums / n) @ directions / np.sqrt(values)
    got = np.array([r.whitened for r in out]).reshape(-1, 4)
    assert [(r.vec_id, r.component) for r in out] == [(i, c) for i in range(len(vectors)) for c in range(1, 5)]
    assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-8)
    assert [r.deviation for r in out[::4]] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in out[:4]], values / np.trace(np.cov(distinct.T, bias=True)))
    assert {r.n for r in out} == {n} and max(r.identity_error for r in out) < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.5]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert whitening.whiten(rows).count() == 0

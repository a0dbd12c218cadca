"""Whitening against a dense eigendecomposition of the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from vinrecon.llm.whitening import Spectrum, secular_roots, whitened

SCHEMA = "vec_id long, embedding array<float>, id string"


def test_secular_roots_near_their_poles():
    poles, weights = np.array([0.0, 1.0, 1.0 + 1e-9, 5.0]), np.array([1e-20, 2.0, 1e-12, 0.5])
    roots, gaps = secular_roots(poles, weights)
    assert (np.sort(roots) == roots).all() and np.allclose(roots.sum(), (poles + weights).sum())
    assert (np.abs(1 + (weights[:, None] / gaps).sum(axis=0)) < 1e-9 * np.abs(weights[:, None] / gaps).sum(axis=0)).all()


@pytest.mark.parametrize(("dimensions", "many"), [(1, 5), (6, 4), (6, 200), (40, 300)])
def test_updates_and_combined_sets_equal_the_scatter(dimensions, many):
    vectors = np.random.default_rng(many).integers(-80, 80, (many, dimensions))
    vectors[:, -1] = vectors[:, 0]  # equal columns: eigenvalues of zero
    first, second = Spectrum(dimensions), Spectrum(dimensions)
    for k, vector in enumerate(vectors):
        (second if k % 3 else first).add(vector)
    first.combine(second)
    scatter = np.cov(vectors.T, bias=True).reshape(dimensions, dimensions) * many
    assert np.allclose(first.vectors * first.values @ first.vectors.T, scatter, atol=1e-11 * np.trace(scatter))
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(dimensions), atol=1e-12)


def test_whitened_equals_dense_decomposition(spark, table):
    data = np.random.default_rng(3).normal(size=(150, 7)).astype("f4") * np.arange(1, 8, dtype="f4")
    rows = [(k, v.tolist(), "x") for k, v in enumerate(data)]
    rows += rows[:40] + [(7, rows[9][1], None), (None, rows[3][1], None)]
    unusable = [(900, None, None), (901, [None] * 7, None), (902, [float("nan")] * 7, None), (903, [float("inf")] * 7, None), (904, [], None)]
    found = whitened(table(rows + unusable, SCHEMA)).collect()
    x = np.floor(256 * data.astype(float))
    sums = x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {150}
    assert found[0].identity_error < 1e-12
    for component in range(1, 5):
        axis = vectors[:, -component]
        mine = [r for r in found if r.component == component and r.id is not None and r.id not in (7, 9)]
        ids = [r.id for r in mine]
        want = (x[ids] - sums / 150) @ axis / np.sqrt(values[-component])
        got = np.array([r.whitened for r in mine])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-10)
        assert [r.deviation for r in mine] == ((150 * x[ids] - sums) ** 2).sum(axis=1).astype(int).tolist()
        assert np.allclose([r.explained for r in mine], values[-component] / values.sum())


def test_empty_table_equal_vectors_and_few_directions(spark, table):
    assert whitened(table([], SCHEMA)).collect() == []
    assert whitened(table([(1, [0.5, 1.0], None), (2, [0.5, 1.0], None)], SCHEMA)).collect() == []
    line = whitened(table([(k, [float(k), 2.0 * k, 1.0], None) for k in range(5)], SCHEMA)).collect()
    assert [r.component for r in line] == [1] * 5 and line[0].explained == pytest.approx(1)


def test_deviation_beyond_a_long_is_null(spark, table):
    found = whitened(table([(1, [3e9], None), (2, [-3e9], None), (3, [0.0], None)], SCHEMA)).collect()
    assert {r.id: r.deviation for r in found} == {1: None, 2: None, 3: 0}

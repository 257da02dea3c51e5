"""Whitening against a plain computation in exact fractions and double precision."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shoplens.llm import whitening


def _plain(rows):
    """x vectors by id, their distinct list, and the centred covariance of that list."""
    clean = {i: v for i, v in rows if v and None not in v and np.all(np.isfinite(v))}
    x = {i: np.floor(np.array(v, dtype=float) * 64).astype("i8") + 1_000_000 for i, v in clean.items()}
    distinct = np.array(sorted({tuple(v) for v in x.values()}))
    moved = distinct - distinct.mean(axis=0)
    return x, distinct, moved.T @ moved / len(distinct)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_equals_a_plain_computation(spark, data_root, table):
    folder = os.path.join(data_root, table)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    x, distinct, covariance = _plain(rows)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    got = {}
    for r in whitening.run_whitening(spark, folder).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
    assert set(got) == set(x) and all(sorted(c) == list(range(1, 17)) for c in got.values())
    n, sums = len(distinct), [int(s) for s in distinct.sum(axis=0)]
    signs = None
    for i, components in got.items():
        first = components[1]
        assert first.n == n and first.identity_error < 1e-9
        assert first.deviation == sum((n * int(c) - s) ** 2 for c, s in zip(x[i], sums, strict=True))
        plain = ((x[i] - distinct.mean(axis=0)) @ axes / np.sqrt(values))[:16]
        mine = np.array([components[c].whitened for c in range(1, 17)])
        signs = np.sign(plain * mine) if signs is None else signs
        assert np.allclose(mine, signs * plain, atol=1e-7)
        assert np.allclose([components[c].explained for c in range(1, 17)], values[:16] / values.sum(), rtol=1e-9)


def test_clustered_eigenvalues():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    wanted = np.array([9, 9 - 1e-9, 9 - 2e-9, 5, 5, 5, *range(4, 0, -1), *([0.5] * 6), 1e-3, 1e-4, 1e-5, 0])
    matrix = (basis * wanted) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(values, wanted, atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13
    # The three nearly equal ones are told apart: each vector is its own, not a mixture.
    assert np.allclose(np.abs(np.diag(vectors[:, :3].T @ basis[:, :3])), 1, atol=1e-5)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [0.5, 0.0]), (2, [0.5, 0.0]), (3, [-0.5, 0.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [None, 1.0])]
    rows += [(8, [1.0]), (9, [1e12, 0.0]), (None, [0.5, 0.0]), (1, [0.5, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, x string")
    got = whitening.whiten(table).orderBy("vec_id", "component").collect()
    assert [r.vec_id for r in got] == [None] * 2 + [1] * 4 + [2] * 2 + [3] * 2
    assert all(r.n == 2 and r.deviation == 64 * 64 and r.identity_error < 1e-12 for r in got)
    # One direction has all the variance; the other has none, so nothing can be whitened along it.
    assert {(r.component, r.explained, r.whitened is None) for r in got} == {(1, 1.0, False), (2, 0.0, True)}
    assert {abs(r.whitened) for r in got if r.component == 1} == {1.0}
    alone = whitening.whiten(table.where("vec_id = 8")).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in alone] == [(1, 0, None, None)]
    assert whitening.whiten(table.limit(0)).count() == 0


def test_deviations_beyond_a_long_are_null():
    found = whitening.Whitening(10**9, [0, 0], np.ones(1), np.ones((2, 1)), np.ones(1))
    assert found.deviations(np.array([[1, 1], [10, 0]])) == [2 * 10**18, None]

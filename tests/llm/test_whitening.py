"""Whitening against numpy's own eigenvectors, and the spectral method on matrices of known spectra."""

import math

import numpy as np
import pytest

from lineops.llm.spectral import eigen
from lineops.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n int"


def expected(rows, most=16):
    """vec_id -> (n, exact deviation, whitened up to sign, explained), by numpy in double precision."""
    grid = [(i, [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for i, v, *_ in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in grid}), np.int64)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    matrix = centred.T @ centred / n
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    kept = values > 1e-12 * values[0]
    out = {}
    for i, x in grid:
        away = sum((n * a - int(s)) ** 2 for a, s in zip(x, total))
        out.setdefault(i, []).append((n, away, (x - total / n) @ vectors[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(matrix)))
    return out


def compare(got, want):
    assert {r.vec_id for r in got} == {*want}
    by_id = {}
    for r in got:
        by_id.setdefault((r.vec_id, r.component), []).append(r)
    components = max(r.component for r in got)
    assert all(len(by_id[i, c + 1]) == len(rows) for i, rows in want.items() for c in range(components))
    largest = {c: max(want, key=lambda i: abs(want[i][0][2][c])) for c in range(components)}
    signs = {c: np.sign(by_id[i, c + 1][0].whitened * want[i][0][2][c]) for c, i in largest.items()}
    for (i, c), found in by_id.items():
        n, away, white, share = want[i][0]
        for r in found:
            assert (r.n, r.deviation) == (n, away)
            assert r.whitened * signs[c - 1] == pytest.approx(white[c - 1], abs=1e-9)
            assert r.explained == pytest.approx(share[c - 1], rel=1e-9) and r.identity_error < 1e-9


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(1)
    mix = rng.standard_normal((24, 24)) * 0.9 ** np.arange(24)
    rows = [(i, (rng.standard_normal(24) @ mix * 0.3 + 5).astype(np.float32).tolist(), 0, "clash", 1) for i in range(300)]
    rows += [(1000 + i, rows[3][1], 0, "copy", 1) for i in range(50)]
    rows += [(2000, None, 0, "", 1), (2001, [None] * 24, 0, "", 1), (2002, [float("nan")] * 24, 0, "", 1), (2003, [float("inf")] + [0.0] * 23, 0, "", 1)]
    compare(whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect(), expected(rows))


def test_few_dependent_and_huge_vectors(spark):
    """Two dimensions of three depend on each other, so two components are left."""
    rows = [(i, [i % 7 / 4, i % 7 / 4, i % 5 / 8], 0, "", 1) for i in range(40)]
    found = whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in found} == {1, 2}
    compare(found, expected(rows))
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0], 0, "", 1), (2, [1.0, 2.0], 0, "", 1), (3, [], 0, "", 1)], SCHEMA)).count() == 0
    huge = [(1, [3e38, 0.0], 0, "", 1), (2, [-3e38, 1.0], 0, "", 1), (3, [0.0, 1.0], 0, "", 1), (4, [0.0], 0, "", 1)]
    found = whitened_embeddings(spark.createDataFrame(huge, SCHEMA)).collect()
    assert {r.vec_id for r in found} == {1, 2, 3} and all(r.deviation is None for r in found if r.vec_id < 3)


@pytest.mark.parametrize("n", [1, 2, 17, 60])
def test_spectra(n):
    rng = np.random.default_rng(n)
    turn = np.linalg.qr(rng.standard_normal((n, n)))[0]
    for values in (np.ones(n), np.zeros(n), rng.random(n), 10.0 ** -np.linspace(0, 12, n), np.arange(n) // 3 * 1.0):
        matrix = turn * values @ turn.T
        found, vectors = eigen((matrix + matrix.T) / 2)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * n) and (np.diff(found) <= 1e-13).all()
        assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)

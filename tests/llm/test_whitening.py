"""Incremental eigendecomposition and whitening against numpy's dense solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from docshelf.llm.whitening import Spectrum, rank_one_update, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, id int"


def vectors(rng, count, size):
    """Vectors with a few strong directions, and some exact copies."""
    made = rng.normal(size=(count, size)) * np.geomspace(3, 0.01, size) + rng.normal(size=size)
    made[::7] = made[0]
    return made.astype(np.float32)


@pytest.mark.parametrize("case", ["random", "repeated", "zeros", "one"])
def test_rank_one_update(case):
    rng = np.random.default_rng(1)
    d = {"random": np.sort(rng.random(20)), "repeated": np.repeat([1.0, 1.0, 2.0, 5.0], 5), "zeros": np.zeros(20),
         "one": np.sort(rng.random(20))}[case]
    v = rng.normal(size=20)
    if case == "one":
        v[1:] = 0
    turn = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    values, found = rank_one_update(d, turn, turn @ v)
    want = turn @ np.diag(d) @ turn.T + np.outer(turn @ v, turn @ v)
    assert np.allclose(found.T @ found, np.eye(20), atol=1e-13)
    assert np.allclose(found @ np.diag(values) @ found.T, want, atol=1e-12)
    assert np.allclose(values, np.linalg.eigvalsh(want), atol=1e-12)


def test_spectra_of_parts_combine():
    rng = np.random.default_rng(2)
    x = np.floor(vectors(rng, 300, 12).astype(float) * 1024).astype(np.int64) + 100_000
    x[:, 5] = x[:, 4]  # not of full rank
    parts = []
    for part in np.array_split(x, 5):
        spectrum = Spectrum(12)
        spectrum.add(part)
        parts.append(spectrum)
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.merge(part)
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert whole.n == 300 and (whole.sums == x.sum(axis=0)).all()
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, scatter, atol=1e-9 * scatter.max())


def check(rows, by_id, components=8):
    """Compare results with the definition: dense covariance, eigh, exact integers."""
    x = np.floor(np.array(list(by_id.values()), dtype=float) * 1024).astype(np.int64) + 100_000
    n, mean = len(x), x.mean(axis=0)
    values, axes = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(got) == n * components
    for c in range(1, components + 1):
        want = (x - mean) @ axes[:, -c] / math.sqrt(values[-c])
        found = np.array([got[i, c].whitened for i in by_id])
        assert np.allclose(found * np.sign(found @ want), want, atol=1e-8)
        assert math.isclose(got[next(iter(by_id)), c].explained, values[-c] / values.sum(), rel_tol=1e-9)
    for i, row in zip(by_id, x.tolist()):
        sums = x.sum(axis=0).tolist()
        assert got[i, 1].deviation == sum((n * a - s) ** 2 for a, s in zip(row, sums)) and got[i, 1].n == n
    assert 0 <= rows[0].identity_error < 1e-9


def test_query_matches_dense_solution(spark, tmp_path):
    made = vectors(np.random.default_rng(3), 400, 16).tolist()
    rows = [(i, v, "x", 1) for i, v in enumerate(made)]
    odd = [(1000, None, None, None), (1001, [1.0] * 15 + [None], "x", 1), (1002, [1.0] * 15 + [math.nan], "x", 1),
           (1003, [1.0] * 15 + [math.inf], "x", 1), (1004, [], "x", 1), (1005, [1.0, 2.0], "x", 1)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(12).write.parquet(str(tmp_path / "embeddings.parquet"))
    check(whitened_embeddings(spark, str(tmp_path)).collect(), dict(enumerate(made)))


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "x", 1)] * 3, SCHEMA)).count() == 0
    rows = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (None, [3.0, 2.0], "x", 1)], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 9)) for r in rows) == [(0, 1, 1.0), (1, 1, 1.0)]

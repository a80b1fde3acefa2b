"""Clustering and whitening of vectors against plain Python and numpy."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tests.conftest import data_dir
from tickwise.llm.centroids import cluster_vectors
from tickwise.llm.whitening import pivoted_cholesky, principal_components, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain_clusters(rows, clusters, rounds, scale):
    """Lloyd's rounds in whole numbers, one vector at a time."""
    kept = [(k, [math.floor(scale * c) for c in v]) for k, v in rows]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in apart]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            if mine := [v for (_, v), (k, _) in zip(kept, found) if k == c]:
                centroids[c] = [sum(column) // len(mine) for column in zip(*mine)]
    found = assign()
    inertia = [sum(d for k, d in found if k == c) for c in range(len(centroids))]
    return sorted((str(key), c, d, inertia[c], sum(inertia), centroids[c]) for (key, _), (c, d) in zip(kept, found))


@pytest.mark.parametrize("width", [64, 5])
def test_clusters_equal_plain_rounds(spark, width):
    rng = np.random.default_rng(width)
    middles = rng.normal(size=(7, width))
    rows = [(k, (middles[k % 7] + rng.normal(size=width) / 3).astype(np.float32).tolist()) for k in range(300)]
    rows += [rows[3], (None, rows[5][1]), (1000, rows[5][1])]
    odd = [(2000, None), (2001, [1.0]), (2002, []), (2003, [math.nan] * width), (2004, [None, *rows[0][1][1:]]),
           (2005, [math.inf] * width), (2006, [1e30] * width)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA).repartition(5)
    got = sorted((str(r.vec_id), *r[1:]) for r in cluster_vectors(vectors, clusters=6, width=width).collect())
    assert got == plain_clusters(rows, 6, 3, 64)


def test_few_or_no_vectors_to_cluster(spark):
    vectors = spark.createDataFrame([(1, [0.5] * 64, 0), (2, [0.5] * 64, 0)], SCHEMA)
    assert {(r.vec_id, r.cluster, r.distance) for r in cluster_vectors(vectors).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert cluster_vectors(vectors.where("vec_id > 2")).count() == 0


def test_factor_and_eigenvectors():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (2, 2), (9, 9), (40, 40), (30, 11), (5, 0)):
        a = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-3, 4, size=rank)
        matrix = a @ a.T
        factor, order = pivoted_cholesky(matrix)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix[np.ix_(order, order)])
        values, units = principal_components(matrix)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
        assert np.allclose(units @ units.T, np.eye(rank), atol=1e-12)
        assert np.allclose(matrix @ units.T, units.T * values, atol=1e-10 * max(values, default=1))


def check_whitened(rows, got, components=4):
    """``rows``: usable vectors by id; every figure recomputed from the definition with numpy."""
    x = {k: [math.floor(256 * float(np.float32(c))) for c in v] for k, v in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))), float)
    n, mean = len(fit), fit.mean(axis=0)
    covariance = (fit - mean).T @ (fit - mean) / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1].T
    sums = [sum(column) for column in zip(*set(map(tuple, x.values())))]
    kept = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(got) == kept * len(rows)
    signs = {}
    for r in got:
        c = r.component - 1
        want = (np.array(x[r.vec_id]) - mean) @ vectors[c] / math.sqrt(values[c])
        if abs(want) > 1e-3:
            assert signs.setdefault(c, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(abs(want) - abs(r.whitened)) < 1e-6
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert math.isclose(r.explained, values[c] / covariance.trace(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_whitening_equals_its_definition(spark):
    rng = np.random.default_rng(5)
    rows = [(k, (rng.normal(size=12) * 2.0 ** np.arange(12) / 64 + 1000).astype(np.float32).tolist()) for k in range(200)]
    rows += [(500 + k, rows[k][1]) for k in range(50)]
    odd = [(900, None), (901, [1.0]), (902, []), (903, [math.nan] * 12), (904, [None] + [0.0] * 11), (905, [-math.inf] * 12)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA).repartition(5)
    check_whitened(rows, whiten_vectors(vectors).collect())
    flat = [(k, [float(k), 2.0 * k, 1.0]) for k in range(9)]
    check_whitened(flat, whiten_vectors(spark.createDataFrame([(*r, 0) for r in flat], SCHEMA)).collect())
    assert whiten_vectors(vectors.where("vec_id = 1")).count() == 0
    assert whiten_vectors(vectors.where("vec_id >= 900 and vec_id != 901")).count() == 0
    assert whiten_vectors(vectors.where("false")).count() == 0


def test_whitening_of_stored_embeddings(spark):
    vectors = spark.read.parquet(data_dir("sf0.01") + "/embeddings.parquet")
    check_whitened([(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding], whiten_vectors(vectors).collect())

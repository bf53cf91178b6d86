"""Clusters against plain integer arithmetic on whole vectors."""

import hashlib
import math

import numpy as np

from fareline.llm.centroids import cluster_vectors, nearest, restore, transform


def plain(rows, k, rounds, scale):
    """(members, centroids) by comparing every vector with every centroid."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]

    def assigned():
        for i, v in kept:
            away = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            yield i, away.index(min(away)), min(away), v

    for _ in range(rounds):
        own = [[v for _, c, _, v in assigned() if c == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centroids, strict=True)]
    return {(i, c, d) for i, c, d, _ in assigned()}, centroids


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 64)) + rng.normal(size=(5, 64))[rng.integers(0, 5, 400)]
    vectors[300:] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 63 + [None]), (904, [float("inf")] + [0.0] * 63), (905, [float("nan")] * 64), (906, [1e30] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    members, centroids = cluster_vectors(table, k=6, rounds=3, scale=64)
    want, want_centroids = plain(rows, 6, 3, 64)
    assert {tuple(r) for r in members.collect()} == want
    found = sorted(centroids.collect())
    assert [r.centroid for r in found] == want_centroids
    assert [(r.n, r.inertia) for r in found] == [(sum(c == j for _, c, _ in want), sum(d for _, c, d in want if c == j)) for j in range(6)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    members, centroids = cluster_vectors(table, dimensions=3)
    assert len({r.cluster for r in members.collect()}) == 1 and sorted(r.n for r in centroids.collect()) == [0, 2]
    members, centroids = cluster_vectors(table.limit(0))
    assert members.count() == centroids.count() == 0


def test_transform_keeps_distances_and_ties():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-99, 99, (50, 64)), rng.integers(-99, 99, (16, 64))
    b[9] = b[3]
    away = ((a[:, None] - b) ** 2).sum(2)
    best, distance = nearest(transform(a), transform(b))
    assert (best == away.argmin(1)).all() and (distance == away.min(1)).all()
    assert (restore(transform(a)) == a).all()
    assert (transform(np.ones((1, 64), np.int64)) == [[64] + [0] * 63]).all()

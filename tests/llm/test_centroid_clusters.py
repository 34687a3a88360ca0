"""Clusters and the tree behind them against brute force, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from geocount.llm import vantage_tree
from geocount.llm.centroid_clusters import cluster_vectors


@pytest.mark.parametrize("n", [1, 4, 5, 60])
def test_tree_finds_the_nearest_point_with_the_smallest_number(n):
    rng = np.random.default_rng(n)
    points = rng.integers(-3, 4, (n, 3))  # many repeated points and equal distances
    vectors = rng.integers(-4, 5, (500, 3))
    apart = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    number, squared = vantage_tree.nearest(vantage_tree.build(points), points, vectors)
    assert np.array_equal(number, apart.argmin(axis=1))
    assert np.array_equal(squared, apart.min(axis=1))


def _by_hand(vectors: list[tuple], k: int, rounds: int):
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v[0]}".encode()).hexdigest())
    rows = np.array([v for _, v in vectors])
    centroids = np.array([v for _, v in order[:k]])
    nearest = lambda: ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = nearest().argmin(axis=1)
        centroids = np.array([rows[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    return {(i, int(d.argmin()), int(d.min())) for (i, _), d in zip(vectors, nearest())}, centroids


@pytest.mark.parametrize("k", [3, 12, 500])
def test_clusters_match_brute_force(spark, k):
    rng = np.random.default_rng(7)
    vectors = {i: (rng.normal(i % 5, 0.4, 4)).astype("f4").tolist() for i in range(150)}
    vectors |= {i: vectors[2] for i in range(150, 220)}  # a large group of equal vectors
    odd = [(300, None), (301, [None] * 4), (302, [float("nan")] * 4), (303, [1.0] * 3), (304, [float("inf")] * 4), (305, [])]
    df = spark.createDataFrame([(i, v, "own") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster string")
    fixed = [(i, tuple(np.floor(np.array(v, dtype="f8") * 1024).astype(int))) for i, v in vectors.items()]
    expected, centroids = _by_hand(fixed, k, rounds=4)
    found, final = cluster_vectors(df.repartition(5), k, rounds=4, dimensions=4)
    assert {tuple(r) for r in found.collect()} == expected
    assert np.array_equal(final, centroids)


def test_no_usable_vector_gives_no_cluster(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"), 3)
    assert found.count() == 0 and len(centroids) == 0

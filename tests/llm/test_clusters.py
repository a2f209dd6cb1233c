"""Centroid clustering against plain rounds over every distance."""

import hashlib

import numpy as np
import pytest

from linescope.llm import clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, components string"


def _plain(ids, vectors, count, rounds):
    """Assigns every vector by all distances, in whole numbers."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:count]].copy()
    for _ in range(rounds):
        nearest = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        for k in set(nearest.tolist()):
            centroids[k] = vectors[nearest == k].sum(axis=0) // (nearest == k).sum()
    distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1), centroids


def test_clusters_equal_all_distances(spark):
    rng = np.random.default_rng(1)
    values = np.round(rng.normal(size=(400, 4)) + rng.integers(-2, 3, size=(400, 1)), 1)
    values[50:90] = values[7]  # a third of the vectors of one place, and ties between centroids
    ids = [*range(399), 5]  # an id that stands on two vectors
    odd = [(1000, None), (1001, [1.0]), (1002, [1.0, None, 0.0, 0.0]), (1003, [float("nan")] * 4), (1004, [float("inf"), 0.0, 0.0, 0.0]), (1005, [])]
    rows = [(i, v.tolist(), "x", "y") for i, v in zip(ids, values, strict=True)] + [(i, v, None, None) for i, v in odd]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = clusters.cluster_vectors(df, clusters=6, rounds=4, width=4, scale=8).collect()
    vectors = np.floor(values * 8).astype(np.int64)
    cluster, distance, centroids = _plain(ids, vectors, 6, 4)
    expected = sorted(
        (i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), centroids[c].tolist())
        for i, c, d in zip(ids, cluster, distance, strict=True)
    )
    assert sorted(map(tuple, got)) == expected


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5], "", ""), (None, [0.0, -0.1], "", "")], SCHEMA)
    got = {r.vec_id: (r.distance, r.centroid) for r in clusters.cluster_vectors(df, width=2, scale=10).collect()}
    assert got == {1: (0, [5, 5]), None: (0, [0, -1])}
    assert clusters.cluster_vectors(df.limit(0), width=2).count() == 0


def test_search_finds_the_nearest_and_skips_most(spark):
    rng = np.random.default_rng(2)
    for scale in (3, 10**4, clusters.MAX_COMPONENT):
        centroids = rng.integers(-scale, scale + 1, size=(64, 64)) // rng.integers(1, 9, size=(64, 1)) + rng.integers(-scale, scale + 1, size=(64, 1)) // 2
        centroids = np.clip(centroids, -scale, scale)
        vectors = np.clip(centroids[rng.integers(0, 64, size=500)] + rng.integers(-1, 2, size=(500, 64)), -scale, scale)
        number, distance, measured = clusters.CentroidSearch(centroids).nearest(vectors)
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
        assert scale == 3 or measured < every.size / 4


def test_components_beyond_exact_distances_are_an_error(spark):
    df = spark.createDataFrame([(1, [1e9, 0.0], "", "")], SCHEMA)
    with pytest.raises(Exception, match="a component is beyond"):
        clusters.cluster_vectors(df, width=2).count()

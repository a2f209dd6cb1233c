"""Centroid clustering of vectors on whole numbers, with an equal-average equal-variance search.

Vectors become whole numbers, so that sums, means and distances are exact: the clusters don't
depend on how Spark splits the table or on the order in which partial sums meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.session import stored

#: Largest whole-number component; the squared distance of 64 such components still fits a long.
MAX_COMPONENT = 1 << 27
KEPT_SCHEMA = "vec_id long, components array<long>"
ASSIGNED_SCHEMA = "vec_id long, cluster int, distance long"


class CentroidSearch:
    """Finds the nearest centroid of many vectors without measuring every distance.

    The centroids are sorted by their mean component. A vector looks at them outward from its
    own mean. With n components, a squared distance is at least `(difference of sums)^2 / n`,
    which ends the scan, and at least that plus `(difference of deviations)^2`, which skips a
    centroid. Only what is left is measured, in whole numbers; of equal distances the smallest
    centroid number wins.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.numbers = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.numbers]
        self.sums = self.centroids.sum(axis=1)
        self.deviations = _deviations(self.centroids)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Centroid number and squared distance of each vector, and how many distances were measured."""
        count, width = len(self.sums), vectors.shape[1]
        sums, deviations = vectors.sum(axis=1), _deviations(vectors)
        number = np.full(len(vectors), count)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        # The sentinel behind the last centroid and before the first is further than any sum.
        edges = np.concatenate([self.sums.astype(float), [np.inf, -np.inf]])
        scanning = np.arange(len(vectors))
        measured = 0
        while len(scanning):
            up, down = edges[above[scanning]] - sums[scanning], sums[scanning] - edges[below[scanning]]
            by_mean = np.minimum(up, down) ** 2 / width
            # Rounding may not end a scan early: the bound must exceed the distance by more than its error.
            go = (by_mean <= distance[scanning] * (1 + 1e-9) + 1e-6) & np.isfinite(by_mean)
            scanning, by_mean, upward = scanning[go], by_mean[go], (up <= down)[go]
            at = np.where(upward, above[scanning], below[scanning])
            above[scanning[upward]] += 1
            below[scanning[~upward]] -= 1
            apart = np.abs(deviations[scanning] - self.deviations[at])
            apart = np.maximum(apart - 1e-9 * (deviations[scanning] + self.deviations[at]) - 1e-6, 0)
            close = by_mean + apart**2 <= distance[scanning] * (1 + 1e-9) + 1e-6
            rows, at = scanning[close], at[close]
            exact = ((vectors[rows] - self.centroids[at]) ** 2).sum(axis=1)
            measured += len(rows)
            names = self.numbers[at]
            better = (exact < distance[rows]) | ((exact == distance[rows]) & (names < number[rows]))
            distance[rows[better]], number[rows[better]] = exact[better], names[better]
        return number, distance, measured


def _deviations(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector after its mean is taken off every component."""
    return np.sqrt(((vectors - vectors.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """`vec_id` and `components`, each `floor(scale * component)`, of the vectors that can be clustered.

    Vectors that are null, have another width, or hold a null or non-finite component are left
    out. A component beyond `MAX_COMPONENT` is an error, since distances would no longer be exact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), width), False))
            values = _matrix(batch.column("embedding"), width).astype(np.float64)
            finite = np.isfinite(values).all(axis=1)
            whole = np.floor(values[finite] * scale)
            if len(whole) and np.abs(whole).max() > MAX_COMPONENT:
                raise ValueError(f"a component is beyond {MAX_COMPONENT / scale}")
            lists = pa.ListArray.from_arrays(np.arange(0, whole.size + 1, width, dtype=np.int32), whole.astype(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(finite)), lists], ["vec_id", "components"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(run, KEPT_SCHEMA)


def first_centroids(kept: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose `seed:vec_id` has the smallest SHA-256 digests, in that order."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    rows = kept.orderBy(digest, "components").select("components").limit(count).collect()
    return np.array([r.components for r in rows], dtype=np.int64)


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays.

    A task sends one row per centroid and component, whatever the number of its vectors.
    """
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        totals, members = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("components"), width)
            number = search.nearest(vectors)[0]
            for i in range(count):
                totals[i] += vectors[number == i].sum(axis=0)
            members += np.bincount(number, minlength=count)
        cells = [np.repeat(np.arange(count), width), np.tile(np.arange(width), count), totals.ravel(), np.repeat(members, width)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, cells)), ["cluster", "place", "total", "members"])

    sums = kept.mapInArrow(run, "cluster long, place long, total long, members long")
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        if r.members:
            moved[r.cluster, r.place] = r.total // r.members
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """The cluster of every vector after `rounds` of assigning vectors and moving centroids.

    `vectors` has `vec_id` and `embedding`; other columns are ignored. The result has `vec_id`,
    `cluster`, its squared whole-number `distance`, the summed distance of its cluster
    (`cluster_inertia`) and of all vectors (`inertia`), and `centroid`, the final centroid.
    `whole_vectors` says which vectors take part. Rows that repeat a vec_id, or have none, count
    and return as rows of their own. With fewer vectors than clusters each vector starts one; an
    empty table gives an empty result.

    Only centroids and their sums pass through the driver: `clusters * width` numbers a round.
    """
    spark = vectors.sparkSession
    kept = stored(whole_vectors(vectors, width, scale), "whole-vectors")
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        centroids = np.zeros((1, width), np.int64)
    for _ in range(rounds):
        centroids = _moved(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            number, distance, _ = search.nearest(_matrix(batch.column("components"), width))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(kept.mapInArrow(assign, ASSIGNED_SCHEMA), "assigned-vectors")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), c) for i, c in enumerate(centroids.tolist())]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

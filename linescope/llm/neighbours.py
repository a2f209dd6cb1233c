"""Nearest neighbours by inner product, through stable projections in a kd-tree."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linescope.session import stored


@dataclass(frozen=True)
class SearchParams:
    """Settings of the index and of the search."""

    #: Dimensions of the projection.
    dimensions: int = 8
    #: Probability with which a true neighbour passes the stopping test.
    certainty: float = 0.98
    #: Rows that place the splits of the tree, at most.
    sample_rows: int = 20_000
    #: Vectors of one cell of the tree on average, and of one leaf inside it.
    cell_rows: int = 8192
    leaf_rows: int = 256
    #: Queries answered together.
    query_rows: int = 1024


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value below which a chi-square variable of `freedom` degrees lies with probability `share`."""

    def below(x: float) -> float:
        term = total = math.exp(-x / 2 + freedom / 2 * math.log(x / 2) - math.lgamma(freedom / 2 + 1))
        k = freedom / 2
        while term > 1e-15 * total:
            k += 1
            term *= x / 2 / k
            total += term
        return total

    low, high = 1e-9, 10.0 * freedom + 100
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def _splits(points: np.ndarray, depth: int) -> np.ndarray:
    """Split dimension and value of each inner node of a balanced kd-tree, in heap order."""
    nodes = np.zeros((2**depth, 2))
    groups = {1: points}
    for node in range(1, 2**depth):
        rows = groups.pop(node)
        axis = int(np.argmax(np.ptp(rows, axis=0))) if len(rows) else 0
        value = float(np.median(rows[:, axis])) if len(rows) else 0.0
        nodes[node] = axis, value
        right = rows[:, axis] > value if len(rows) else np.zeros(0, bool)
        groups[2 * node], groups[2 * node + 1] = rows[~right], rows[right]
    return nodes


def _cells(nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The cell of each point."""
    at = np.ones(len(points), dtype=np.int64)
    for _ in range(int(math.log2(len(nodes)))):
        at = 2 * at + (points[np.arange(len(points)), nodes[at, 0].astype(int)] > nodes[at, 1])
    return at - len(nodes)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` best of each row, ties to the smaller id; the width stays `count`."""
    order = np.lexsort((ids, -scores), axis=1)[:, :count]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _grain(vectors: np.ndarray) -> np.ndarray:
    """For each vector the power of two that brings its length to between a half and one."""
    return np.exp2(-np.ceil(np.log2(np.linalg.norm(vectors, axis=1))))


def _search(queries: pd.DataFrame, points: pd.DataFrame, count: int, reach: float, leaf_rows: int) -> pd.DataFrame:
    """The best of one block of points for each query.

    The block is split further into leaves by projected median. Each query goes through the
    leaves from near to far; it stops where the projected distance to a leaf's box makes a better
    neighbour too unlikely.
    """
    vectors, flat = np.stack(points["vector"].to_numpy()), np.stack(points["projected"].to_numpy())
    ids = points["vec_id"].to_numpy()
    leaves = [np.arange(len(ids))]
    while len(leaves[0]) > leaf_rows:
        halves = []
        for rows in leaves:
            axis = int(np.argmax(np.ptp(flat[rows], axis=0)))
            order = rows[np.argsort(flat[rows, axis], kind="stable")]
            halves += [order[: (len(order) + 1) // 2], order[(len(order) + 1) // 2 :]]
        leaves = [h for h in halves if len(h)]
    asked, near = np.stack(queries["vector"].to_numpy()), np.stack(queries["projected"].to_numpy())
    self_ids, bound = queries["query_id"].to_numpy(), queries["bound"].to_numpy(dtype=np.float64).copy()
    gaps = np.stack([(np.maximum(0, np.maximum(flat[r].min(axis=0) - near, near - flat[r].max(axis=0))) ** 2).sum(axis=1) for r in leaves], axis=1)
    found = np.full((len(asked), count), np.iinfo(np.int64).max)
    scores = np.full((len(asked), count), -np.inf)
    order = np.argsort(gaps, axis=1)
    scale = queries["scale"].to_numpy(dtype=np.float64)
    asked_unit, unit = _grain(asked), _grain(vectors)
    for turn in range(len(leaves)):
        for leaf, rows in enumerate(leaves):
            # The squared distance between the lifted vectors of length one is 2 - 2 * score / scale.
            here = np.flatnonzero((order[:, turn] == leaf) & (gaps[:, leaf] <= reach * np.maximum(0, 2 - 2 * bound / scale)))
            if len(here):
                # Rounded to a tiny share of both lengths, so that equal vectors tie whatever the order of summation.
                grain = asked_unit[here, None] * unit[rows] * 2.0**43
                own = np.rint(asked[here] @ vectors[rows].T * grain) / grain
                own[self_ids[here, None] == ids[rows]] = -np.inf
                both = np.broadcast_to(ids[rows], own.shape)
                found[here], scores[here] = _best(np.hstack([found[here], both]), np.hstack([scores[here], own]), count)
                bound[here] = np.maximum(bound[here], scores[here, -1])
    row, column = np.nonzero(scores > -np.inf)
    chosen = found[row, column]
    by_id = np.argsort(ids)
    exact = np.einsum("ij,ij->i", asked[row], vectors[by_id[np.searchsorted(ids[by_id], chosen)]])
    return pd.DataFrame({"query_id": self_ids[row], "vec_id": chosen, "score": exact})


def usable_vectors(table: DataFrame) -> DataFrame:
    """`vec_id` and double `vector` of the rows of `table` that can be searched.

    Vectors that are null, zero or hold null or non-finite parts are left out, and so are
    rows without a vec_id and vectors of another length than most have. Of rows that repeat
    a vec_id the smallest vector counts.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (lengths[0] if lengths else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(table: DataFrame, is_query: str, count: int = 20, params: SearchParams | None = None) -> DataFrame:
    """The `count` vectors of largest inner product for every query.

    `table` has `vec_id` and `embedding`; `is_query` is an SQL condition on vec_id. Returns
    `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller vec_id, and a query
    is not its own neighbour. See `usable_vectors` for rows that take no part.

    Vectors are lifted to equal length, so that the largest inner product is the smallest
    distance, and projected by Gaussian (2-stable) directions. A kd-tree over the projections,
    its upper splits placed by a bounded sample, deals all vectors into cells. Each query is
    first answered in its own cell. Its last neighbour's distance then says, by the chi-square
    law of projected distances, which other cells and leaves can hold a better one; those are
    searched with the original vectors. Queries meet vectors block by block. A cell with very
    many vectors, such as copies of one, is split into several blocks. Queries go in groups that start
    in neighbouring cells, and a block is copied only to the groups that need it.
    """
    params = params or SearchParams()
    rows = stored(usable_vectors(table), "vectors")
    total, longest, width = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.max(F.size("vector"))).first()
    result = "query_id long, vec_id long, score double"
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = math.sqrt(longest)
    directions = np.random.default_rng(11).standard_normal((width + 1, params.dimensions))
    reach = chi_square_quantile(params.certainty, params.dimensions)

    def lifted(vectors: np.ndarray, length: np.ndarray | float) -> np.ndarray:
        unit = vectors / length
        rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1, keepdims=True)))
        return np.hstack([unit, rest]) @ directions

    sample = rows.orderBy(F.xxhash64("vec_id")).limit(params.sample_rows).select("vector").toPandas()
    depth = max(0, math.ceil(math.log2(total / params.cell_rows)))
    nodes = _splits(lifted(np.stack(sample["vector"].to_numpy()), longest), depth)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                flat = lifted(np.stack(frame["vector"].to_numpy()), longest)
                yield frame.assign(projected=list(flat), cell=_cells(nodes, flat))

    placed = stored(rows.mapInPandas(place, "vec_id long, vector array<double>, projected array<double>, cell long"), "projections")
    sides = [F.min(F.col("projected")[i]).alias(f"low{i}") for i in range(params.dimensions)] + [F.max(F.col("projected")[i]).alias(f"high{i}") for i in range(params.dimensions)]
    # One row per cell: a few numbers for every cell_rows vectors.
    parts = F.ceil(F.count("*") / (2 * params.cell_rows)).cast("long")
    cells = stored(placed.groupBy("cell").agg(parts.alias("parts"), *sides), "cells")
    boxes = cells.orderBy("cell").toPandas()
    low, high = (boxes[[f"{side}{i}" for i in range(params.dimensions)]].to_numpy() for side in ("low", "high"))
    parts, count_cells = boxes["parts"].to_numpy(), len(nodes)
    # Block number `part * count_cells + cell`: the first block of a cell has the cell's own number.
    blocks = np.repeat(boxes["cell"].to_numpy(), parts) + count_cells * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    block = F.pmod(F.xxhash64("vec_id"), F.col("parts")) * count_cells + F.col("cell")
    points = placed.join(cells.select("cell", "parts"), "cell").select("vec_id", "vector", "projected", block.alias("block"))
    asked = placed.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "projected")
    filled = set(boxes["cell"].tolist())

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                vectors = np.stack(frame["vector"].to_numpy())
                length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
                flat = lifted(vectors, length)
                homes = [c if c in filled else blocks[0] for c in _cells(nodes, flat).tolist()]
                yield frame.assign(projected=list(flat), scale=length[:, 0] * longest, bound=-np.inf, block=homes)

    def go_on(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), params.query_rows):
                some = frame.iloc[at : at + params.query_rows]
                flat = np.stack(some["projected"].to_numpy())
                gaps = sum(np.maximum(0, np.maximum(low[:, i] - flat[:, i, None], flat[:, i, None] - high[:, i])) ** 2 for i in range(params.dimensions))
                needed = gaps <= reach * np.maximum(0, 2 - 2 * (some["bound"] / some["scale"]).to_numpy()[:, None])
                row, at_block = np.nonzero(np.repeat(needed, parts, axis=1))
                other = some["block"].to_numpy()[row] != blocks[at_block]
                yield some.iloc[row[other]].assign(block=blocks[at_block[other]])

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        parts = [_search(queries.iloc[i : i + params.query_rows], vectors, count, reach, params.leaf_rows) for i in range(0, len(queries), params.query_rows)]
        return pd.concat(parts)

    def answered(queries: DataFrame) -> DataFrame:
        needed = queries.select(F.col("block").alias("at"), F.col("group").alias("asking")).distinct()
        copies = points.join(needed, F.col("block") == F.col("at")).drop("at")
        return queries.groupBy("block", "group").cogroup(copies.groupBy("block", "asking")).applyInPandas(search, result)

    schema = "query_id long, vector array<double>, projected array<double>, scale double, bound double, block long"
    begun = stored(asked.mapInPandas(start, schema), "started-queries")
    # Groups hold about `limit` queries. Those of neighbouring cells share one; a cell with more has several.
    limit = 16 * params.query_rows
    before = F.sum("queries").over(Window.orderBy("home").rowsBetween(Window.unboundedPreceding, -1))  # one row per cell
    homes = begun.groupBy(F.col("block").alias("home")).agg(F.count("*").alias("queries")).select("home", "queries", F.coalesce(before, F.lit(0)).alias("before"))
    group = F.floor((F.col("before") + F.pmod(F.xxhash64("query_id"), F.col("queries"))) / limit)
    begun = stored(begun.join(homes, F.col("block") == F.col("home")).select(*begun.columns, group.alias("group")), "queries")
    schema += ", group long"
    near = stored(answered(begun), "first-neighbours")
    last = near.groupBy("query_id").agg(F.when(F.count("*") == count, F.min("score")).alias("found"))
    bounded = begun.join(last, "query_id", "left").withColumn("bound", F.coalesce("found", "bound")).drop("found").select(*begun.columns)
    rest = answered(bounded.mapInPandas(go_on, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

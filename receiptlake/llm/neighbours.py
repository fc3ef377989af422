"""Nearest neighbours through low-dimensional stable projections.

Vectors are projected onto a few Gaussian directions.  For two vectors at
distance d, the squared projected distance over d squared follows a chi-square
distribution, whatever the original dimension.  Each task keeps the projections
of its vectors in a kd-tree and takes a query's projected neighbours leaf by
leaf, nearest leaf first, verifying each on the original vectors.  It stops
once a vector as near as the worst answer so far would, with the wanted
probability, have been projected nearer than any leaf that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; even, so that the chi-square distribution has a closed form.
PROJECTIONS = 8
#: Probability with which a true neighbour has been seen when a search stops.
CONFIDENCE = 0.98
LEAF = 32
#: Vectors in one tree, and queries sent to all tasks at a time.
TREE_VECTORS = 1 << 16
QUERY_BLOCK = 1 << 14


def chi_square(x: np.ndarray, freedom: int = PROJECTIONS) -> np.ndarray:
    """Distribution function of chi-square with an even number of degrees of freedom."""
    half = np.minimum(np.asarray(x, np.float64) / 2, 700)
    term = total = np.ones_like(half)
    for k in range(1, freedom // 2):
        term = term * half / k
        total = total + term
    return 1 - np.exp(-half) * total


def _leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of the kd-tree's leaves: halves along the widest direction."""
    if len(rows) <= LEAF:
        yield rows
        return
    here = points[rows]
    axis = int(np.argmax(here.max(0) - here.min(0)))
    order = np.argpartition(here[:, axis], len(rows) // 2)
    yield from _leaves(points, rows[order[: len(rows) // 2]])
    yield from _leaves(points, rows[order[len(rows) // 2 :]])


class ProjectedTree:
    """A kd-tree over the projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.directions = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], PROJECTIONS))
        points = vectors @ self.directions
        leaves = list(_leaves(points, np.arange(len(ids))))
        self.low = np.array([points[x].min(0) for x in leaves])
        self.high = np.array([points[x].max(0) for x in leaves])
        rows = np.concatenate(leaves)
        self.ids, self.vectors = ids[rows], vectors[rows]
        self.cuts = np.concatenate([[0], np.cumsum([len(x) for x in leaves])])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, ties to the smaller id."""
        at = query @ self.directions
        gap = np.maximum(np.maximum(self.low - at, at - self.high), 0)
        gap[gap < 1e-9 * (1 + np.abs(at))] = 0  # rounding: equal vectors are at no distance
        gap = (gap**2).sum(1)
        order = np.argsort(gap, kind="stable")
        ids, distances = np.zeros(0, np.int64), np.zeros(0)
        step = 4
        for begin in range(0, len(order), step):
            if len(ids) == k:
                nearest = gap[order[begin]]
                if nearest > 0 and (distances[-1] == 0 or chi_square(nearest / distances[-1] ** 2) >= CONFIDENCE):
                    break
            rows = np.concatenate([np.arange(self.cuts[x], self.cuts[x + 1]) for x in order[begin : begin + step]])
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))])
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
        return ids, distances


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is present, finite in all components and not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest ``vectors`` found for each of the ``queries``.

    Both have vec_id and embedding.  ``score`` is the Euclidean distance on the
    original vectors in double precision; ties go to the smaller vec_id.  A
    query is never its own neighbour.  Vectors that are null, zero or hold null
    or non-finite components take no part; vectors of different lengths are not
    compared.  Of several queries with one vec_id the smallest vector is asked.  Queries are sent to the tasks in blocks of bounded size.
    """
    queries = usable(queries.select("vec_id", "embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    found = None
    for block in range(blocks):
        here = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        asked = [(int(i), np.asarray(v, np.float64)) for i, v in zip(here["vec_id"], here["embedding"], strict=True)]
        part = _search_all(usable(vectors.select("vec_id", "embedding")), asked, k)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_all(vectors: DataFrame, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    def answers(ids: np.ndarray, rows: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        sizes = np.array([len(r) for r in rows])
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            tree = ProjectedTree(ids[same], np.array([rows[i] for i in same], np.float64))
            for query_id, query in queries:
                if len(query) == size:
                    near, distances = tree.search(query_id, query, k)
                    yield pd.DataFrame({"query_id": query_id, "vec_id": near, "score": distances})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rows = [], []
        for batch in batches:
            ids.append(batch["vec_id"].to_numpy())
            rows += list(batch["embedding"])
            if len(rows) >= TREE_VECTORS:
                yield from _joined(answers(np.concatenate(ids), rows))
                ids, rows = [], []
        if rows:
            yield from _joined(answers(np.concatenate(ids), rows))

    return vectors.mapInPandas(search, "query_id long, vec_id long, score double")


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if frames := list(frames):
        yield pd.concat(frames)

"""Approximate nearest neighbours by counting hash collisions.

Each of a number of random projections keeps the vectors of a block as one
sorted array.  A query opens a window around its own projection in every
array; vectors that fall into more windows than chance allows at the present
radius are compared exactly.  The windows then widen (virtual rehashing: the
arrays stay as they are) to the distance of the last neighbour found so far,
until that neighbour lies within the radius.

The measure is the inner product.  Vectors are lifted onto a sphere, where the
largest inner product is the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
START_RADIUS = 0.15
HALF_WINDOW = 1.0  # of a window, per unit of radius
#: Share of windows that a vector within the radius falls into, and the least number that counts: 1.7 deviations less.
WITHIN = math.erf(HALF_WINDOW / math.sqrt(2))
THRESHOLD = PROJECTIONS * WITHIN - 1.7 * math.sqrt(PROJECTIONS * WITHIN * (1 - WITHIN))


def usable(vector: str) -> Column:
    """Vectors that are not null or zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


class CollisionIndex:
    """The sorted projections of one block of vectors; ``longest`` is at least the norm of each."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, longest: float):
        self.vectors, self.ids = vectors, ids
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.points = np.column_stack([vectors, lift]) / longest
        self.directions = np.random.default_rng(11).standard_normal((self.points.shape[1], PROJECTIONS))
        projected = (self.points @ self.directions).T
        self.order = np.argsort(projected, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest found, without ``own_id``."""
        n = len(self.ids)
        point = np.append(query / np.sqrt(query @ query), 0.0)
        centres = point @ self.directions
        counts = np.zeros(n, np.int64)
        closed = np.array([np.searchsorted(row, c) for row, c in zip(self.sorted, centres)])
        low, high = closed, closed
        wanted = min(k, int((self.ids != own_id).sum()))
        checked = np.zeros(n, bool)
        distance = np.full(n, np.inf)
        radius = START_RADIUS
        while wanted:
            reach = HALF_WINDOW * radius
            new_low = np.array([np.searchsorted(row, c - reach) for row, c in zip(self.sorted, centres)])
            new_high = np.array([np.searchsorted(row, c + reach, "right") for row, c in zip(self.sorted, centres)])
            fresh = [row[a:b] for row, a, b in zip(self.order, new_low, low)]
            fresh += [row[a:b] for row, a, b in zip(self.order, high, new_high)]
            counts += np.bincount(np.concatenate(fresh), minlength=n)
            low, high = new_low, new_high
            colliding = counts >= THRESHOLD
            if colliding.sum() <= 10 * k:  # too few to tell how far to go: take the next in line as well
                colliding |= counts >= np.partition(counts, max(n - 10 * k, 0))[max(n - 10 * k, 0)]
            found = np.flatnonzero(colliding & ~checked)
            checked[found] = True
            found = found[self.ids[found] != own_id]
            distance[found] = np.sqrt(np.maximum(2 - 2 * (self.points[found] @ point), 0))
            last = np.partition(distance, wanted - 1)[wanted - 1]
            if last <= radius or radius >= 2:
                break
            radius = min(last, 4 * radius)
        near = np.flatnonzero(np.isfinite(distance))
        scores = np.einsum("ij,j->i", self.vectors[near], query)
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][best], scores[best]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 50_000, query_block: int = 5_000
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` vectors with the largest inner product found for each query.

    Both tables have vec_id and embedding.  Ties go to the smaller vec_id, and
    a query is never its own neighbour.  Vectors that are null, zero or not
    finite take no part; those of another length than the query are no
    candidates.  Vectors and queries are dealt to blocks of bounded size, and
    every block of queries searches every block of vectors in its own task.
    """
    vectors = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    queries = queries.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = vectors.agg(F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("longest")).first()
    blocks, query_blocks = -(-size["n"] // block) or 1, -(-queries.count() // query_block) or 1
    longest = (size["longest"] or 1.0) * (1 + 1e-9)

    def dealt(rows: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        return rows.select(
            F.size("embedding").alias("dimensions"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(own_name),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other_name),
            "vec_id",
            "embedding",
        )

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(block) and len(asked):
            index = CollisionIndex(_matrix(block["embedding"]), block["vec_id"].to_numpy(), longest)
            for query_id, query in zip(asked["vec_id"].to_numpy(), _matrix(asked["embedding"])):
                ids, scores = index.search(query, query_id, k)
                out.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    cell = ["dimensions", "block", "query_block"]
    found = (
        dealt(vectors, blocks, query_blocks, "block", "query_block")
        .groupBy(*cell)
        .cogroup(dealt(queries, query_blocks, blocks, "query_block", "block").groupBy(*cell))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

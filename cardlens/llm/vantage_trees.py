"""Nearest vectors by inner product, searched with vantage-point trees.

A vantage-point tree splits points by their distance to one of them, and skips
a half that the triangle inequality proves too far.  Inner products become
distances by one more coordinate, which lifts every vector to the length of
the longest.  Each shard of the vectors has its own tree, searched by each
block of the queries; only the nearest few of each shard are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import written

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 256


class VantageTree:
    """A tree over the rows of `points`; inner nodes are (vantage row, radius, near half, far half)."""

    def __init__(self, points: np.ndarray):
        self.points = points
        squares = np.einsum("ij,ij->i", points, points)
        self.longest = squares.max()
        self.lift = np.sqrt(self.longest - squares)
        self.root = self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = rows[0]
        d = self._between(rows, vantage)
        radius = float(np.median(d))
        near = d < radius
        if near.all() or not near.any():  # all at one distance
            return rows
        return vantage, radius, self._split(rows[near]), self._split(rows[~near])

    def _between(self, rows: np.ndarray, one: int) -> np.ndarray:
        product = self.points[rows] @ self.points[one] + self.lift[rows] * self.lift[one]
        return np.sqrt(np.maximum(2 * (self.longest - product), 0))

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the `k` largest inner products found for each query, in no order; row -1 where there are fewer.

        Equal scores go to the smaller row.  A half is visited if it may hold a
        point within the k-th distance so far divided by `factor`; 1 gives the
        exact result.  Distances only steer the search, with room for the
        rounding that very long vectors bring.
        """
        squares = np.einsum("ij,ij->i", queries, queries) + self.longest
        slack = 4e-7 * np.sqrt(squares)
        rows = np.full((len(queries), k), -1)
        best = np.full((len(queries), k), -np.inf)
        distance = lambda active, score: np.sqrt(np.maximum(squares[active] - 2 * score, 0))

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                s = np.concatenate([best[active], queries[active] @ self.points[node].T], axis=1)
                r = np.concatenate([rows[active], np.broadcast_to(node, (len(active), len(node)))], axis=1)
                first = np.lexsort((r, -s), axis=1)[:, :k]
                best[active] = np.take_along_axis(s, first, 1)
                rows[active] = np.take_along_axis(r, first, 1)
                return
            vantage, radius, near, far = node
            d = distance(active, queries[active] @ self.points[vantage])
            inside = d < radius
            visit(near, active[inside])
            visit(far, active[~inside])
            reach = distance(active, best[active, -1]) / factor + slack[active]
            visit(near, active[~inside & (d - reach <= radius)])
            visit(far, active[inside & (d + reach >= radius)])

        visit(self.root, np.arange(len(queries)))
        return rows, best


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, infinite or NaN component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `k` vectors with the largest inner product.

    Both frames have vec_id and embedding (numbers of any kind).  A query's
    own row is no candidate; equal scores go to the smaller vec_id.  Vectors
    that are NULL, zero or hold NULL or non-finite components take no part.
    Vectors of different lengths don't meet.  A `factor` above 1 skips more of
    the trees and may miss some neighbours.

    Equal vectors are searched once: each keeps its k + 1 smallest ids, which
    are all that a result can hold.
    """
    vector = F.col("embedding").cast("array<double>").alias("vector")
    rows = vectors.select("vec_id", vector).where(usable(F.col("vector")))
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k + 1)
    points = written(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = queries.select(F.col("vec_id").alias("query_id"), vector).where(usable(F.col("vector")))
    asked = written(asked.withColumn("query", F.xxhash64("vector")), "vector-queries")
    distinct = asked.dropDuplicates(["vector"]).select("query", "vector")

    shards, blocks = ceil(points.count() / SHARD_ROWS) or 1, ceil(distinct.count() / BLOCK_QUERIES) or 1
    number = lambda parts: F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    sharded = points.select("*", F.size("vector").alias("length"), number(shards).alias("shard"), every(blocks).alias("block"))
    blocked = distinct.select("*", F.size("vector").alias("length"), number(blocks).alias("block"), every(shards).alias("shard"))
    schema = pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        # By smallest id, so that of equal scores the smaller row has the smaller id.
        left = left.take(pc.sort_indices(pc.list_element(left["ids"], 0)))
        x, q = _matrix(left["vector"]), _matrix(right["vector"])
        found, _ = VantageTree(x).search(q, k + 1, factor)
        query, nth = np.nonzero(found >= 0)
        row = found[query, nth]
        score = (q[query] * x[row]).sum(axis=1)
        return pa.table([right["query"].take(query), left["ids"].take(row), pa.array(score)], schema=schema)

    keys = ["length", "shard", "block"]
    near = sharded.groupBy(keys).cogroup(blocked.groupBy(keys)).applyInArrow(search, "query long, ids array<long>, score double")
    near = near.select("query", "score", F.explode("ids").alias("vec_id"))
    order = [F.desc("score"), "vec_id"]
    merged = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    merged = merged.where(F.col("rank") <= k + 1).drop("rank")
    others = asked.select("query_id", "query").join(merged, "query").where(F.col("query_id") != F.col("vec_id"))
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Hard negatives for training embeddings: rows of another label that score nearly as high as a true match.

Scores are inner products of vectors whose components are floored to steps of
1/256, so they are whole numbers and exact.  Vectors are dealt to shards by the
nearest of some sampled centres, and each shard is a cover tree.  A ball around
c with radius r holds no score further than |q| r from that of c, which tells
whole shards and branches that can't hold a wanted score; what is left is
compared exactly.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import written

#: Scores are exact to this many steps a unit of each component.
STEPS = 256
SHARD_ROWS = 4_096
#: Sampled centres, at most: what the driver and every task hold of the vectors.
MOST_CENTRES = 1_024
BLOCK_ANCHORS = 4_096
LEAF_ROWS = 64

_LEAST, _MOST = -(2**63), 2**63 - 1


class CoverTree:
    """Balls within balls over the rows of `points`, each level of half the radius of the last.

    Points get one more coordinate, which lifts all to the length of the
    longest, so that distance and inner product put them in the same order.  A
    node is (centre row, radius, child nodes, rows of its own).
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        floats = points.astype(float)
        squares = np.einsum("ij,ij->i", floats, floats)
        self.square = squares.max()
        self.lifted = np.column_stack([floats, np.sqrt(self.square - squares)])
        #: Rounding can make a distance too small by this much.
        self.slack = 1e-7 * np.sqrt(self.square)
        self.nodes: list[tuple[int, float, list[int], np.ndarray]] = []
        self._cover(np.arange(len(points)), 0)
        self.centres = floats[[centre for centre, *_ in self.nodes]]
        self.radii = np.array([radius for _, radius, *_ in self.nodes])

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.square - self.lifted[rows] @ self.lifted[centre]), 0)) + self.slack

    def _cover(self, rows: np.ndarray, centre: int) -> int:
        d = self._distances(rows, centre)
        radius, at = float(d.max()), len(self.nodes)
        self.nodes.append((centre, radius, [], rows))
        if len(rows) <= LEAF_ROWS or radius <= 4 * self.slack:
            return at
        children, single = [], []
        while len(rows):
            near = d <= radius / 2
            (children if near.sum() > LEAF_ROWS // 4 else single).append((rows[near], centre))
            rows = rows[~near]
            if len(rows):
                centre = int(rows[0])
                d = self._distances(rows, centre)
        # Rows with few others near them stay with this node.
        own = np.concatenate([r for r, _ in single]) if single else np.arange(0)
        self.nodes[at] = (*self.nodes[at][:2], [self._cover(r, c) for r, c in children], own)
        return at

    def search(self, queries: np.ndarray, allowed, windows: list[list[tuple[int, int]]], k: int):
        """For each query and each of its windows (lowest, highest score), the rows of the `k` highest scores inside.

        `allowed(i, rows)` tells which rows query i may return.  Yields (query,
        window, rows, scores); with equal scores at the end, all such rows.
        """
        floats = queries.astype(float)
        length = np.linalg.norm(floats, axis=1)
        products = floats @ self.centres.T
        reach = length[:, None] * self.radii + 1e-9 * np.abs(products)
        if length.max() * np.sqrt(self.square) < 2**52:  # Then sums of doubles are exact too, and much faster.
            queries, points = floats, self.points.astype(float)
        else:
            points = self.points
        own = [points[rows] for *_, rows in self.nodes]
        highest, lowest = products + reach, products - reach
        for i, wanted in enumerate(windows):
            found = [(np.arange(0), np.arange(0))] * len(wanted)
            floors = [low for low, _ in wanted]
            heap = [(-highest[i, 0], 0)]
            while heap and -heap[0][0] >= min(floors):
                top, node = heapq.heappop(heap)
                if not any(-top >= floor and lowest[i, node] <= high for floor, (_, high) in zip(floors, wanted)):
                    continue
                _, _, children, rows = self.nodes[node]
                for child in children:
                    heapq.heappush(heap, (-highest[i, child], child))
                scores = (own[node] @ queries[i]).astype(np.int64)
                some = (scores >= min(floors)) & allowed(i, rows)
                rows, scores = rows[some], scores[some]
                for w, (_, high) in enumerate(wanted):
                    fits = (scores >= floors[w]) & (scores <= high)
                    if fits.any():
                        r, s = np.append(found[w][0], rows[fits]), np.append(found[w][1], scores[fits])
                        if len(s) > k:
                            floors[w] = int(np.partition(s, -k)[-k])
                            r, s = r[s >= floors[w]], s[s >= floors[w]]
                        found[w] = r, s
            for w, (r, s) in enumerate(found):
                yield i, w, r, s


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _stepped(rows: DataFrame) -> DataFrame:
    """vec_id, label and `vector` (whole steps, all of one length) of the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    steps = usable.select("vec_id", "label", F.transform(vector, lambda x: F.floor(x * STEPS)).alias("vector"))
    length = steps.agg(F.max(F.size("vector"))).first()[0] or 1
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector"))
    return steps.withColumn("vector", F.concat("vector", missing))


class _Shards:
    """Vectors dealt to shards by their nearest centre, with the radius of each shard."""

    def __init__(self, rows: DataFrame):
        n = rows.count()
        sample = rows.orderBy(F.xxhash64("vector"), "vec_id").select("vector").limit(min(ceil(n / SHARD_ROWS), MOST_CENTRES))
        self.centres = centres = np.array([r.vector for r in sample.collect()], float).reshape(-1, len(rows.first().vector) if n else 1)

        def deal(batches):
            for batch in batches:
                if len(batch):
                    points = _matrix(pa.chunked_array([batch["vector"]])).astype(float)
                    shard = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
                    distance = np.linalg.norm(points - centres[shard], axis=1)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard), pa.array(distance)], [*batch.schema.names, "shard", "distance"])

        dealt = rows.mapInArrow(deal, "vec_id long, label long, vector array<long>, shard long, distance double")
        self.rows = written(dealt, "sharded-vectors")
        sizes = self.rows.groupBy("shard").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()
        self.parts, self.radii = [1] * len(centres), np.zeros(len(centres))
        for r in sizes:  # A large shard has several trees, each with some of its rows.
            self.parts[r.shard], self.radii[r.shard] = ceil(r.n / SHARD_ROWS), r.radius

    def visits(self, asked: DataFrame, first: bool) -> DataFrame:
        """`asked` once for each shard to search: the most promising one, or all others that may hold a wanted score."""
        centres, radii = self.centres, self.radii

        def plan(batches):
            for batch in batches:
                if not len(batch):
                    continue
                queries = _matrix(pa.chunked_array([batch["vector"]])).astype(float)
                products = queries @ centres.T
                reach = np.linalg.norm(queries, axis=1)[:, None] * radii * (1 + 1e-9) + 1e-9 * np.abs(products)
                best = np.argmax(products, axis=1)
                if first:
                    query, shard = np.arange(len(batch)), best
                else:
                    low, high = (np.array([f(w) for w in batch[c].to_pylist()], float)[:, None] for c, f in (("low", min), ("high", max)))
                    open_ = (products + reach >= low) & (products - reach <= high)
                    open_[np.arange(len(batch)), best] = False
                    query, shard = np.nonzero(open_)
                picked = batch.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(shard)], [*picked.schema.names, "shard"])

        return asked.mapInArrow(plan, f"{_ASKED}, shard long")

    def search(self, visits: DataFrame, k: int, same_label: bool) -> DataFrame:
        """anchor, window, vec_id and score of the `k` best rows of each visited tree, ties included."""
        visits = written(visits, "shard-visits")
        blocks = {r.shard: ceil(r.n / BLOCK_ANCHORS) for r in visits.groupBy("shard").agg(F.count("*").alias("n")).collect()}
        number = lambda values: F.array(*[F.lit(v) for v in values])[F.col("shard").cast("int")]
        count = number([blocks.get(s, 0) for s in range(len(self.centres))] or [0])
        parts = number(self.parts or [1])
        every = lambda n: F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))
        own = lambda key, n: F.pmod(F.xxhash64(key), F.greatest(n, F.lit(1))).cast("int")
        points = self.rows.drop("distance").select("*", own("vec_id", parts).alias("part"), every(count).alias("block"))
        asked = visits.select("*", every(parts).alias("part"), own("anchor", count).alias("block"))
        schema = pa.schema([("anchor", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])

        def look(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left) or not len(right):
                return schema.empty_table()
            ids, labels = left["vec_id"].to_numpy(), left["label"].to_numpy()
            own_id, own_label = right["vec_id"].to_numpy(), right["label"].to_numpy()
            allowed = lambda i, rows: ((labels[rows] == own_label[i]) == same_label) & (ids[rows] != own_id[i])
            windows = [list(zip(low, high)) for low, high in zip(right["low"].to_pylist(), right["high"].to_pylist())]
            out = []
            for i, w, rows, scores in CoverTree(_matrix(left["vector"])).search(_matrix(right["vector"]), allowed, windows, k):
                if len(rows):
                    first = np.lexsort((ids[rows], -scores))[:k]
                    n = len(first)
                    out.append((np.full(n, right["anchor"][i].as_py()), np.full(n, w), ids[rows[first]], scores[first]))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 4
            return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        keys = ["shard", "part", "block"]
        found = points.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(look, "anchor long, window int, vec_id long, score long")
        return written(found, "shard-findings")

    def best(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The `k` best rows of all shards for each window of `asked`: anchor, window, rank, vec_id and score."""
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
        ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        near = self.search(self.visits(asked, True), k, same_label)
        # A window that has its k rows only needs what scores as high as the last of them.
        full = ranked(near).where(F.col("rank") == k).groupBy("anchor")
        floors = full.agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("floors"))
        raised = F.transform("low", lambda low, w: F.coalesce(F.col("floors")[w], low))
        narrowed = asked.join(floors, "anchor", "left").withColumn("low", raised).drop("floors")
        far = self.search(self.visits(narrowed, False), k, same_label)
        return ranked(near.unionByName(far))


_ASKED = "anchor long, vec_id long, label long, vector array<long>, low array<long>, high array<long>"


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    `vectors` has vec_id, label and embedding (numbers of any kind); other
    columns play no part.  Rows where `anchors`, a condition on vec_id, holds are anchors.  An
    anchor's positives are the `positives` other rows of its label with the
    highest scores.  The negatives of each are the `negatives` highest rows of
    other labels that score `low` to `high` percent of the positive: below
    that they are easy, above it they are probably true matches.  Ties go to
    the smaller vec_id, and all rows there are come back where there are fewer.

    Rows whose label or vector is NULL, or that hold a NULL or non-finite
    component, take no part.  Components that a vector lacks count as 0.
    Repeated rows count once; an anchor never meets a row with its own vec_id.
    Scores must fit 64 bits.  An empty table gives no rows.

    Of equal vectors with one label only the smallest ids are searched, as no
    result can hold the others.
    """
    steps = _stepped(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"))
    least = F.dense_rank().over(Window.partitionBy("label", "vector").orderBy("vec_id"))
    few = steps.withColumn("nth", least).where(F.col("nth") <= max(positives + 1, negatives)).drop("nth")
    shards = _Shards(written(few.distinct(), "stepped-vectors"))

    chosen = steps.where(anchors).distinct()
    bound = lambda value: F.array(F.lit(value).cast("long"))
    key = F.xxhash64("vec_id", "label", "vector").alias("anchor")
    asked = written(chosen.select(key, "*", bound(_LEAST).alias("low"), bound(_MOST).alias("high")), "anchors")
    near = shards.best(asked, positives, True).where(F.col("score") >= 0)
    matches = F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), "score")))
    matched = near.groupBy("anchor").agg(matches.alias("matches"))
    matched = written(asked.drop("low", "high").join(matched, "anchor"), "positives")
    percent = lambda share, more: F.transform("matches", lambda m: F.call_function("div", m["score"] * share + more, F.lit(100)))
    windows = matched.select("anchor", "vec_id", "label", "vector", percent(low, 99).alias("low"), percent(high, 0).alias("high"))
    found = shards.best(windows, negatives, False)
    match = F.col("matches")[F.col("window")]
    return found.withColumnRenamed("vec_id", "negative_id").join(matched, "anchor").select(
        F.col("vec_id").alias("anchor_id"),
        match["positive_id"].alias("positive_id"),
        "rank",
        "negative_id",
        match["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )

"""Connected components of a large graph: joined up within tasks first, then by joins between them."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import written

#: Links that one task joins up in memory.
TASK_LINKS = 1 << 19


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `links` (a, b: long), which must be a written table.

    Each task first replaces its links by one from each node to the smallest
    node it reaches.  If there were several tasks, two steps alternate until
    nothing changes: each node sends its larger neighbours, then its smaller
    ones, to the smallest node it knows.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    tasks = ceil(links.count() / TASK_LINKS) or 1
    edges, before = written(edges.coalesce(tasks).mapInArrow(_joined_up, "node long, to long"), "links"), None
    while tasks > 1:
        edges = written(_pulled(_pulled(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(ends)


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link from each node of the task's links to the smallest node that they connect it with."""
    up: dict[int, int] = {}

    def smallest(node: int) -> int:
        while (above := up.setdefault(node, node)) != node:
            up[node] = up[above]
            node = above
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = smallest(a), smallest(b)
            up[max(a, b)] = min(a, b)
    nodes = [n for n in up if up[n] != n]
    ends = [smallest(n) for n in nodes]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(ends, pa.int64())], ["node", "to"])


def _pulled(edges: DataFrame) -> DataFrame:
    """Both steps, on edges that lead from a larger node to a smaller one."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = both.where(F.col("to") > F.col("node")).join(smallest, "node")
    large = large.select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
    least = large.groupBy("node").agg(F.min("to").alias("least"))
    small = large.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return small.unionByName(least.withColumnRenamed("least", "to")).where(F.col("node") != F.col("to")).distinct()

"""Hard negatives on vectors made up for the test, against a comparison with all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.llm import cover_tree

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows, anchors):
    points = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows]
    out = []
    for a, q, own in (p for p in points if p[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, label == own) for i, v, label in points if i != a)
        for score, match, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out += [(a, match, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows, leaf_rows, block", [(8192, 64, 4096), (60, 8, 5)])
def test_negatives_equal_those_of_all_comparisons(spark, monkeypatch, shard_rows, leaf_rows, block):
    monkeypatch.setattr(cover_tree, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(cover_tree, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    points = centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 6)) * rng.choice([0.01, 0.2, 1], size=(500, 1))
    points[100:180] = points[3]  # one vector many times, under several labels
    points[200] *= 1e6  # one very long vector
    rows = [(i, v.tolist(), int(i % 4 if i < 250 else rng.integers(0, 4))) for i, v in enumerate(points)]
    rows += [(600, [1.0, 2.0], 1), (610, [0.0] * 6, 2)]
    nan = float("nan")
    odd = [(700, None, 1), (710, [1.0] * 6, None), (720, [1.0, None], 1), (730, [nan] * 6, 1), (740, [float("inf")] * 6, 1), rows[30]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(5)
    found = cover_tree.hard_negatives(table, F.col("vec_id") % 10 == 0)
    padded = [(i, v + [0.0] * (6 - len(v)), label) for i, v, label in rows]
    want = brute_force(padded, set(range(0, 700, 10)))
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300


def test_no_vectors_no_negatives(spark):
    assert cover_tree.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_every_ball_holds_its_rows():
    rng = np.random.default_rng(5)
    points = np.round(256 * (rng.normal(size=(40, 3)).repeat(25, axis=0) + 0.02 * rng.normal(size=(1000, 3)))).astype(int)
    tree, seen = cover_tree.CoverTree(points), []

    def below(node):
        centre, radius, children, own = tree.nodes[node]
        rows = np.concatenate([own, *map(below, children)]).astype(int)
        assert np.linalg.norm(points[rows] - points[centre], axis=1).max() <= radius
        assert all(tree.nodes[c][1] <= radius / 2 + tree.slack for c in children)
        seen.append(len(children))
        return rows

    assert sorted(below(0)) == list(range(1000)) and max(seen) > 1

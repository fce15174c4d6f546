"""Vector searches against brute force over small made-up vectors."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from tickvault.llm import vectors
from tickvault.llm.hard_negatives import Codes, Planes, mine_hard_negatives, rotation
from tickvault.llm.neighbours import KMeansTree, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def frame(spark, points, labels=None):
    """Vectors numbered from 0; two extra columns clash with names that the searches add."""
    labels = labels if labels is not None else [0] * len(points)
    rows = [(i, None if p is None else [None if x is None else float(x) for x in p], label, "extra", "extra")
            for i, (p, label) in enumerate(zip(points, labels))]
    return spark.createDataFrame(rows, SCHEMA)


def clustered(seed, n, dims=16):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(12, dims))[rng.integers(0, 12, n)] + 0.4 * rng.normal(size=(n, dims))
    return (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32)


def test_neighbours_reach_the_recall_and_score_exactly(spark):
    points = clustered(1, 3000)
    points[100:900] = points[7]
    got = nearest_neighbours(frame(spark, points), F.col("vec_id") % 20 == 0, k=10, leaf_rows=40).collect()
    exact = points.astype(float)
    found = {}
    for r in got:
        assert r["score"] == pytest.approx(float(exact[r["query_id"]] @ exact[r["vec_id"]]), abs=1e-12)
        found.setdefault(r["query_id"], []).append((r["rank"], -r["score"], r["vec_id"]))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, rows in found.items():
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, 11))
        assert [row[1:] for row in rows] == sorted(row[1:] for row in rows)
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len({v for _, _, v in rows} & set(np.lexsort((np.arange(3000), -scores.round(12)))[:10].tolist()))
    assert hits / (10 * len(found)) >= 0.9


def test_all_leaves_give_the_exact_neighbours_and_odd_vectors_take_no_part(spark):
    points = [[1, 0], [0.5, 0.5], None, [None, 1], [math.nan, 1], [math.inf, 0], [0, 0], [], [1, 0], [2], [-1, 0]]
    got = nearest_neighbours(frame(spark, points), F.lit(True), k=3, recall=1.0).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == {
        0: [(9, 2.0), (8, 1.0), (1, 0.5)], 1: [(9, 1.0), (0, 0.5), (8, 0.5)], 8: [(9, 2.0), (0, 1.0), (1, 0.5)],
        9: [(0, 2.0), (8, 2.0), (1, 1.0)], 10: [(1, -0.5), (0, -1.0), (8, -1.0)]}


@pytest.mark.parametrize("points", [[], [None], [[1, 2]], [[1, 2]] * 3])
def test_neighbours_of_few_rows(spark, points):
    got = nearest_neighbours(frame(spark, points), F.col("vec_id") == 0, k=5).collect()
    assert [r["vec_id"] for r in got] == list(range(1, len(points)))


def test_queries_in_several_blocks(spark, monkeypatch):
    points = clustered(2, 300)
    whole = nearest_neighbours(frame(spark, points), F.col("vec_id") % 3 == 0, k=4, recall=1.0).collect()
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 5000)
    parts = nearest_neighbours(frame(spark, points), F.col("vec_id") % 3 == 0, k=4, recall=1.0).collect()
    assert sorted(whole) == sorted(parts) and len(whole) == 400


def test_tree_lists_every_leaf_once_and_the_own_one_early():
    points = clustered(3, 2000).astype(float)
    tree = KMeansTree(points, 20)
    leaf = tree.leaf_of(points)
    places = []
    for point, own in zip(points[:100], leaf):
        order = list(tree.leaves_from(point))
        assert sorted(order) == list(range(tree.leaves))
        places.append(order.index(own))
    assert tree.leaves > 20 and np.median(places) == 0


def brute_force_negatives(rows, anchors, positives=5, negatives=10):
    """Anchor, positive, rank, negative and both scores, by comparing all rows with each anchor."""
    kept = [(i, label, [math.floor(256 * float(np.float32(x))) for x in p]) for i, (p, label) in enumerate(rows)
            if p is not None and label is not None and len(p) and all(x is not None and math.isfinite(x) for x in p)]
    out = set()
    for i, label, own in kept:
        if i in anchors:
            scored = sorted((-sum(a * b for a, b in zip(own, p)), j, other) for j, other, p in kept)
            for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
                fit = [(s, n) for s, n, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
                out |= {(i, j, rank, n, -p, -s) for rank, (s, n) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("batch", ["10000", "37"])
def test_hard_negatives_equal_brute_force(spark, batch):
    points = [*clustered(4, 700, 24).tolist(), None, [None] * 24, [math.nan] * 24, [], [0.0] * 24]
    points[300:420] = [points[3]] * 120
    labels = [None if i % 41 == 40 else (i * i) % 4 for i in range(len(points))]
    labels[500:505] = [9] * 5
    anchors = set(range(0, len(points), 25))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, batch)
    try:
        got = mine_hard_negatives(frame(spark, points, labels), F.col("vec_id") % 25 == 0).collect()
    finally:
        spark.conf.set(key, before)
    assert len(got) > 500
    assert {tuple(r) for r in got} == brute_force_negatives(list(zip(points, labels)), anchors) and len(got) == len(set(got))


def test_hard_negatives_of_no_rows_and_of_one_label(spark):
    assert mine_hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame(spark, [[1, 2], [2, 1]]), F.lit(True)).count() == 0


def test_intervals_hold_every_product_and_rule_out_far_clusters():
    points = np.floor(256 * clustered(5, 800, 64).astype(float))
    turn = rotation(64)
    lower, upper = Planes(points[:50], turn).intervals(slice(0, 50), Codes.of(points, turn))
    exact = points[:50] @ points.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert ((upper < 0.8 * 256**2) & (exact < 0.5 * 256**2)).sum() > 0.5 * exact.size

"""Exact and near duplicates against brute force."""

import os
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))

from text_rows import documents, words

from tickvault.llm import simhash, vantage_tree
from tickvault.llm.components import connected_components
from tickvault.llm.exact_dedup import CROWD_ROWS, mark_duplicates


def lower_ascii(text):
    return (text or "").encode().lower()


def test_exact_duplicates_equal_grouping_by_text(spark):
    texts = ["Same Text", "same text", "SAME TEXT", "same texT ", None, "", "Äb", "äb", words(1, 5000), words(1, 5000), "x" * 8, "y" * 8]
    got = {r["doc_id"]: r for r in mark_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        group = [j for j, t in enumerate(texts) if lower_ascii(t) == lower_ascii(text)]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(group), len(group), i == max(group))


def test_exact_duplicates_with_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in mark_duplicates(docs).collect())
    assert rows == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert mark_duplicates(docs.limit(0)).count() == 0


def test_a_crowd_of_copies_is_one_group(spark):
    start = "the same beginning " * 5
    texts = [start, start.upper()] * (CROWD_ROWS // 2 + 20) + [start + "a", start + "b", start + "B", "alone"]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in mark_duplicates(documents(spark, texts)).collect()}
    n = len(texts) - 4
    assert got == {**{i: (n - 1, n) for i in range(n)}, n: (n, 1), n + 1: (n + 2, 2), n + 2: (n + 2, 2), n + 3: (n + 3, 1)}


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [words(s, 300) for s in range(12)]
    texts = [*base, *[t + " tail" for t in base], *[t.upper() for t in base], None, "", "  \n ", "one", "one two"]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert got[36]["simhash"] == got[37]["simhash"] == got[38]["simhash"] == 0
    assert simhash.near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [False, True])
def test_links_connect_every_close_pair(crowded):
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**63, 2500).astype(np.uint64)
    flip = lambda p, below: p ^ (np.uint64(1) << rng.integers(0, below, len(p)).astype(np.uint64))
    centre = np.repeat(points[:1], 1500)
    extra = flip(flip(flip(centre, 30), 30), 30) if crowded else flip(flip(points[:400], 64), 64)
    points = np.unique(np.concatenate([points, extra]))
    parent = {int(p): int(p) for p in points}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in vantage_tree.close_links(points).tolist():
        parent[root(a)] = root(b)
    for p in points:
        near = points[np.bitwise_count(points ^ p) <= 2]
        assert {root(int(q)) for q in near} == {root(int(p))}


def test_crowded_fingerprints_take_the_exact_way(spark):
    prints = spark.createDataFrame([(v,) for v in (0, 3, 15, 1 << 40, -1, -2)], "fp long")
    found = connected_components(simhash._neighbour_links(prints)).collect()
    assert {(r["node"], r["root"]) for r in found} == {(0, 0), (3, 0), (15, 0), (1 << 40, 0), (-1, -2), (-2, -2)}


def test_crowded_shards_are_divided_by_further_trees(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2**63, 3000).astype(np.uint64)
    close = points[:300] ^ (np.uint64(3) << rng.integers(0, 62, 300).astype(np.uint64))
    dense = points[0] ^ np.arange(256, dtype=np.uint64)
    prints = np.unique(np.concatenate([points, close, dense]))
    monkeypatch.setattr(simhash, "SHARD_ROWS", 200)
    monkeypatch.setattr(simhash, "LEAF_SAMPLE", 8)
    monkeypatch.setattr(simhash, "TREE_SAMPLE", 100)
    left = []
    neighbours = simhash._neighbour_links
    monkeypatch.setattr(simhash, "_neighbour_links", lambda rest: left.append(rest) or neighbours(rest))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    links = simhash.link_fingerprints(frame).toPandas().to_numpy(np.int64).view(np.uint64)
    label = {int(p): i for i, p in enumerate(prints)}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert near[[label[int(a)] for a in links[:, 0]], [label[int(b)] for b in links[:, 1]]].mean() > 0.2
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(
        [tuple(map(int, link)) for link in links.view(np.int64)], "a long, b long")).collect()}
    group = np.arange(len(prints))
    while (now := np.array([group[row].min() for row in near])).tolist() != group.tolist():
        group = now
    found = {}
    for p, g in zip(prints.view(np.int64).tolist(), group):
        found.setdefault(g, set()).add(roots.get(p, p))
    assert all(len(r) == 1 for r in found.values()) and len(set.union(*found.values())) == len(found)
    # Only the fingerprints that lie too close together leave the trees.
    assert len(left) > 1 and sum(rest.count() for rest in left) < 0.2 * len(prints)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}

"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is stored with the leaf it falls into. A
query takes the leaves best-bin-first: a priority queue holds the nearest bins of all levels seen
so far. How many leaves a query visits is calibrated: the exact neighbours of some queries are
found by brute force, and the visits are widened until enough of them lie in visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.vectors import BestLists, best_ranked, is_usable, matrix, search_in_blocks
from tickvault.session import checkpoint_root

#: Vectors that the tree is fitted on, about.
TREE_SAMPLE = 20_000
#: Rows that a leaf should hold. It holds more where the sample allows no more leaves.
LEAF_ROWS = 250
#: Sampled vectors that a leaf needs at least.
LEAF_SAMPLE = 8
BRANCHES = 8
#: Share of the true neighbours that must lie in visited leaves, and the queries that measure it.
RECALL = 0.95
CALIBRATION_QUERIES = 256

_FOUND = "query_id long, vec_id long, score double"


class KMeansTree:
    """``nodes`` holds, for each inner node, its bins' centres and what they lead to: another
    node, or, below zero, leaf ``-1 - number``."""

    def __init__(self, sample: np.ndarray, leaf_sample: int, seed: int = 1):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self._rng = np.random.default_rng(seed)
        self.top = self._grow(sample, leaf_sample)

    def _grow(self, points: np.ndarray, leaf_sample: int) -> int:
        centres, nearest = self._cluster(points, min(BRANCHES, len(points) // leaf_sample))
        if len(centres) < 2:
            self.leaves += 1
            return -self.leaves
        number = len(self.nodes)
        self.nodes.append((centres, []))
        self.nodes[number][1].extend(self._grow(points[nearest == i], leaf_sample) for i in range(len(centres)))
        return number

    def _cluster(self, points: np.ndarray, k: int, passes: int = 10) -> tuple[np.ndarray, np.ndarray]:
        """Centres that some point is nearest to, and each point's nearest centre."""
        distinct = np.unique(points, axis=0) if k > 1 else points[:1]
        centres = self._rng.permutation(distinct)[: max(k, 1)]
        for _ in range(passes if len(centres) > 1 else 0):
            nearest = distances(points, centres).argmin(1)
            centres = np.stack([points[nearest == i].mean(0) for i in np.unique(nearest)])
        nearest = distances(points, centres).argmin(1) if len(centres) else np.zeros(0, int)
        used, nearest = np.unique(nearest, return_inverse=True)
        return centres[used], nearest

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf each point falls into, by the nearest centre of every level."""
        leaf, todo = np.zeros(len(points), np.int32), [(self.top, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                centres, leads_to = self.nodes[node]
                nearest = distances(points[rows], centres).argmin(1)
                todo.extend((to, rows[nearest == i]) for i, to in enumerate(leads_to))
        return leaf

    def leaves_from(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        order = count()
        queue = [(0.0, next(order), self.top)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            centres, leads_to = self.nodes[node]
            for distance, to in zip(distances(query[None], centres)[0].tolist(), leads_to):
                heapq.heappush(queue, (distance, next(order), to))


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own square."""
    return (centres * centres).sum(1) - 2 * points @ centres.T + (points * points).sum(1)[:, None]


def _search(index: DataFrame, queries: pd.DataFrame, leaves: list, dims: int, k: int) -> DataFrame:
    """Each query's ``k`` nearest rows of ``index`` among the leaves it visits."""
    visitor = np.repeat(np.arange(len(leaves)), [len(v) for v in leaves])
    visited = np.concatenate([np.asarray(v, np.int64) for v in leaves]) if len(leaves) else np.zeros(0, np.int64)
    order = np.argsort(visited, kind="stable")
    shared = index.sparkSession.sparkContext.broadcast(
        (queries.id.to_numpy(np.int64), matrix(queries.vector, dims), visited[order], visitor[order]))

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors, visited, visitor = shared.value
        best = BestLists(len(ids), k)
        for part in parts:
            part_ids, part_leaf = part.id.to_numpy(np.int64), part.leaf.to_numpy()
            points = matrix(part.vector, dims)
            for leaf in np.unique(part_leaf):
                here = np.flatnonzero(part_leaf == leaf)
                who = visitor[np.searchsorted(visited, leaf) : np.searchsorted(visited, leaf, "right")]
                for at in range(0, len(who), 1024):
                    block = who[at : at + 1024]
                    rough = vectors[block] @ points[here].T
                    # The product's last bits depend on its shape, so rows that come close to the
                    # best are summed once more, all in the same way.
                    slack = 1e-9 * (1 + np.abs(rough).max(1))
                    for query, scores, margin in zip(block, rough, slack):
                        floor = best.floor(query)
                        if len(scores) > k:
                            floor = max(floor, np.partition(scores, -k - 1)[-k - 1])
                        near = here[scores >= floor - margin]
                        near = near[part_ids[near] != ids[query]]
                        if len(near):
                            best.offer(query, (points[near] * vectors[query]).sum(1), part_ids[near])
        query, found, score = best.entries()
        yield pd.DataFrame({"query_id": ids[query], "vec_id": found, "score": score})

    found = index.select("id", "vector", "leaf").mapInPandas(scan, _FOUND)
    return best_ranked(found, ["query_id"], k, "score", "vec_id").select("query_id", "rank", "vec_id", "score")


def _calibrate(index: DataFrame, queries: DataFrame, total: int, tree: KMeansTree, dims: int, k: int,
               recall: float) -> int:
    """The number of leaves to visit, so that ``recall`` of the true neighbours are found."""
    share = CALIBRATION_QUERIES / max(total, 1)
    sample = queries.where(_hashed_below(share, "id")).toPandas()
    true = _search(index, sample, [range(tree.leaves)] * len(sample), dims, k).select("query_id", "vec_id")
    where = index.select("id", "leaf").join(F.broadcast(true), F.col("id") == F.col("vec_id")).toPandas()
    rank = {}
    for query, vector in zip(sample.id, matrix(sample.vector, dims)):
        rank[query] = np.argsort(np.fromiter(tree.leaves_from(vector), np.int64, tree.leaves))
    needed = np.array([rank[query][leaf] for query, leaf in zip(where.query_id, where.leaf)])
    visits = 1
    while len(needed) and (needed < visits).mean() < recall:
        visits += 1
    return visits if len(needed) else tree.leaves


def _hashed_below(share: float, *columns: str) -> Column:
    """True for about ``share`` of all rows, always the same ones."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) < int(min(share, 1.0) * (1 << 30))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL,
                       tree_sample: int = TREE_SAMPLE, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest other rows.

    Nearness is the inner product in double precision; of equally near rows the smaller id comes
    first. Ids are whole numbers. Rows take no part if their id or vector is null, or if the
    vector is empty, zero, or holds a null or non-finite component. Shorter vectors count as
    ending in zeros. A row with the query's own id is not its neighbour; other repeated rows are.
    A query with fewer than ``k`` other rows gets all that are found. An empty table gives an
    empty result.
    """
    checkpoint_root(rows.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    usable = (rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"))
              .where(F.col("id").isNotNull() & is_usable("vector") & F.exists("vector", lambda x: x != 0)))
    size = usable.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"),
                      F.max(F.size("vector")).alias("dims")).first()
    dims = size["dims"] or 1
    sample = usable.where(_hashed_below(tree_sample / max(size["rows"], 1), "id", "vector")).select("vector").toPandas()
    leaf_sample = max(LEAF_SAMPLE, len(sample) * leaf_rows // max(size["rows"], 1))
    tree = KMeansTree(matrix(sample.vector, dims), leaf_sample)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(leaf=shared.value.leaf_of(matrix(part.vector, dims)))

    placed = usable.mapInPandas(place, "id long, vector array<double>, is_query boolean, leaf int")
    # A leaf's rows lie together; the hash lets a crowded leaf span several partitions.
    index = placed.checkpoint().repartitionByRange("leaf", F.xxhash64("id")).sortWithinPartitions("leaf").checkpoint()
    queries = index.where("is_query").select("id", "vector")
    visits = _calibrate(index, queries, size["queries"], tree, dims, k, recall)

    held = dict(index.groupBy("leaf").count().toPandas().itertuples(index=False))

    def to_visit(query: np.ndarray) -> list[int]:
        """The nearest leaves: as many as calibrated, and more while they hold too few rows."""
        leaves, rows = [], 0
        for leaf in shared.value.leaves_from(query):
            if len(leaves) >= visits and rows > k:
                break
            leaves.append(leaf)
            rows += held.get(leaf, 0)
        return leaves

    def plan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(leaves=[to_visit(query) for query in matrix(part.vector, dims)])

    planned = queries.mapInPandas(plan, "id long, vector array<double>, leaves array<int>")
    return search_in_blocks(planned, size["queries"], dims + visits, "id",
                            lambda block: _search(index, block, list(block.leaves), dims, k))

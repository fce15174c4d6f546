"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

A node splits its fingerprints by their distance to one of them, the vantage point: those up
to the median distance go inside, the others outside. By the triangle inequality two
fingerprints at most ``radius`` apart differ by at most ``radius`` in that distance, so a pair
can only be cut by a boundary when its inner half lies within ``radius`` of it. Those inner
fingerprints are therefore also sent outside. Every close pair meets in at least one leaf.
"""

from __future__ import annotations

import numpy as np

LEAF_ROWS = 768


def distances(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def split(points: np.ndarray, vantage: np.uint64, border: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the points that go inside and outside of ``border``."""
    d = distances(points, vantage).astype(np.int64)
    return np.flatnonzero(d <= border), np.flatnonzero(d > border - radius)


def _choose(points: np.ndarray) -> tuple[np.uint64, int]:
    vantage = points[len(points) // 2]
    return vantage, int(np.median(distances(points, vantage)))


def build(sample: np.ndarray, radius: int, leaf_rows: int) -> list[tuple]:
    """Nodes ``(vantage, border, inside, outside)`` of a tree over ``sample``; the children are
    node numbers, or ``-1 - leaf`` for a leaf. A tree of one leaf has no nodes."""
    nodes: list[tuple] = []
    leaves = 0

    def grow(points: np.ndarray) -> int:
        nonlocal leaves
        if len(points) > leaf_rows:
            vantage, border = _choose(points)
            inside, outside = split(points, vantage, border, radius)
            if max(len(inside), len(outside)) < 0.9 * len(points):
                at = len(nodes)
                nodes.append(())
                nodes[at] = (vantage, border, grow(points[inside]), grow(points[outside]))
                return at
        leaves += 1
        return -leaves

    grow(sample)
    return nodes


def route(points: np.ndarray, nodes: list[tuple], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, leaves)``: every leaf that each point belongs to."""
    if not nodes:
        return np.arange(len(points)), np.zeros(len(points), np.int64)
    at, leaf, todo = [], [], [(0, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if node < 0:
            at.append(rows)
            leaf.append(np.full(len(rows), -1 - node, np.int64))
        elif len(rows):
            vantage, border, inside, outside = nodes[node]
            near, far = split(points[rows], vantage, border, radius)
            todo += [(inside, rows[near]), (outside, rows[far])]
    return np.concatenate(at), np.concatenate(leaf)


def _clusters(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join every cluster of close points in one small leaf to one of its members."""
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= radius
    todo = close.sum(1) > 1
    links = []
    for i in np.flatnonzero(todo):
        if not todo[i]:
            continue
        todo[i], edge = False, [i]
        while len(edge):
            edge = np.flatnonzero(close[edge].any(0) & todo)
            todo[edge] = False
            links += [(points[j], points[i]) for j in edge]
    return links


def _dense_links(points: np.ndarray) -> list[tuple[int, int]]:
    """The same for points too close together to be split, at a radius of 2: two points are
    that close exactly if they share a neighbour (or a point) one bit away."""
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    keys = (points[:, None] ^ flips[None, :]).ravel()
    order = np.argsort(keys, kind="stable")
    owner = points[order // len(flips)]
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    links = np.unique(np.stack([owner[1:][same], owner[:-1][same]], 1), axis=0)
    return [tuple(x) for x in links]


def close_links(points: np.ndarray, radius: int = 2) -> np.ndarray:
    """Links (n by 2) that connect all distinct ``points`` at most ``radius`` bits apart.

    Not every close pair is listed, but its two ends are always connected by links, and every
    link is itself a close pair or a chain of them.
    """
    links, todo = [], [points]
    while todo:
        part = todo.pop()
        if len(part) <= LEAF_ROWS:
            links += _clusters(part, radius)
            continue
        vantage, border = _choose(part)
        inside, outside = split(part, vantage, border, radius)
        if max(len(inside), len(outside)) > 0.9 * len(part):
            links += _dense_links(part) if radius == 2 else _clusters(part, radius)
        else:
            todo += [part[inside], part[outside]]
    return np.array(links, np.uint64).reshape(-1, 2)

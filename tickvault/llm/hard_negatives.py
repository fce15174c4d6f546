"""Hard negatives for contrastive training: close rows with another label, found exactly.

Vectors are scored as whole numbers, so every result is exact. A stored code spares most of the
scoring where vectors lie in clusters: the rotated vector's signs, one bit per dimension, with the
vector's alignment to that sign vector and the length of the rest. A query is rotated and rounded
to a few bit planes. Popcounts of code and planes give the query's product with the sign vector, and
the Cauchy-Schwarz inequality bounds what the rest can add. Only rows whose interval reaches the
scores still wanted are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.vectors import BestLists, best_ranked, is_usable, matrix, search_in_blocks
from tickvault.session import checkpoint_root

#: Bits that a query's rotated components are rounded to.
PLANES = 4
#: Queries whose intervals are computed together.
TILE = 64

_CODED = "id long, label long, vector array<double>, code binary, alignment double, rest double"


def rotation(dims: int, seed: int = 1) -> np.ndarray:
    """A random rotation, the same one every time."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


@dataclass
class Codes:
    """Sign codes of vectors: ``words``, the product with the unit sign vector, and the length of
    what that leaves over."""

    words: np.ndarray
    alignment: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, turn: np.ndarray) -> Codes:
        turned = vectors @ turn
        alignment = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
        rest = np.sqrt(np.maximum((turned * turned).sum(1) - alignment**2, 0))
        return cls(_packed(turned > 0), alignment, rest)


class Planes:
    """Queries rounded to bit planes, ready to be compared with codes."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.dims = turned.shape[1]
        self.low = turned.min(1, initial=0)
        self.step = np.maximum(turned.max(1, initial=0) - self.low, 1e-300) / (2**PLANES - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        rounded = self.low[:, None] + levels * self.step[:, None]
        self.total = rounded.sum(1)
        self.error = np.linalg.norm(turned - rounded, axis=1)
        self.length = np.linalg.norm(turned, axis=1)
        self.words = [_packed((levels >> plane) & 1) for plane in range(PLANES)]

    def intervals(self, at: slice, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of every query's product with every coded vector."""
        ones = np.bitwise_count(codes.words).sum(1, dtype=np.int64)
        weighed = sum(np.bitwise_count(words[at, None] & codes.words[None]).sum(2, dtype=np.int64) << plane
                      for plane, words in enumerate(self.words))
        positive = self.low[at, None] * ones + self.step[at, None] * weighed
        along = (2 * positive - self.total[at, None]) / np.sqrt(self.dims)
        error, length = self.error[at, None], self.length[at, None]
        across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
        reach = error * codes.alignment + across * codes.rest
        # Room for rounding, far below the distance of two whole numbers for usual vectors.
        reach += 1e-9 * length * (codes.alignment + codes.rest) + 1e-9
        middle = along * codes.alignment
        return middle - reach, middle + reach


def _scan(coded: DataFrame, anchors: pd.DataFrame, wanted: pd.DataFrame | None, k: int, low: int, high: int,
          dims: int) -> DataFrame:
    """The ``k`` best rows of each list: of the anchor's label, or, with ``wanted`` positives, of
    other labels and scored within ``low`` to ``high`` percent of the positive's score.

    There is one list per anchor, or per positive: ``list`` is its position.
    """
    owner = np.arange(len(anchors)) if wanted is None else wanted.anchor.to_numpy(np.int64)
    targets = None if wanted is None else wanted.positive_score.to_numpy(np.float64)
    shared = coded.sparkSession.sparkContext.broadcast(
        (anchors.id.to_numpy(np.int64), anchors.label.to_numpy(np.int64), matrix(anchors.vector, dims), owner, targets))

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor_ids, anchor_labels, vectors, owner, targets = shared.value
        planes, best = Planes(vectors, rotation(dims)), BestLists(len(owner), k)
        lists = np.split(np.arange(len(owner)), np.searchsorted(owner, np.arange(1, len(anchor_ids)))) if len(owner) else []
        for part in parts:
            ids, labels, points = part.id.to_numpy(np.int64), part.label.to_numpy(np.int64), matrix(part.vector, dims)
            words = np.frombuffer(b"".join(part.code), "<u8").reshape(len(part), -1)
            codes = Codes(words, part.alignment.to_numpy(), part.rest.to_numpy())
            for at in range(0, len(anchor_ids), TILE):
                tile = slice(at, min(at + TILE, len(anchor_ids)))
                lower, upper = planes.intervals(tile, codes)
                same = anchor_labels[tile, None] == labels
                if targets is None:
                    may = same & (anchor_ids[tile, None] != ids) & (upper >= best.floor(tile)[:, None])
                else:
                    floors = np.maximum(best.floor(slice(None)), low * targets / 100)
                    least = np.array([floors[own].min(initial=np.inf) for own in lists[tile]])
                    most = np.array([(high * targets[own] / 100).max(initial=-np.inf) for own in lists[tile]])
                    may = ~same & (upper >= least[:, None]) & (lower <= most[:, None])
                rows = np.flatnonzero(may.any(0))
                scores = vectors[tile] @ points[rows].T
                for anchor, (score, ok) in enumerate(zip(scores, may[:, rows]), at):
                    for own in lists[anchor]:
                        good = ok & (score >= best.floor(own))
                        if targets is not None:
                            good &= (low * targets[own] <= 100 * score) & (100 * score <= high * targets[own])
                        if good.any():
                            best.offer(own, score[good], ids[rows[good]])
        own, found, score = best.entries()
        yield pd.DataFrame({"list": own, "found": found, "score": score})

    found = coded.mapInPandas(scan, "list long, found long, score double")
    return best_ranked(found, ["list"], k, "score", "found")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of every anchor, for each of its nearest ``positives`` of the same label.

    A component ``x`` counts as ``floor(scale * x)`` and a row's score is its inner product with
    the anchor, which is exact up to 2^53. The first ``negatives`` rows of other labels are
    returned that score from ``low`` to ``high`` percent of the positive's score; higher scores
    come first, then smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Ids and labels are whole numbers. Rows take no part if their id, label or vector is null, or
    if the vector is empty or holds a null or non-finite component. Shorter vectors count as
    ending in zeros. Rows with the anchor's own id are not its positives; a repeated anchor is
    searched once, by its first row. Without positives, or without negatives in range, an anchor
    has no rows. An empty table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = (rows.where(is_usable(vector_col))
              .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                      vector.alias("vector"), is_anchor.alias("is_anchor")).where("id is not null and label is not null"))
    size = usable.agg(F.max(F.size("vector")).alias("dims"), F.count_if("is_anchor").alias("anchors")).first()
    dims = size["dims"] or 1

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(dims)
        for part in parts:
            codes = Codes.of(matrix(part.vector, dims), turn)
            yield part.assign(code=[w.tobytes() for w in codes.words], alignment=codes.alignment, rest=codes.rest)

    coded = usable.select("id", "label", "vector").mapInPandas(encode, _CODED).checkpoint()

    def search(anchors: pd.DataFrame) -> DataFrame:
        anchors = anchors.drop_duplicates("id", ignore_index=True)
        near = _scan(coded, anchors, None, positives, low, high, dims).toPandas()
        near = near.sort_values(["list", "rank"], ignore_index=True).rename(
            columns={"list": "anchor", "found": "positive_id", "score": "positive_score"})
        far = _scan(coded, anchors, near, negatives, low, high, dims)
        near = near.assign(list=near.index, anchor_id=anchors.id.to_numpy(np.int64)[near.anchor.to_numpy(np.int64)])
        # At most ``positives`` rows for each anchor of the block.
        pairs = rows.sparkSession.createDataFrame(
            near[["list", "anchor_id", "positive_id", "positive_score"]],
            "list long, anchor_id long, positive_id long, positive_score double")
        return far.join(F.broadcast(pairs), "list").select(
            "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"),
            F.col("positive_score").cast("long").alias("positive_score"),
            F.col("score").cast("long").alias("negative_score"))

    return search_in_blocks(usable.where("is_anchor").select("id", "label", "vector"), size["anchors"], dims, "id", search)

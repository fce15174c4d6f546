"""What the vector searches share: usable vectors, blocks of queries and running best lists."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import fresh_work_dir

#: Bytes of query vectors that are sent to all tasks at once.
BLOCK_BYTES = 8_000_000


def is_usable(vector: str) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), dims))
    if len(vectors) and all(len(v) == dims for v in vectors):
        rows[:] = np.stack(vectors.to_numpy())
    else:
        for i, v in enumerate(vectors):
            rows[i, : len(v)] = v
    return rows


class BestLists:
    """The ``k`` best entries of many lists: the greatest scores, of equal ones the smallest ids."""

    def __init__(self, lists: int, k: int):
        self.scores = np.full((lists, k), -np.inf)
        self.ids = np.full((lists, k), np.iinfo(np.int64).max)

    def floor(self, at) -> np.ndarray:
        """The score that a new entry must reach."""
        return self.scores[at, -1]

    def offer(self, at: int, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        if len(scores) > 4 * k:
            good = scores >= np.partition(scores, -k)[-k]
            scores, ids = scores[good], ids[good]
        scores, ids = np.append(self.scores[at], scores), np.append(self.ids[at], ids)
        order = np.lexsort((ids, -scores))[:k]
        self.scores[at], self.ids[at] = scores[order], ids[order]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List number, id and score of every entry."""
        lists, places = np.nonzero(self.scores > -np.inf)
        return lists, self.ids[lists, places], self.scores[lists, places]


def best_ranked(found: DataFrame, lists: list[str], k: int, score: str, id_col: str) -> DataFrame:
    """The ``k`` best rows of each list with their ``rank`` from 1."""
    order = Window.partitionBy(*lists).orderBy(F.col(score).desc(), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_in_blocks(queries: DataFrame, count: int, dims: int, id_col: str,
                     search: Callable[[pd.DataFrame], DataFrame]) -> DataFrame:
    """The results of ``search`` over all ``queries``, a bounded block of them at a time.

    Each block's result is written to the shared work folder before the next one starts.
    """
    spark = queries.sparkSession
    folder = fresh_work_dir(spark, "search")
    blocks = max(1, -(-count * dims * 8 // BLOCK_BYTES))
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64(id_col), F.lit(blocks)) == block).toPandas()
        result = search(part.sort_values(id_col, kind="stable", ignore_index=True))
        result.write.parquet(f"{folder}/block={block}")
    return spark.read.schema(result.schema).parquet(f"{folder}/*")

"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def bounded_sample(ids: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``ids``, the same ones every time: those with the smallest
    hashes of their id.

    Rows are first counted by the leading zeros of their hash. The counts tell how small a hash
    must be, so that only about twice the sample is sorted, however many partitions there are.
    """
    # With its sign bit turned, a hash sorts as its bits do.
    bits = F.bin(F.xxhash64(id_col).bitwiseXOR(F.lit(-1 << 63)))
    zeros = 64 - F.length(bits)
    counts = dict(ids.groupBy(zeros.alias("zeros")).count().collect())
    enough = max((z for z in counts if sum(n for at, n in counts.items() if at >= z) >= rows), default=0)
    return ids.where(zeros >= enough).orderBy(F.xxhash64(id_col), id_col).limit(rows)


def texts_of(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The sampled rows with their texts. The sample is bounded, so it is broadcast and the
    documents stay where they are."""
    sample = F.broadcast(sample.withColumnRenamed(id_col, "_id"))
    return docs.select(id_col, text_col).join(sample, F.col(id_col) == F.col("_id")).drop("_id")

"""A bit table of hashed keys: a filter of fixed size that can always be broadcast.

A key that is in the table always passes. A key that is not may pass by chance, so an exact
join or aggregate must follow; the gate only spares that step most of the rows. Its size is
set by ``bits`` alone and never grows with the data: at most ``2 ** bits / 64`` rows of 16
bytes (1 MB at the default). With far more keys than bits nearly everything passes: results
stay the same and only the saving is lost, so raise ``bits`` for very large inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 22


def _word(key: Column, bits: int) -> Column:
    return F.shiftright(key.bitwiseAND(F.lit((1 << bits) - 1)), 6)


def _place(key: Column) -> Column:
    return key.bitwiseAND(F.lit(63)).cast("int")


def build_gate(keys: DataFrame, key: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """The bit table of the 64-bit hashes in column ``key``: ``_gate_word`` and ``_gate_bits``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _place(F.col(key)))
    return keys.groupBy(_word(F.col(key), bits).alias("_gate_word")).agg(
        F.bit_or(bit).alias("_gate_bits")
    )


def through_gate(df: DataFrame, key: str, gate: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Rows of ``df`` whose hash in column ``key`` is set in ``gate``; no shuffle."""
    return mark_gate(df, key, gate, "_gate_open", bits).where("_gate_open").drop("_gate_open")


def mark_gate(
    df: DataFrame, key: str, gate: DataFrame, mark: str, bits: int = DEFAULT_BITS
) -> DataFrame:
    """``df`` with a boolean column ``mark``: whether the hash in ``key`` is set in ``gate``."""
    is_set = F.coalesce(F.getbit("_gate_bits", _place(F.col(key))) == 1, F.lit(False))
    return (
        df.join(F.broadcast(gate), _word(F.col(key), bits) == F.col("_gate_word"), "left")
        .withColumn(mark, is_set)
        .drop("_gate_word", "_gate_bits")
    )


def without_ids(df: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``df`` without the rows whose id is in ``dropped``, a stored one-column table.

    Rows that the gate rules out stay where they are; only the others are joined with ``dropped``.
    Rows with a null id stay.
    """
    dropped = dropped.toDF("_dropped").where("_dropped IS NOT NULL")
    gate = build_gate(dropped.select(F.xxhash64("_dropped").alias("_key")), "_key")
    marked = mark_gate(df.withColumn("_key", F.xxhash64(id_col)), "_key", gate, "_suspect").drop("_key")
    suspects = marked.where("_suspect").join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
    return marked.where("NOT _suspect").unionByName(suspects).drop("_suspect")

"""Reproducible shuffle into shards: a Feistel permutation over global row numbers.

Every row gets a number from 0 to n - 1 that depends only on the table's contents. A keyed
permutation of those numbers gives the row's place in the shuffled order, from which shard and
slot follow by division. Nothing is sorted globally, and where a row number went can be
computed without looking at the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.columns import without

ROUNDS = 6
BUCKETS = 4096


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def permute(number: Column, rows: Column, cols: Column, seed: int) -> Column:
    """A keyed one-to-one mapping of the numbers below ``rows * cols`` onto themselves.

    An alternating Feistel network: the number is split into a row and a column, and each
    round shifts one of the two by a hash of the other.
    """
    def one_round(at: Column, i: Column) -> Column:
        by_col = F.pmod(at.r + F.pmod(F.xxhash64(at.c, i, F.lit(seed)), rows), rows)
        by_row = F.pmod(at.c + F.pmod(F.xxhash64(at.r, i, F.lit(seed)), cols), cols)
        odd = i % 2 == 1
        return F.struct(F.when(odd, by_col).otherwise(at.r).alias("r"),
                        F.when(odd, at.c).otherwise(by_row).alias("c"))

    start = F.struct(_div(number, cols).alias("r"), (number % cols).alias("c"))
    steps = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(steps, start, one_round, lambda at: at.r * cols + at.c)


def number_rows(df: DataFrame, order_by: list[str]) -> DataFrame:
    """``df`` with ``row_number`` (0 to n - 1, no gaps) and ``total`` (n).

    Rows are hashed into buckets, numbered inside their bucket in the order of ``order_by``,
    and shifted by the sizes of the buckets before. Only the bucket sizes (at most ``BUCKETS``
    rows, broadcast) are seen together.
    """
    bucket = F.pmod(F.xxhash64(*order_by), F.lit(BUCKETS))
    df = df.withColumn("_bucket", bucket)
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(F.col("_bucket").alias("_b")).agg(F.count("*").alias("_n"))
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(Window.partitionBy()).alias("total"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    return (df.withColumn("_inside", inside)
            .join(F.broadcast(offsets), F.col("_bucket") == F.col("_b"))
            .withColumn("row_number", F.col("_offset") + F.col("_inside") - 1)
            .drop("_bucket", "_b", "_n", "_offset", "_inside"))


def assign_shards(df: DataFrame, shards: int, order_by: list[str], seed: int = 1) -> DataFrame:
    """``df`` with ``row_number``, ``position``, ``shard`` and ``slot``.

    Shard sizes differ by one row at most and the slots of a shard run from 0 without gaps.
    ``order_by`` names the columns that tell rows apart; rows equal in all of them are
    interchangeable. Nulls are ordinary values there. Input columns named like the added ones
    are replaced. An empty table gives an empty result.

    The permutation works on a grid of about sqrt(n) by sqrt(n) cells that is slightly larger
    than n. A row that lands on a surplus cell is permuted again until it leaves them; with
    about sqrt(n) surplus cells that happens to one row in sqrt(n), and never more often than
    there are surplus cells.
    """
    df = number_rows(without(df, "row_number", "total", "position", "shard", "slot"), order_by)
    df = df.withColumn("_rows", F.ceil(F.sqrt("total")))
    df = df.withColumn("_cols", _div(F.col("total") + F.col("_rows") - 1, F.col("_rows")))
    total, rows, cols = F.col("total"), F.col("_rows"), F.col("_cols")
    df = df.withColumn("_first", permute(F.col("row_number"), rows, cols, seed))
    walked = F.aggregate(
        F.sequence(F.lit(1).cast("long"), rows * cols - total), F.col("_first"),
        lambda at, _: F.when(at >= total, permute(at, rows, cols, seed)).otherwise(at))
    df = df.withColumn("position", F.when(F.col("_first") < total, F.col("_first")).otherwise(walked))
    return (df.withColumn("shard", (F.col("position") % shards).cast("int"))
            .withColumn("slot", _div(F.col("position"), F.lit(shards).cast("long")))
            .drop("total", "_rows", "_cols", "_first"))

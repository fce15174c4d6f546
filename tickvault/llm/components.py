"""Connected components over an edge table of any size, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node of ``edges`` with the smallest node it is connected to: ``node``, ``root``.

    Alternating star contraction: every node links its larger neighbours, then its smaller
    ones, to the smallest node around it, until nothing changes. The number of passes grows
    with the logarithm of the longest chain. Passes are written to the shared checkpoint
    folder, so a lost executor does not lose them. Nodes without an edge are not returned.
    """
    checkpoint_root(edges.sparkSession)
    a_, b_ = F.col(a), F.col(b)
    links = (edges.where(a_ != b_)
             .select(F.greatest(a_, b_).alias("u"), F.least(a_, b_).alias("v")).distinct().checkpoint())
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy(F.col("u").alias("c")).agg(F.min("v").alias("m"))
        smallest = smallest.select("c", F.least("c", "m").alias("m"))
        large = (both.join(smallest, F.col("u") == F.col("c")).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lower = large.groupBy(F.col("u").alias("c")).agg(F.min("v").alias("m"))
        small = large.join(lower, F.col("u") == F.col("c"))
        links = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lower.select("c", "m")).distinct().checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select("v", "v").distinct())

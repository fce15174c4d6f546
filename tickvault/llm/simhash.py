"""Near duplicates by SimHash fingerprints, linked through vantage-point trees.

Documents are reduced to distinct 64-bit fingerprints first, so copies cost nothing later. Trees
over bounded samples cut the fingerprints into shards that overlap at their borders
(see ``vantage_tree``); each shard is searched exactly by one task. Connected components over
the links give every document its group.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.columns import without
from tickvault.llm.components import connected_components
from tickvault.llm.keygate import without_ids
from tickvault.llm.vantage_tree import build, close_links, route
from tickvault.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints that the tree over shards is fitted on, at most.
TREE_SAMPLE = 50_000
#: Sampled fingerprints that a leaf of a tree needs at least.
LEAF_SAMPLE = 32
#: Fingerprints that one task searches at most; a larger shard is divided again.
SHARD_ROWS = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingle hashes.

    Words are split at ASCII white space after lower-casing A to Z. Shingles repeat as often
    as they occur. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    ends = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], SEED) for i, j in zip(starts, ends)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        block = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``simhash`` (the 64 bits as a signed long)."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return without(docs, "simhash").withColumn("simhash", simhash(F.col(text_col)))


def _neighbour_links(prints: DataFrame) -> DataFrame:
    """Links between fingerprints at most 2 bits apart, however many lie close together.

    Two of them are that close exactly if they share a key among themselves and their 64
    one-bit neighbours. A key has at most 65 holders, and each is linked to the smallest.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(v) for v in (1 << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()])
    keys = prints.select("fp", F.explode(F.transform(flips, lambda x: F.col("fp").bitwiseXOR(x))).alias("key"))
    held = keys.groupBy("key").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1")
    return held.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a != b")


def _sampled(share: float, salt: int) -> Column:
    """True for about ``share`` of the fingerprints, always the same ones."""
    return F.pmod(F.xxhash64("fp", F.lit(salt)), F.lit(1 << 30)) < int(share * (1 << 30))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``fp``) at most
    ``max_bits`` apart.

    A tree over a sample cuts the fingerprints into shards. A shard of more than ``SHARD_ROWS`` is
    cut again by a tree of its own, until every shard is small enough for one task or can't be
    divided, because its fingerprints lie too close together. Those are linked through their
    one-bit neighbours.
    """
    spark = prints.sparkSession
    total = max(prints.count(), 1)
    sample = prints.where(_sampled(TREE_SAMPLE / total, 0)).toPandas().fp.to_numpy(np.int64).view(np.uint64)
    # Trees by shard, each with the number of its first leaf.
    trees = {0: (build(sample, max_bits, max(LEAF_SAMPLE, len(sample) * (SHARD_ROWS // 4) // total)), 0)}
    rows, links, level = prints.select("fp", F.lit(0).cast("long").alias("shard")), [], 0

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        found = close_links(shard.fp.to_numpy(np.int64).view(np.uint64), max_bits).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    while trees:
        level += 1
        rows = rows.mapInPandas(_router(spark.sparkContext.broadcast(trees), max_bits), "fp long, shard long").checkpoint()
        sizes = rows.groupBy(F.col("shard").alias("s")).agg(F.count("*").alias("n"))
        sized = rows.join(sizes, F.col("shard") == F.col("s"))
        links.append(sized.where(F.col("n") <= SHARD_ROWS).select("fp", "shard")
                     .groupBy("shard").applyInPandas(search, "a long, b long"))
        crowded = sized.where(F.col("n") > SHARD_ROWS)
        # A quarter of SHARD_ROWS then has about as many sampled fingerprints as a leaf needs.
        fitted = (crowded.where(_sampled(4 * LEAF_SAMPLE / SHARD_ROWS, level)).select("fp", "shard").groupBy("shard")
                  .applyInPandas(_fit(max_bits, LEAF_SAMPLE), "shard long, tree binary, leaves long").toPandas())
        divisible = fitted[fitted.leaves > 1]
        starts = divisible.leaves.cumsum() - divisible.leaves
        trees = {s: (pickle.loads(t), first) for s, t, first in zip(divisible.shard, divisible.tree, starts)}
        divided = F.col("shard").isin([int(s) for s in trees])
        whole = crowded.where(~divided).select("fp", "shard")
        links.append(_neighbour_links(whole.select("fp").distinct()) if max_bits == 2
                     else whole.groupBy("shard").applyInPandas(search, "a long, b long"))
        rows = crowded.where(divided).select("fp", "shard")
    return reduce(DataFrame.union, links)


def _router(trees, max_bits: int):
    """Send every fingerprint to the leaves of its shard's tree that it belongs to."""
    def to_shards(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard, rows in part.groupby("shard"):
                nodes, first = trees.value[shard]
                points = rows.fp.to_numpy(np.int64)
                at, leaf = route(points.view(np.uint64), nodes, max_bits)
                yield pd.DataFrame({"fp": points[at], "shard": first + leaf})

    return to_shards


def _fit(max_bits: int, leaf_sample: int):
    """Fit a tree on the sample of one shard."""
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        points = sample.fp.to_numpy(np.int64).view(np.uint64)
        nodes = build(points, max_bits, leaf_sample)
        return pd.DataFrame({"shard": sample.shard[:1], "tree": [pickle.dumps(nodes)], "leaves": [len(nodes) + 1]})

    return fit


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col``, ``simhash`` and ``component_id`` for every row of ``docs``.

    Fingerprints at most ``max_bits`` apart are linked, and ``component_id`` is the smallest id
    reachable over links, the row's own included. Texts without words share fingerprint 0 and
    are linked like any others. A null id gets the smallest id of its group, or null. Rows that
    repeat an id are judged one by one. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprint(docs.select(id_col, text_col), text_col, shingle_words)
    rows = rows.select(id_col, "simhash").checkpoint()
    prints = rows.groupBy(F.col("simhash").alias("fp")).agg(F.min(id_col).alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(prints, max_bits))
    rooted = prints.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy(F.col("root").alias("r")).agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, F.col("root") == F.col("r")).select("fp", "component_id")
    return rows.join(groups, F.col("simhash") == F.col("fp"), "left").select(id_col, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; rows with a null
    id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    return without_ids(docs, id_col, groups.where(F.col(id_col) != F.col("component_id")).select(id_col).checkpoint())

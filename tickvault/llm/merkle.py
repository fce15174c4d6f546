"""A Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it.

Rows are leaves. In each group, in a given order, runs of ``FANOUT`` neighbours become their
parent, level by level, until one node is left: the group's subroot. The subroots, ordered by
group, are folded in the same way into the root. A parent is hashed by a slot pivot: conditional
aggregates spread its children into one column per slot, all columns together give the parent's
digest, and all but a child's own column are that child's siblings.

One shuffle folds ``LEVELS`` levels, over blocks of ``FANOUT ** LEVELS`` neighbours, so a group of
any size is spread over many tasks. Only the blocks' nodes go on to the next shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.columns import without
from tickvault.session import checkpoint_root

FANOUT = 3
LEVELS = 6

_PROOF_TYPE = "array<struct<before:string,after:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256, as lowercase hex, of the values one after the other: ``-`` for null, else the
    value's UTF-8 length, a colon and the value as text."""
    def framed(value):
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(v) for v in values]), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest leads to with the siblings in ``proof``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings in ``proof``, from the leaf's up to the root's."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b).cast("long"))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Add ``number``, the node's place in its group by ``rank`` (from 0), and the group's ``size``.

    The nodes are cut into ranges of about equal size. Each is numbered by itself and shifted by
    the group's nodes in the ranges before. The ranges are written to the shared checkpoint
    folder, since a repeated cut could fall elsewhere.
    """
    ranges = nodes.repartitionByRange("grp", "rank").withColumn("part", F.spark_partition_id()).checkpoint()
    by_part = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("grp", "part").agg(F.count("*").alias("n"))
    sizes = sizes.select("grp", "part", F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("earlier"),
                         F.sum("n").over(Window.partitionBy("grp")).alias("size"))
    inside = F.row_number().over(Window.partitionBy("grp", "part").orderBy("rank"))
    return (ranges.withColumn("inside", inside).join(sizes, ["grp", "part"])
            .withColumn("number", F.col("earlier") + F.col("inside") - 1).drop("part", "inside", "earlier"))


def _fold(nodes: DataFrame) -> DataFrame:
    """Fold each block of neighbours: ``node`` becomes the block's, ``proof`` the way to it."""
    number = F.col("number")
    folded = (nodes.withColumns({"block": _div(number, FANOUT ** LEVELS), "proof": F.array().cast(_PROOF_TYPE)})
              .repartition("grp", "block"))
    for level in range(LEVELS):
        run = Window.partitionBy("grp", "block", _div(number, FANOUT ** (level + 1)))
        own = _div(number, FANOUT ** level) % FANOUT
        slots = [f"slot{s}" for s in range(FANOUT)]
        folded = folded.withColumns({
            slot: F.coalesce(F.max(F.when(own == s, F.col("node"))).over(run), F.lit(""))
            for s, slot in enumerate(slots)})
        before = F.concat(*[F.when(own > s, F.col(slot)).otherwise("") for s, slot in enumerate(slots)])
        after = F.concat(*[F.when(own < s, F.col(slot)).otherwise("") for s, slot in enumerate(slots)])
        # A group that is down to one node is not folded any further.
        several = F.col("size") > FANOUT ** level
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        folded = folded.withColumns({
            "proof": F.when(several, F.concat("proof", step)).otherwise(F.col("proof")),
            "node": F.when(several, F.sha2(F.concat(*slots), 256)).otherwise(F.col("node")),
        }).drop(*slots)
    return folded


def _prove(nodes: DataFrame, go_on: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the ``proof`` up to the root, the ``subroot`` and the ``root``.

    ``go_on`` receives the groups' last nodes and returns them with those three columns.
    """
    folded = _fold(nodes)
    size = F.ceil(F.max("size") / FANOUT ** LEVELS)
    blocks = (folded.groupBy("grp", "block").agg(F.max("node").alias("node"), size.alias("size"))
              .withColumnRenamed("block", "number").checkpoint())
    several = (blocks.agg(F.max("size")).first()[0] or 0) > 1
    above = _prove(blocks, go_on) if several else go_on(blocks)
    above = above.select("grp", F.col("number").alias("block"), F.col("proof").alias("rest"), "subroot", "root")
    return (folded.join(above, ["grp", "block"])
            .withColumn("proof", F.concat("proof", "rest")).drop("block", "rest", "node"))


def _top_tree(subroots: DataFrame) -> DataFrame:
    """Fold the groups' subroots, in the order of the groups."""
    leaves = subroots.select(F.lit("").alias("grp"), F.struct(F.col("grp").alias("of")).alias("rank"), "node",
                             F.col("node").alias("subroot"))
    root = lambda last: last.select("grp", "number", F.array().cast(_PROOF_TYPE).alias("proof"),
                                    F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    proven = _prove(_numbered(leaves).withColumnRenamed("subroot", "own"), root)
    return proven.select(F.col("rank.of").alias("grp"), F.lit(0).cast("long").alias("number"), "proof",
                         F.col("own").alias("subroot"), "root")


def build_manifest(rows: DataFrame, group: str, order_by: list[str], leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof`` (see :func:`fold_proof`).

    ``leaf`` names the column with each row's digest (see :func:`row_digest`). Pass only the
    columns to keep: they are shuffled. Groups are ordered bytewise, with null first, and a null
    group is a group like any other. Rows of a group are ordered by ``order_by``, nulls first;
    rows tied there are ordered by their digest, and equal rows are interchangeable. Input columns
    named like the added ones are replaced. An empty table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    rows = without(rows, "subroot", "root", "proof")
    # "=" before every name keeps the null group apart from, and before, the empty name.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rank = F.struct(*[F.col(c).alias(f"by{i}") for i, c in enumerate([*order_by, leaf])])
    leaves = rows.select(key.alias("grp"), rank.alias("rank"), F.col(leaf).alias("node"),
                         F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    # The cut into ranges reads its input twice; the digests are computed once.
    proven = _prove(_numbered(leaves.checkpoint()), _top_tree)
    return proven.select("row.*", "subroot", "root", "proof")

"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step looks only at rows that still share the previous step's key with another row. The
steps hand over a bit table of fixed size (see ``keygate``), so no text is ever shuffled to
find the groups and a group that holds a third of all rows is counted map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.columns import lower_ascii, text_or_empty, without
from tickvault.llm.keygate import build_gate, mark_gate, through_gate

PREFIX_CHARS = 64
#: Texts whose prefix more rows than this share are looked up in ``SPREAD`` parts, so that a
#: group that holds a third of all rows is not read by one task.
CROWD_ROWS = 512
SPREAD = 32


def _shared(keys: DataFrame, key: str) -> DataFrame:
    """The keys that more than one row holds."""
    return keys.groupBy(key).count().where("count > 1")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A to Z; null equals the empty text. The
    row with the largest id of a group is kept. Rows that repeat an id and its text share one
    decision and count in ``group_size``. A null id is kept only if no equal row has an id.
    Input columns named like the added ones are replaced. An empty table gives an empty result.
    """
    docs = without(docs, "keep_id", "group_size", "kept")
    text = text_or_empty(text_col)
    sized = docs.withColumn("_length", F.xxhash64(F.octet_length(text)))
    lengths = build_gate(_shared(sized.select("_length"), "_length"), "_length")

    prefix = F.xxhash64(F.octet_length(text), lower_ascii(F.substring(text, 1, PREFIX_CHARS)))
    same_length = through_gate(sized, "_length", lengths).select(prefix.alias("_prefix"))
    # One bit table answers both whether a prefix is shared and, under a second key, by a crowd.
    crowd = F.xxhash64("_prefix")
    marks = F.array_compact(F.array("_prefix", F.when(F.col("count") > CROWD_ROWS, crowd)))
    prefixes = build_gate(_shared(same_length, "_prefix").select(F.explode(marks).alias("_mark")), "_mark")

    full = F.when(F.col("_candidate"), F.sha2(lower_ascii(text), 256))
    hashed = mark_gate(docs.withColumn("_prefix", prefix), "_prefix", prefixes, "_candidate")
    hashed = mark_gate(hashed.withColumn("_crowd", crowd), "_crowd", prefixes, "_crowded")
    hashed = hashed.withColumn("_full", full).drop("_prefix", "_crowd", "_candidate")
    parts = F.sequence(F.lit(0), F.when(F.col("_crowded"), SPREAD - 1).otherwise(0))
    groups = (
        hashed.where("_full is not null")
        .groupBy(F.col("_full").alias("_group"), "_crowded")
        .agg(F.max(id_col).alias("_keep"), F.count("*").alias("_size"))
        .where("_size > 1")
        .select("_group", "_keep", "_size", F.explode(parts).alias("_group_part"))
    )
    part = F.when(F.col("_crowded"), F.pmod(F.xxhash64(id_col), F.lit(SPREAD))).otherwise(0).cast("int")
    # A row without candidates looks for its own id, which spreads such rows over all tasks.
    own = F.concat(F.lit("id "), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    found = hashed.withColumn("_full", F.coalesce("_full", own)).withColumn("_part", part).join(
        groups, (F.col("_full") == F.col("_group")) & (F.col("_part") == F.col("_group_part")), "left"
    )
    keep = F.when(F.col("_group").isNull(), F.col(id_col)).otherwise(F.col("_keep"))
    return (
        found.withColumn("keep_id", keep)
        .withColumn("group_size", F.coalesce("_size", F.lit(1)).cast("long"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .drop("_full", "_crowded", "_part", "_group", "_keep", "_size", "_group_part")
    )

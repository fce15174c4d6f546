"""Benchmark passages in documents, found with spaced seeds and verified word by word.

A spaced seed is a fixed mask laid over consecutive words: the words under a 1 are hashed, the
others are ignored. A passage with replaced words therefore still shares a seed with the
original. Seeds of the benchmark and of the documents are joined; every hit fixes how the two
texts line up, and the aligned words are then compared one by one. A document that quotes only
a passage of an item holds it too, and words inserted into a copy or left out of it don't hide it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.columns import text_or_empty
from tickvault.llm.keygate import build_gate, through_gate, without_ids
from tickvault.session import checkpoint_root

#: Word offsets that count, by the number of words from which an item uses them; the offsets left
#: out are ignored. Short items have fewer words between two replaced ones, so their masks are shorter.
SEED_MASKS = {1: ((0,),), 2: ((0, 1),), 6: ((0, 1, 2),), 16: ((0, 1, 3, 4, 5), (0, 1, 2, 4, 6))}
MIN_OVERLAP = 0.8
#: So many consecutive words of an item count as a leak by themselves.
PASSAGE_WORDS = 13
#: An item shorter than such a passage is ordinary speech if more than this share of all documents holds it.
COMMON_SHARE = 0.05
#: How many places further on or back a word is looked for, after words were inserted or left out.
MAX_DRIFT = 2


def word_hashes(text_col: str) -> Column:
    """One 64-bit hash per word. Words are lower-cased runs of letters and digits; every ASCII
    character that is neither separates them."""
    words = F.split(F.lower(text_or_empty(text_col)), r"[\x00-/:-@\[-`{-\x7F]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _least_words(words: Column) -> Column:
    """The key of ``SEED_MASKS`` whose masks an item of these words uses; null without words."""
    return reduce(lambda shorter, n: F.when(F.size(words) >= n, n).otherwise(shorter), sorted(SEED_MASKS), F.lit(None))


def _seed_rows(texts: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """``key`` with ``_seed`` and ``_at`` (word position), one row per place where a mask that
    ``sizes`` names fits. Each place first becomes a row with the words that follow it, because
    hashing columns is several times faster than hashing inside an array function."""
    masks = {10 * size + n: mask for size in sizes for n, mask in enumerate(SEED_MASKS[size])}
    words, reach = F.col("_words"), 1 + max(map(max, masks.values()))
    following = F.arrays_zip(*[F.slice(words, k + 1, F.size(words)).alias(f"w{k}") for k in range(reach)])
    places = texts.select(key, F.posexplode(following).alias("_at", "_next"))
    word = [F.col(f"_next.w{k}") for k in range(reach)]
    seeds = [F.when(word[max(mask)].isNotNull(), F.xxhash64(F.lit(number), *[word[k] for k in mask]))
             for number, mask in masks.items()]
    return places.select(key, "_at", F.explode(F.array(*seeds)).alias("_seed")).where("_seed IS NOT NULL")


def _is_found(i: Column) -> Column:
    """Whether the document holds the item's word ``i`` at its place, or up to ``MAX_DRIFT``
    words off as one of three words in a row."""
    def same(step: int, drift: int = 0) -> Column:
        return F.get("_doc_words", F.col("_shift") + i + (step + drift)) == F.get("_words", i + step)

    def in_a_row(drift: int) -> Column:
        before, after = same(-1, drift), same(1, drift)
        return same(0, drift) & ((after & (before | same(2, drift))) | (before & same(-2, drift)))

    return reduce(Column.__or__, [in_a_row(d) for d in range(-MAX_DRIFT, MAX_DRIFT + 1) if d], same(0))


def _leaked_share(min_overlap: float) -> Column:
    """The share of the item's words that are found, or null where neither the whole item nor a
    passage of it reaches ``min_overlap``."""
    n = F.size("_words")
    enough = math.ceil(min_overlap * PASSAGE_WORDS - 1e-9)

    def judge(found: Column) -> Column:
        passage = F.exists(F.sequence(F.lit(0), F.size(found)),
                           lambda k: F.get(found, k + (enough - 1)) - F.get(found, k) < PASSAGE_WORDS)
        share = F.size(found) / n
        return F.when((share >= min_overlap) | passage, share)

    # As the only element of an array, the found places are worked out once for all uses in judge.
    return F.get(F.transform(F.array(F.filter(F.sequence(F.lit(0), n - 1), _is_found)), judge), F.lit(0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
               min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Documents that hold a benchmark item or a passage of one: the id, ``n_items``, ``item``
    (the id of the best match, the smallest on ties) and ``overlap``.

    ``overlap`` is the share of an item's words found at their place in the document, give or take
    ``MAX_DRIFT`` words. It is a leak if at least ``min_overlap`` of the whole item is found, or of
    any ``PASSAGE_WORDS`` consecutive words of it. Null texts are empty and match nothing. Rows
    that repeat an id are judged together. Clean documents are not returned.

    At the default overlap, items of any length keep a seed wherever their replaced words stand.
    An item of a few words is also found where it is ordinary speech; :func:`drop_leaks` tells
    the two apart.
    """
    best = F.max(F.struct("_overlap", (-F.col("_item")).alias("_item")))
    return (_held_items(docs, benchmark, id_col, text_col, item_id, item_text, min_overlap)
            .groupBy("_doc").agg(F.count("*").alias("n_items"), best.alias("_best"))
            .select(F.col("_doc").alias(id_col), "n_items", (-F.col("_best._item")).alias("item"),
                    F.col("_best._overlap").alias("overlap")))


def _held_items(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_id: str = "item_id",
                item_text: str = "text", min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """``_doc``, ``_item`` and ``_overlap`` for every item that a document holds.

    The hits are written to the shared checkpoint folder, because two later steps read them.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item_id).alias("_item"), word_hashes(item_text).alias("_words"))
    texts = docs.select(F.col(id_col).alias("_doc"), word_hashes(text_col).alias("_words"))
    items_by_size = items.withColumn("_size", _least_words(F.col("_words"))).where("_size IS NOT NULL")
    sizes = sorted(r["_size"] for r in items_by_size.select("_size").distinct().collect()) or [max(SEED_MASKS)]
    item_seeds = reduce(DataFrame.unionByName, [
        _seed_rows(items_by_size.where(F.col("_size") == size), "_item", [size]) for size in sizes
    ]).withColumnsRenamed({"_at": "_item_at", "_seed": "_item_seed"})
    hits = through_gate(_seed_rows(texts, "_doc", sizes), "_seed", build_gate(item_seeds, "_item_seed"))
    lined_up = (hits.join(item_seeds, F.col("_seed") == F.col("_item_seed"))
                .select("_doc", "_item", (F.col("_at") - F.col("_item_at")).alias("_shift")).distinct().checkpoint())

    # Only documents with a hit send their words to the comparison.
    keyed = texts.withColumn("_key", F.xxhash64("_doc"))
    hit_docs = build_gate(lined_up.select(F.xxhash64("_doc").alias("_key")), "_key")
    suspects = through_gate(keyed, "_key", hit_docs).select(
        F.col("_doc").alias("_text_doc"), F.col("_words").alias("_doc_words"))
    compared = (lined_up
                .join(items.select(F.col("_item").alias("_text_item"), "_words"),
                      F.col("_item").eqNullSafe(F.col("_text_item")))
                .join(suspects, F.col("_doc").eqNullSafe(F.col("_text_doc"))))
    leaks = compared.select("_doc", "_item", _leaked_share(min_overlap).alias("_overlap")).where("_overlap IS NOT NULL")
    return leaks.groupBy("_doc", "_item").agg(F.max("_overlap").alias("_overlap"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", common_share: float = COMMON_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null id stay.

    An item of fewer than ``PASSAGE_WORDS`` words that more than ``common_share`` of all documents
    hold is ordinary speech, not a leak, and drops none of them.
    """
    held = _held_items(docs, benchmark, id_col, text_col).checkpoint()
    short = (benchmark.groupBy(F.col("item_id").alias("_short"))
             .agg(F.max(F.size(word_hashes("text"))).alias("_n")).where(F.col("_n") < PASSAGE_WORDS))
    spread = held.groupBy(F.col("_item").alias("_common")).agg(F.count("*").alias("_docs"))
    common = (spread.where(F.col("_docs") > common_share * docs.count())
              .join(short, F.col("_common").eqNullSafe(F.col("_short")), "left_semi").select("_common"))
    leaked = held.join(common, F.col("_item").eqNullSafe(F.col("_common")), "left_anti").select("_doc").distinct()
    return without_ids(docs, id_col, leaked)

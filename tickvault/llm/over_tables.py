"""The text operations run over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import (byte_bpe, chat_format, decontaminate, exact_dedup, hard_negatives, merkle, neighbours,
                           personal_data, quality, sharding, simhash, toxicity, url_filter)
from tickvault.llm.columns import lower_ascii, text_or_empty
from tickvault.llm.training import in_fold

VOCABULARY = "byte_bpe_50k.tiktoken"
SHARDS = 24
#: The site policy: what is allowed or blocked whatever the classifier says.
URL_RULES = (
    url_filter.Rule.parse("allow", "org/"),
    url_filter.Rule.parse("block", "example.org/es/"),
    url_filter.Rule.parse("block", "example.org/en/1"),
    url_filter.Rule.parse("allow", "com/fr/"),
    url_filter.Rule.parse("block", "com/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> byte_bpe.ByteBpe:
    """The tokenizer's vocabulary from ``folder``, by default the one named by TOKENIZER_DIR."""
    return byte_bpe.ByteBpe.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def judged_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    model = url_filter.train_url_model(labelled)
    judged = url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, model)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the strict spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_span_model(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
                        F.sha2(personal_data.written("base_spans"), 256).alias("base_sha256"),
                        personal_data.written("spans").alias("spans"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and a digest of its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(lower_ascii(text_or_empty("text")), 256))
    return exact_dedup.mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out from training."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), in_fold("doc_id", 5, 0)
    model = quality.train_quality_model(docs, table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation's digests, read back from its training text."""
    return chat_format.read_back(chat_format.format_conversations(turns.select("conv_id", "turn", "role", "text")))


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens and digests of its ids and of the decoded bytes."""
    bpe = vocabulary()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, bpe).select("doc_id", "token_ids")
    return byte_bpe.token_digests(encoded, bpe).drop("token_ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the ids is held out from training."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), in_fold("doc_id", 4, 2)
    model = toxicity.train_toxicity_model(docs, table(spark, folder, "labels"), usable=~held_out)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the best match."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle into shards of equal counts."""
    text = text_or_empty("text")
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and its nearest vectors of the same label."""
    return hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def checked_documents(docs: DataFrame) -> DataFrame:
    """Every document's place in the manifest, and whether ``received_text`` still leads to the root."""
    recorded = ("doc_id", "source", "lang", "n_chars")
    rows = docs.select("doc_id", "source", merkle.row_digest(*recorded, "text").alias("leaf"),
                       merkle.row_digest(*recorded, "received_text").alias("received"))
    proven = merkle.build_manifest(rows, "source", ["doc_id"])
    folded = proven.withColumn("folded_root", merkle.fold_proof("received", "proof"))
    return folded.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest("proof").alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)

"""From raw documents to tokens: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``sf_dir`` is the folder of
the side tables (``labels``, ``benchmark``). All stages but the last keep the columns of
``documents``. ``run`` writes each stage's result to the shared folder that
``spark.checkpoint.dir`` names and hands the written table on, so a lost executor costs at most
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.llm import byte_bpe, decontaminate, exact_dedup, quality, simhash
from tickvault.llm.over_tables import table, vocabulary
from tickvault.session import fresh_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train_quality_model(docs, table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.mark_duplicates(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, table(spark, sf_dir, "benchmark")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with digests that show they decode to its text."""
    bpe = vocabulary()
    encoded = byte_bpe.encode_texts(docs, bpe).select("doc_id", "token_ids")
    return byte_bpe.token_digests(encoded, bpe)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    folder = fresh_work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

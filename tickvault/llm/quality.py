"""Text quality: logistic regression on hashed word n-grams, trained with FTRL-proximal.

Words and runs of symbols are tokens. A token that repeats the one before it is written as a
ditto mark, so the n-grams show repetition whatever the word is. A document's features are the
relative frequencies of its hashed one- and two-token sequences, and its score is the sparse
dot product of these with the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.columns import without
from tickvault.llm.training import bounded_sample, texts_of

BUCKETS = 1 << 18
#: Labelled documents that the model is trained on, at most.
TRAIN_ROWS = 4000
THRESHOLD = 0.3
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_DITTO = np.uint32(1)
_SCALE = 20.0


class _Hashes(dict):
    """Token hashes, kept for tokens seen before; emptied when it grows too large."""

    def __missing__(self, token: str) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


def ngram_buckets(text: str | None, hashes: dict | None = None) -> np.ndarray:
    """The bucket of every one- and two-token sequence of a text, repeats included."""
    hashes = _Hashes() if hashes is None else hashes
    tokens = _TOKEN.findall((text or "").lower())
    ids = np.fromiter(map(hashes.__getitem__, tokens), np.uint32, len(tokens))
    ids[1:][ids[1:] == ids[:-1]] = _DITTO
    pairs = (ids[:-1] * np.uint32(0x9E3779B1)) ^ (ids[1:] * np.uint32(0x85EBCA6B))
    both = np.concatenate([ids * np.uint32(0xC2B2AE35), pairs])
    return (both >> np.uint32(14)).astype(np.int32)


def packed(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending buckets and their counts as compressed bytes, a fraction of their size as arrays."""
    steps = np.diff(buckets, prepend=0)
    return zlib.compress(np.concatenate([steps, counts]).astype(np.int32).tobytes(), 1)


def unpacked(found: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets and relative frequencies of a ``packed`` text."""
    steps, counts = np.frombuffer(zlib.decompress(found), np.int32).reshape(2, -1)
    return np.cumsum(steps, dtype=np.int32), (counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None, hashes: dict | None = None) -> float:
        """The probability that a text is good; the empty text scores by the bias alone."""
        at = ngram_buckets(text, hashes)
        z = self.bias + (_SCALE * self.weights[at].mean() if len(at) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, alpha: float = 0.3,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 7) -> QualityModel:
    """Follow-the-regularised-leader over ``(buckets, frequencies, label)`` examples.

    The last weight is the bias. Without examples the model scores everything 0.5.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            at, x, label = examples[k]
            at, x = np.append(at, BUCKETS), np.append(x.astype(np.float64) * _SCALE, 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(BUCKETS + 1))
    return QualityModel(w[:BUCKETS].astype(np.float32), float(w[BUCKETS]))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality",
                        max_rows: int = TRAIN_ROWS) -> QualityModel:
    """A model from the labelled documents: ``labels`` holds ids and a 0 or 1.

    At most ``max_rows`` labelled documents are used; their features, not their texts, come to
    the driver. Null ids and labels are ignored.
    """
    sample = bounded_sample(labels.select(id_col, F.col(label_col).cast("int").alias("label"))
                            .dropna().dropDuplicates([id_col]), id_col, max_rows)

    def featurise(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [packed(*np.unique(ngram_buckets(t), return_counts=True)) for t in part[text_col]]
            yield pd.DataFrame({"id": part[id_col], "label": part.label, "found": found})

    rows = texts_of(docs, sample, id_col, text_col).mapInPandas(
        featurise, "id long, label int, found binary").toPandas()
    rows = rows.sort_values("id", kind="stable")
    return train_ftrl([(*unpacked(found), int(label)) for found, label in zip(rows.found, rows.label)])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``threshold`` on). Null texts score like empty ones; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _Hashes()
        for texts in parts:
            yield pd.Series([shared.value.score(t, hashes) for t in texts], dtype="float64")

    scored = without(docs, "score", "predicted").withColumn("score", score(F.col(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

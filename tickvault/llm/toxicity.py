"""Toxicity by non-negative positive-unlabelled learning.

The classifier is trained from confirmed toxic examples and unlabelled text; no text needs to
be confirmed as clean. The unlabelled risk is corrected by the share of toxic text in it (the
class prior), and the corrected part is kept from going below zero, which would mean fitting
noise. Features are whole words and word beginnings, so inflected forms count together.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.columns import without
from tickvault.llm.training import bounded_sample, texts_of

#: Training texts of either kind, at most.
TOXIC_ROWS, UNLABELLED_ROWS = 2500, 5000
#: Features that the classifier looks at, at most.
FEATURES = 1024
PREFIXES = (4, 5)
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its first letters."""
    parts = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]
    return tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) for p in parts)


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    weights: dict[int, float]
    bias: float

    def score(self, text: str | None, known: dict[str, tuple[int, ...]] | None = None) -> float:
        """The probability that a text is toxic. ``known`` keeps the features of earlier words."""
        known = {} if known is None else known
        if len(known) > 300_000:
            known.clear()
        found: set[int] = set()
        for word in words_of(text):
            hits = known.get(word)
            if hits is None:
                hits = known[word] = tuple(f for f in word_features(word) if f in self.weights)
            if hits:
                found.update(hits)
        z = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def select_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], limit: int) -> np.ndarray:
    """The features that most exceed their unlabelled frequency among toxic texts, measured in
    standard errors."""
    if not toxic or not unlabelled:
        return np.zeros(0, np.int64)
    names, p = np.unique(np.concatenate(toxic), return_counts=True)
    others, u = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(others, names), len(others) - 1)
    u = np.where(others[at] == names, u[at], 0)
    rate = (p + u) / (len(toxic) + len(unlabelled))
    gap = p / len(toxic) - u / len(unlabelled)
    error = np.sqrt(rate * (1 - rate) * (1 / len(toxic) + 1 / len(unlabelled))) + 1e-9
    z = np.where(p >= 3, gap / error, 0)
    best = np.argsort(-z, kind="stable")[:limit]
    return np.sort(names[best[z[best] > 3]])


def _matrix(rows: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    x = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        x[i, np.flatnonzero(np.isin(features, row, assume_unique=True))] = 1
    return x


def train_nnpu(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
               features: int = FEATURES, steps: int = 250, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk estimate over rows of feature hashes (Adam, full batches).

    With R+ the risk of toxic texts called clean, R- that of the unlabelled texts called toxic
    and r- that of the toxic texts called toxic, the risk is
    ``prior * R+ + max(0, R- - prior * r-)``. When the second part turns negative, the step
    undoes it instead. Without toxic examples the model scores everything by the prior.
    """
    start = float(np.log(prior / (1 - prior)))
    names = select_features(toxic, unlabelled, features)
    if not len(names):
        return ToxicityModel({}, start)
    xp, xu = _matrix(toxic, names), _matrix(unlabelled, names)
    w, m, v = (np.zeros(len(names) + 1) for _ in range(3))
    w[-1] = start
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    slope = lambda x, g: np.append(x.T @ g.astype(np.float32), g.sum()) / len(x)
    for step in range(1, steps + 1):
        zp, zu = xp @ w[:-1] + w[-1], xu @ w[:-1] + w[-1]
        clean_part = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        grad_clean = slope(xu, sigmoid(zu)) - prior * slope(xp, sigmoid(zp))
        grad = prior * slope(xp, sigmoid(zp) - 1) + grad_clean if clean_part >= 0 else -grad_clean
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(names.tolist(), w[:-1].tolist())), float(w[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", usable: Column | None = None,
                         prior: float | None = None) -> ToxicityModel:
    """A model from the rows of ``labels`` marked 1 and from unlabelled documents.

    ``usable`` restricts the ids that training may touch. ``prior`` is the share of toxic
    documents; without it, the share among the usable labels is taken. At most ``TOXIC_ROWS``
    and ``UNLABELLED_ROWS`` documents are used; their feature hashes come to the driver.
    """
    usable = F.lit(True) if usable is None else usable
    marked = labels.where(usable).select(id_col, F.col(label_col).cast("int").alias("label")).dropna()
    if prior is None:
        prior = marked.agg(F.avg("label")).first()[0] or 0.1
    toxic = bounded_sample(marked.where("label = 1").select(id_col).distinct(), id_col, TOXIC_ROWS)
    any_text = bounded_sample(docs.where(usable).select(id_col).dropna().distinct(), id_col, UNLABELLED_ROWS)
    sample = toxic.withColumn("toxic", F.lit(1)).union(any_text.withColumn("toxic", F.lit(0)))

    def featurise(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [np.unique(np.array([f for w in words_of(t) for f in word_features(w)], np.int64)) for t in part[text_col]]
            yield pd.DataFrame({"id": part[id_col], "toxic": part.toxic, "f": [r.astype(np.uint32).tobytes() for r in rows]})

    rows = texts_of(docs, sample, id_col, text_col).mapInPandas(featurise, "id long, toxic int, f binary").toPandas()
    rows = rows.sort_values(["id", "toxic"], kind="stable")
    hashed = lambda part: [np.frombuffer(f, np.uint32).astype(np.int64) for f in part.f]
    return train_nnpu(hashed(rows[rows.toxic == 1]), hashed(rows[rows.toxic == 0]), min(max(prior, 0.001), 0.9))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from
    ``threshold`` on). Null texts score like empty ones; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in parts:
            yield pd.Series([shared.value.score(t, known) for t in texts], dtype="float64")

    scored = without(docs, "score", "predicted").withColumn("score", score(F.col(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

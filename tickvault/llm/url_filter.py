"""URL filter: policy rules first, then logistic regression on hashed character n-grams.

The host and the path of a URL are cut into overlapping character sequences and hashed apart
from each other. The model is small, is trained from a small labelled table of URLs, and judges
the URLs that no rule covers.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.columns import lower_ascii, without

BUCKETS = 1 << 16
GRAMS = (3, 4, 5)
#: Labelled URLs used for training, at most.
TRAIN_ROWS = 20_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, text: str) -> Rule:
        """A rule written like ``example.org/en/``."""
        host, slash, path = text.partition("/")
        return cls(verdict, host.lower(), slash + path)

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def url_grams(host: str, path: str) -> np.ndarray:
    """The distinct hashed character n-grams of host and path."""
    found = {f"{part}{text[i:i + n]}" for part, text in (("h", f"^{host}$"), ("p", f"^{path}$"))
             for n in GRAMS for i in range(len(text) - n + 1)}
    return np.array(sorted({zlib.crc32(g.encode("utf-8", "surrogatepass")) % BUCKETS for g in found}), np.int64)


@dataclass
class UrlModel:
    weights: np.ndarray
    bias: float

    def score(self, host: str, path: str) -> float:
        """The probability that a URL should be blocked."""
        at = url_grams(host, path)
        z = self.bias + self.weights[at].sum() / max(1.0, len(at)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train_url_model(labelled: DataFrame, max_rows: int = TRAIN_ROWS, steps: int = 400,
                    rate: float = 0.5, decay: float = 1e-3) -> UrlModel:
    """A model from ``labelled`` (``url``, ``blocked`` as 0 or 1), by gradient descent.

    At most ``max_rows`` URLs are used. Null labels are ignored. An empty table gives a model
    that blocks nothing.
    """
    host, path = split_url(F.col("url"))
    rows = (labelled.where("blocked is not null").select(host.alias("host"), path.alias("path"), "blocked")
            .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_rows).collect())
    if not rows:
        return UrlModel(np.zeros(BUCKETS), -30.0)
    grams = [url_grams(r.host, r.path) for r in rows]
    at = np.concatenate(grams)
    row = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    x = np.repeat([len(g) ** -0.5 for g in grams], [len(g) for g in grams])
    y = np.array([int(r.blocked) for r in rows])
    w, b = np.zeros(BUCKETS), 0.0
    for _ in range(steps):
        z = np.bincount(row, w[at] * x, len(rows)) + b
        gap = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        w -= rate * (np.bincount(at, gap[row] * x, BUCKETS) / len(rows) * 20 + decay * w)
        b -= rate * gap.mean()
    return UrlModel(w, b)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    The longest fitting rule decides. Without one ``rule`` is null and the model blocks from
    ``threshold`` on. Rules become one expression, so a policy of up to some hundreds of them
    costs no join. Input columns named like the added ones are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    host, path = split_url(F.col("_url"))
    pages = without(pages.withColumn("_url", F.col(url_col)), "host", "path", "rule", "score", "verdict")
    judged = pages.withColumn("host", host).withColumn("path", path).drop("_url")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule = F.when(r.fits(), r.host + r.path).otherwise(rule)
        verdict = F.when(r.fits(), r.verdict).otherwise(verdict)
    judged = judged.withColumn("rule", rule).withColumn("_ruled", verdict).withColumn("score", score("host", "path"))
    by_model = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("_ruled", by_model)).drop("_ruled")

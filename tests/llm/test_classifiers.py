"""Held-out accuracy of the classifiers on made-up texts, and their odd rows."""

import os
import sys

sys.path.insert(0, os.path.dirname(__file__))

import numpy as np
from pyspark.sql import functions as F
from text_rows import documents, words

from tickvault.llm import quality, toxicity, url_filter
from tickvault.llm.training import bounded_sample, in_fold


def labelled(spark, n, column, every):
    return spark.createDataFrame([(i, int(i % every == 0)) for i in range(n)], f"doc_id long, {column} int")


def test_a_bounded_sample_holds_the_smallest_hashes(spark):
    ids = spark.range(3000).withColumnRenamed("id", "doc_id")
    ordered = [r[0] for r in ids.orderBy(F.xxhash64("doc_id")).collect()]
    for rows in (1, 10, 2999, 5000):
        assert [r[0] for r in bounded_sample(ids, "doc_id", rows).collect()] == ordered[:rows]
    assert bounded_sample(ids.limit(0), "doc_id", 5).count() == 0


def test_quality_of_held_out_texts(spark):
    good = lambda i: words(i, 80)
    bad = lambda i: " ".join(f"{w}%%%" for w in words(i, 60).split()) if i % 2 else (words(i, 1) + " ") * 50
    texts = [good(i) if i % 3 == 0 else bad(i) for i in range(240)] + [None, "", words(5, 40_000)]
    docs, labels, held_out = documents(spark, texts), labelled(spark, 240, "quality", 3), in_fold("doc_id", 5, 0)
    model = quality.train_quality_model(docs, labels.where(~held_out))
    rows = quality.score_quality(docs, model).where(held_out & (docs.doc_id < 240)).collect()
    assert sum(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in rows) >= 0.95 * len(rows) > 0
    odd = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).where("doc_id >= 240").collect()}
    assert odd[240] == odd[241] and all(0 <= s <= 1 for s in odd.values())


def test_training_features_reach_the_driver_packed(spark, monkeypatch):
    texts = [words(i, 400) for i in range(30)] + [None, ""]
    docs, seen = documents(spark, texts), []
    collect = type(docs).toPandas
    monkeypatch.setattr(type(docs), "toPandas", lambda df: seen.append(collect(df)) or seen[-1])
    quality.train_quality_model(docs, labelled(spark, 32, "quality", 3))
    toxicity.train_toxicity_model(docs, labelled(spark, 32, "toxic", 3))
    assert all(isinstance(f, (bytes, bytearray)) for rows, column in zip(seen, ("found", "f"), strict=True) for f in rows[column])
    for _, row in seen[0].iterrows():
        at, n = np.unique(quality.ngram_buckets(texts[row.id]), return_counts=True)
        got_at, x = quality.unpacked(row.found)
        assert got_at.tolist() == at.tolist() and x.tolist() == (n / max(1, n.sum())).astype(np.float32).tolist()
        assert len(row.found) < 4 * len(at) + 20


def test_quality_without_labels_or_documents(spark):
    docs, labels = documents(spark, ["a b"]), labelled(spark, 1, "quality", 1)
    model = quality.train_quality_model(docs, labels.limit(0))
    assert quality.score_quality(docs, model).first()["score"] == 0.5
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_toxicity_of_held_out_texts_from_toxic_and_unlabelled_ones(spark):
    # "blarg" and "zwotty" stand for insults.
    texts = [words(i, 60) + (f" {('blarg', 'zwottyen')[i % 2]} end" if i % 5 == 0 else "") for i in range(400)] + [None, ""]
    docs, labels, held_out = documents(spark, texts), labelled(spark, 400, "toxic", 5), in_fold("doc_id", 4, 2)
    model = toxicity.train_toxicity_model(docs, labels, usable=~held_out)
    rows = toxicity.score_toxicity(docs, model).where(held_out & (docs.doc_id < 400)).collect()
    assert sum(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in rows) >= 0.95 * len(rows) > 0
    odd = toxicity.score_toxicity(docs, model).where("doc_id >= 400").collect()
    assert len({r["score"] for r in odd}) == 1 and odd[0]["predicted"] == 0


def test_toxicity_without_toxic_examples(spark):
    docs = documents(spark, ["a b", None])
    model = toxicity.train_toxicity_model(docs, labelled(spark, 2, "toxic", 1).limit(0))
    assert toxicity.score_toxicity(docs, model).where("predicted = 1").count() == 0


def test_url_rules_and_classifier(spark):
    train = spark.createDataFrame(
        [(f"https://{w}-{i}.test/en/{i}", b) for i in range(12) for w, b in (("casino", 1), ("library", 0))],
        "url string, blocked int")
    urls = ["http://WWW.A.org/en/1?x=1", "http://a.org", "http://sub.shop.org/es/9", "http://notorg/en/", None, "plain text",
            "x://casino-town.test/p#top", "x://library-town.test/p", "http://é.Org/É?a://b/c", "http://"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rules = [url_filter.Rule.parse("allow", "org/"), url_filter.Rule.parse("block", "shop.org/es/")]
    model = url_filter.train_url_model(train)
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, model).collect()}
    parts = [("www.a.org", "/en/1"), ("a.org", ""), ("sub.shop.org", "/es/9"), ("notorg", "/en/"), ("", ""), ("", ""),
             ("casino-town.test", "/p"), ("library-town.test", "/p"), ("é.org", "/É"), ("", "")]
    assert [(got[i]["host"], got[i]["path"]) for i in range(10)] == parts
    assert [got[i]["rule"] for i in range(10)] == ["org/", None, "shop.org/es/", None, None, None, None, None, "org/", None]
    assert [got[i]["verdict"] for i in (0, 2, 6, 7, 8)] == ["allow", "block", "block", "allow", "allow"]
    assert url_filter.judge_urls(pages, rules, url_filter.train_url_model(train.limit(0))).where("rule is null and verdict = 'block'").count() == 0

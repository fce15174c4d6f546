"""Personal data, chat format, tokens, benchmark leaks, shards and the pipeline."""

import hashlib
import os
import re
import sys
import time
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

sys.path.insert(0, os.path.dirname(__file__))

from text_rows import documents, words

from tickvault.llm import byte_bpe, chat_format, decontaminate, over_tables, personal_data, sharding

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return max(map(int, found.split("."))) <= 255
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_spans_equal_the_plain_patterns(spark):
    # All addresses and numbers are made up; the card number is a public test number.
    texts = [
        "🙂 mail a.b@x-y.example.com, call +1 (555) 010-9999 now", "a@b.c_x@y.com a@b a@@b.c", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+49 30 1234567(", "+1 2", None, "", "a" * 30_000, "1" * 30_000,
        "1.1.1.1 " * 300, "x@" + "a." * 20_000 + "b", "4111111111111111@h.de",
    ]
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs, personal_data.train_span_model(docs))
    got = {r[0]: (r[1], r[2]) for r in found.select("doc_id", personal_data.written("base_spans"), personal_data.written("spans")).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, kind in enumerate(PLAIN)
                       for m in re.finditer(PLAIN[kind], text or "") if passes(kind, m[0]))
        want = [f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert got[i][0] == ",".join(want), i
        assert set(want) <= set(got[i][1].split(",")) or not want


def test_texts_with_very_many_matches_stay_cheap(spark):
    # Made-up addresses; among them are phone numbers that only the looser pattern finds.
    text = "1.2.3.4 phone (030) 1234 5678 " * 50_000
    docs = documents(spark, [text, None]).where("doc_id is not null")
    every = personal_data.SpanModel(30.0, ())
    began = time.monotonic()
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, every).select("doc_id", "spans").collect()}
    assert time.monotonic() - began < 60
    assert got[1] == [] and len(got[0]) == 100_000
    assert [tuple(s) for s in got[0][-2:]] == [(30 * 49_999, 1, 30 * 49_999 + 7), (30 * 49_999 + 14, 3, 30 * 49_999 + 29)]
    assert personal_data.find_personal_data(docs.limit(0), every).count() == 0


def test_added_spans_are_personal_data(spark):
    # All addresses and numbers are made up.
    real = ["mail me: jo.doe{i} [at] mail{i} [dot] com", "phone (030) {a} {b} at noon", "call 0171-{a}-{b}, please"]
    other = ["order no 2024 {a} {b} is late", "serial 555-{a}-{b} of the part", "version 300.{i}.1.2 is out", "token {a}{b}{a}{b} ends"]
    strict = ["mail jo{i}@mail.com", "call +49 30 {a}{b}", "address 10.1.2.{i}", "build 999.1.{i}.4"]
    kinds = [*real, *other, *strict]
    texts = [kinds[i % len(kinds)].format(i=i % 200, a=1000 + i * 7 % 9000, b=1000 + i * 13 % 9000) for i in range(1100)]
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs, personal_data.train_span_model(docs))
    added = [r["doc_id"] % len(kinds) < len(real) for r in found.where("size(spans) > size(base_spans)").collect()]
    assert len(added) > 150 and sum(added) >= 0.95 * len(added)


def test_labelers_that_agree_are_found_reliable():
    votes = [((1, 1, 1), 90.0), ((-1, -1, -1), 90.0), ((1, 1, -1), 30.0), ((-1, -1, 1), 30.0)]
    right, chance = personal_data.estimate_reliability(votes)
    assert right[0] > right[2] and chance[2] > 0.5 > chance[3]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: \\n\n"]), st.text("\\#</turn> \nab:") | st.text()), max_size=5))
@settings(deadline=None, max_examples=300)
def test_formatted_turns_read_back(turns):
    formatted = "".join(chat_format.format_turn(*t)[0] for t in turns)
    assert [(t.role, t.text) for t in chat_format.parse_turns(formatted)] == turns


def test_large_ids_stay_apart_next_to_a_null_one(spark):
    # Made-up turns.
    ids = [(1 << 60) + 1, (1 << 60) + 2, None]
    turns = spark.createDataFrame([(i, 0, "user", "hello") for i in ids], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns.coalesce(1))
    assert {r["conv_id"] for r in chat_format.read_back(formatted).collect()} == set(ids)


def test_conversation_digests(spark):
    # Made-up turns; the second text holds the format's own control strings.
    rows = [(1, 1, "assistant", r"\### x </turn> 🙂"), (1, 0, "user", None), (1, 2, None, "b"), (2, 0, "assistant", ""), (None, 0, "user", "n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert got[1]["turns_sha256"] == sha("user\n\nassistant\n\\### x </turn> 🙂\n\nb\n")
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["loss_sha256"]) == (3, 16, sha(r"\### x </turn> 🙂"))
    assert got[2]["loss_sha256"] == sha("")
    assert chat_format.read_back(chat_format.format_conversations(turns.limit(0))).count() == 0


@pytest.fixture(scope="module")
def bpe():
    return over_tables.vocabulary()


def test_token_ids_equal_the_reference_tokenizer(spark, bpe):
    ranks = {t: i for i, t in enumerate(bpe.tokens)}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["a  b \t c\u00a0 d", "x \n y\n\n\nz ", " lead", "½ ² Ⅷ", "日本語 🙂🙂", "a" * 3000, "<|endoftext|> it's", None, "", words(1, 3000), " ", "\x1c a"]
    docs = documents(spark, texts)
    encoded = byte_bpe.encode_texts(docs, bpe)
    got = {r["doc_id"]: r for r in byte_bpe.decode_texts(encoded, bpe).collect()}
    for i, text in enumerate(texts):
        assert got[i]["token_ids"] == reference.encode_ordinary(text or "") and got[i]["decoded"] == (text or "")


def test_ids_and_digests_share_one_encoding(spark, bpe):
    encoded = byte_bpe.encode_texts(documents(spark, ["one two", None]), bpe)
    both = byte_bpe.token_digests(encoded, bpe)
    assert both._jdf.queryExecution().executedPlan().toString().count("encode(") == 1
    assert both.columns == [*encoded.columns, "n_tokens", "ids_sha256", "decoded_sha256"]
    assert [(r["n_tokens"], len(r["token_ids"])) for r in both.orderBy("doc_id").collect()] == [(2, 2), (0, 0)]


def test_short_pieces_are_merged_without_a_heap_and_alike(bpe, monkeypatch):
    pieces = [w.encode() for n in range(1, 9) for w in ("".join(words(n, 40).split())[i:i + 4 * n] for i in range(60))]
    pieces += ["größenönung".encode(), "日本語🙂".encode(), b"\xff\x00", b"aaaaaaaaa", b"a"]
    assert [bpe._merge_short(p) for p in pieces] == [bpe._merge(p) for p in pieces]
    monkeypatch.setattr(bpe, "_merge", None)
    assert b"".join(bpe.tokens[i] for i in bpe.encode_piece(" thonrewhing")) == b" thonrewhing"


def test_perfect_hash_is_minimal(bpe):
    assert sorted(bpe.find.slots) == list(range(len(bpe.tokens)))
    assert all(bpe.find(t) == i for i, t in enumerate(bpe.tokens))


def test_leaks_survive_replaced_words_and_clean_texts_stay(spark):
    item = words(50, 30).split()
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    texts = [words(1, 40) + " " + " ".join(item).upper() + ", end", "start " + " ".join(changed), words(2, 500), " ".join(item[:10]), None, ""]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (3, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(got) == {0, 1}
    assert (got[0]["n_items"], got[0]["item"], got[0]["overlap"]) == (2, 3, 1.0)
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_quoted_passages_and_shifted_copies_are_leaks(spark):
    long, short = words(50, 60).split(), words(70, 18).split()
    texts = [
        words(1, 30) + " " + " ".join(long[:45]) + " " + words(2, 30),
        " ".join([*long[:30], "inserted", *long[30:]]),
        " ".join([*short[:9], "inserted", *short[9:]]) + " end",
        "start " + " ".join([*short[:8], *short[9:]]),
        " ".join(long[20:30]),
        " ".join(w if i % 2 else "other" for i, w in enumerate(long)),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    got = {r["doc_id"]: (r["item"], r["overlap"]) for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {0: (1, 45 / 60), 1: (1, 1.0), 2: (2, 1.0), 3: (2, 17 / 18)}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 50, 1000])
def test_shards_are_even_gapless_and_reproducible(spark, n):
    docs = spark.range(n).selectExpr("id as doc_id", "'x' as SHARD")
    place = lambda df: {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.assign_shards(df, 4, ["doc_id"]).collect()}
    placed = place(docs)
    slots = {s: sorted(slot for shard, slot in placed.values() if shard == s) for s in range(4)}
    assert len(placed) == n and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    assert placed == place(docs.repartition(7))


def test_pipeline_keeps_the_columns_and_encodes_what_is_left(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.run(spark, small_dir).count() == docs.count()


def test_a_seed_survives_every_placement_of_replaced_words():
    for length in range(1, 23):
        masks = decontaminate.SEED_MASKS[max(n for n in decontaminate.SEED_MASKS if n <= length)]
        seeds = [{at + k for k in mask} for mask in masks for at in range(length - max(mask))]
        replaced = int(length * (1 - decontaminate.MIN_OVERLAP) + 1e-9)
        assert all(any(not seed.intersection(gone) for seed in seeds) for gone in combinations(range(length), replaced))


def test_short_items_are_found(spark):
    items = {n: words(10 * n, n).split() for n in (1, 2, 3, 5, 6, 10, 15)}
    replaced = {6: {2}, 10: {3, 6}, 15: {3, 7, 11}}
    texts = [" ".join(["start", *("other" if i in replaced.get(n, ()) else w for i, w in enumerate(item)), "end"]) for n, item in items.items()]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {r["doc_id"]: r["item"] for r in decontaminate.find_leaks(documents(spark, [*texts, "start end"]), benchmark).collect()}
    assert got == dict(enumerate(items))


def test_ordinary_speech_does_not_empty_the_corpus(spark):
    rare = "five words nobody else says"
    texts = [f"The {words(i, 30)}" for i in range(60)] + [f"the end {rare} of the text", None]
    benchmark = spark.createDataFrame([(1, "The"), (2, rare), (3, words(3, 20))], "item_id long, text string")
    kept = {r["doc_id"] for r in decontaminate.drop_leaks(documents(spark, texts), benchmark).collect()}
    assert kept == set(range(62)) - {3, 60}


def test_the_encoder_remembers_a_bounded_amount(bpe, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 50)
    texts = ["x".join(f"{i * k}" for k in range(400)) for i in range(40)] + [words(i, 60) for i in range(20)]
    for text in texts:
        assert bpe.decode(bpe.encode(text)) == text.encode()
        for cache in (bpe.parts, bpe.parts.older, bpe.pieces, bpe.pieces.older):
            assert len(cache) <= 50 and max(map(len, cache), default=0) <= byte_bpe.REMEMBERED_LENGTH

r"""Personal data spans by weak supervision, in DataFrame functions only.

Strict patterns find emails, IP addresses, card and phone numbers; these spans always count.
Looser patterns propose further candidates, such as a phone number without a country code or
an address written as ``name [at] host [dot] com``. Four labelers vote on every candidate, each
from other evidence: how it is written, its check digits or number range, a gazetteer of known
endings and number ranges, and the words before it. Expectation maximisation estimates how reliable each labeler is from their agreement alone. Its
probabilities then train a logistic classifier over the votes and the candidate's surroundings,
and that classifier decides which candidates become spans.

Only counts per combination of votes reach the driver: at most a few hundred rows, whatever the
size of the corpus.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.columns import text_or_empty, without

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: The strict patterns. Possessive repeats and look-behinds keep long runs of letters or digits
#: linear; they match what the plain patterns match.
STRICT = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Further candidates.
LOOSE = {
    EMAIL: r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
           r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    PHONE: r"(?<![0-9A-Za-z+.(=-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9A-Za-z.-])",
}
#: A cheap test that a text can hold a match at all.
_NEEDS = {EMAIL: "@", PHONE: "+"}

#: Gazetteer: top-level domains, first digits of card issuers, country codes of phone numbers.
#: A phone number without a country code begins with an area code: a zero or a bracket.
TOP_DOMAINS = "com|net|org|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|be|pt|pl|se|ca|us|mx|br|in|jp|cn|au"
CARD_STARTS = "4|5[1-5]|2[2-7]|3[47]|35|6011|64|65"
COUNTRY_CODES = "1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]"
#: How people write these numbers: no leading zeros, digits in the usual groups, tidy separators.
SHAPES = {
    IP: r"^(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){3}$",
    CARD: r"^([0-9]{12,19}|[0-9]{4}([ -][0-9]{4}){2,3}([ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$",
    PHONE: r"^(?!.*([ .-]{2}|\((?![0-9]++\))|(?<![0-9])\)))",
}
#: Words before a candidate that speak for or against personal data.
CUES = r"mail|contact|kontakt|correo|write to|call|phone|fon|tel|fax|mobil|handy|card|karte|carte|tarjeta|visa|address|adress|login from|\bip\b"
COUNTER_CUES = r"version|release|order|invoice|isbn|issn|serial|part no|chapter|section|token|key|hash"
CONTEXT_CHARS = 32

#: Numbers merged one by one in a running total.
BLOCK = 64
#: Beyond every position in a text.
_FAR = (1 << 31) - 1
_SPAN = "struct<start:int,kind:int,end:int,found:string,before:string,strict:boolean>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number, ``merge`` of 0 and all numbers before it.

    Appending copies an array, so the numbers are taken in blocks: first the total of each
    block, then the numbers within it. A text with 100,000 matches thus stays cheap.
    """
    def append(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(merge(F.element_at(done, -1), value)))

    def in_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), merge))
        within = lambda starts: F.transform(blocks, lambda b, i: F.slice(
            F.aggregate(b, F.array(starts[i]), append), F.lit(1), F.size(b)))
        return F.flatten(_let(F.aggregate(totals, F.array(F.lit(0)), append), within))

    return _let(values, lambda v: _let(F.transform(
        F.sequence(F.lit(1), F.size(v) + 1, F.lit(BLOCK)), lambda at: F.slice(v, at, F.lit(BLOCK))), in_blocks))


def _matches(text: Column, pattern: str, kind: int, strict: bool) -> Column:
    """Spans of a pattern's matches. The pieces between matches give their positions."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def span(piece: Column, at: Column) -> Column:
        start = at + F.length(piece.gap)
        before = F.lower(F.right(piece.gap, F.lit(CONTEXT_CHARS)))
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(piece.found)).alias("end"),
                        piece.found.alias("found"), before.alias("before"), F.lit(strict).alias("strict")).cast(_SPAN)

    pieces = F.filter(F.arrays_zip(between.alias("gap"), found.alias("found")), lambda p: p.found.isNotNull())
    lengths = lambda p: F.transform(p, lambda x: F.length(x.gap) + F.length(x.found))
    return _let(pieces, lambda p: F.zip_with(p, _running(lengths(p), operator.add), span))


def _apart(candidates: Column, base: Column) -> Column:
    """The candidates that overlap no base span. In the order of their starts, a candidate is
    compared with the furthest end before it and with the next start after it."""
    mark = lambda spans, is_base: F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), F.lit(is_base).alias("base"), s.alias("span")))
    ends = lambda items: F.transform(items, lambda i: F.when(i.base, i.span.end).otherwise(0))
    starts = lambda items: F.transform(F.reverse(items), lambda i: F.when(i.base, _FAR - i.start).otherwise(0))

    larger = lambda a, b: F.greatest(a, b)

    def keep(items: Column) -> Column:
        rows = F.arrays_zip(items.alias("item"), _running(ends(items), larger).alias("reached"),
                            F.reverse(_running(starts(items), larger)).alias("next"))
        free = F.filter(rows, lambda r: ~r.item.base & (r.reached <= r.item.start) & (_FAR - r.next >= r.item.span.end))
        return F.transform(free, lambda r: r.item.span)

    return F.when(F.size(candidates) == 0, candidates).otherwise(
        _let(F.array_sort(F.concat(mark(base, True), mark(candidates, False))), keep))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is right: from the right, every second digit counts double, and
    a doubled digit over 9 counts as the sum of its digits."""
    from_right = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(from_right, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _well_formed(span: Column) -> Column:
    """Whether a strict match passes the checks of its kind."""
    octet = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    digits = _digits(span.found)
    return (F.when(span.kind == EMAIL, True)
            .when(span.kind == IP, span.found.rlike(rf"^{octet}(\.{octet}){{3}}$"))
            .when(span.kind == CARD, F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
            .otherwise(F.length(digits).between(9, 15)))


def _with_candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``_base`` (the strict spans that pass) and ``_more`` (other candidates)."""
    text, none = F.col("_text"), F.array().cast(f"array<{_SPAN}>")
    has = {kind: F.contains(text, F.lit(sign)) for kind, sign in _NEEDS.items()}
    has |= {IP: text.rlike(r"[0-9]\.[0-9]"), CARD: text.rlike("[0-9][ -]?[0-9]")}
    strict = F.concat(*[F.when(has[k], _matches(text, p, k, True)).otherwise(none) for k, p in STRICT.items()])
    loose_has = {EMAIL: text.rlike(r"[\[(]at[\])]"), PHONE: text.rlike("[0-9]{3}")}
    loose = F.concat(*[F.when(loose_has[k], _matches(text, p, k, False)).otherwise(none) for k, p in LOOSE.items()])
    docs = docs.withColumn("_text", text_or_empty(text_col)).withColumn("_strict", strict).withColumn("_loose", loose)
    docs = docs.withColumn("_base", F.filter("_strict", _well_formed)).drop("_text")
    near_card = lambda s: (s.kind == CARD) & F.length(_digits(s.found)).between(12, 19) & ~_well_formed(s)
    docs = docs.withColumn("_loose", F.concat(F.filter("_strict", near_card), "_loose"))
    return docs.withColumn("_more", _apart(F.col("_loose"), F.col("_base"))).drop("_strict", "_loose")


def _votes(span: Column) -> list[Column]:
    """The four labelers: 1 for personal data, -1 against, 0 for no opinion."""
    digits = _digits(span.found)
    form = F.when(span.kind == EMAIL, span.found.rlike(r"^[A-Za-z0-9](?!.*[._%+-]{2})"))
    for kind, shape in SHAPES.items():
        form = form.when(span.kind == kind, span.found.rlike(shape))
    # An email has no number to check.
    check = F.when(span.kind == EMAIL, 0).when(_well_formed(span), 1).otherwise(-1)
    known = (F.when(span.kind == EMAIL, F.lower(span.found).rlike(rf"[.\])]\x20?({TOP_DOMAINS})$"))
             .when(span.kind == IP, ~span.found.rlike(r"^0*(0|22[4-9]|2[3-5][0-9])\."))
             .when(span.kind == CARD, digits.rlike(f"^({CARD_STARTS})"))
             .otherwise(F.when(span.strict, digits.rlike(f"^({COUNTRY_CODES})")).otherwise(span.found.rlike(r"^[(0]"))))
    context = F.when(span.before.rlike(COUNTER_CUES), -1).when(span.before.rlike(CUES), 1).otherwise(0)
    return [F.when(form, 1).otherwise(-1), check, F.when(known, 1).otherwise(-1), context]


def _features(span: Column) -> Column:
    """What the classifier sees, as small numbers: kind, votes, and whether the candidate is
    glued to what stands before it."""
    glued = F.when(span.before.rlike(r"[\w=\"'#/-]$"), 1).otherwise(0)
    return F.array(span.kind, *_votes(span), glued)


def estimate_reliability(votes: Sequence[tuple[tuple[int, ...], float]], rounds: int = 50) -> tuple[list[float], list[float]]:
    """Expectation maximisation over ``(votes, count)``: how often each labeler is right when it
    has an opinion, and for each row of votes the probability of personal data. Both answers are
    equally likely beforehand, so the votes alone decide."""
    right = [0.8] * len(votes[0][0])
    for _ in range(rounds):
        chance = []
        for row, _n in votes:
            yes = no = 0.0
            for vote, r in zip(row, right):
                if vote:
                    yes += math.log(r if vote > 0 else 1 - r)
                    no += math.log(1 - r if vote > 0 else r)
            chance.append(1 / (1 + math.exp(min(50.0, no - yes))))
        for j in range(len(right)):
            agree = sum((p if row[j] > 0 else 1 - p) * n for p, (row, n) in zip(chance, votes) if row[j])
            spoke = sum(n for row, n in votes if row[j])
            right[j] = min(0.99, max(0.51, (2 + agree) / (3 + spoke)))
    return right, chance


@dataclass(frozen=True)
class SpanModel:
    """Weights by feature number and value, and the reliability of each labeler."""

    bias: float
    weights: tuple[tuple[int, int, float], ...]
    reliability: tuple[float, ...] = ()

    def probability(self, features: Column) -> Column:
        z = F.lit(self.bias)
        for i, value, w in self.weights:
            z = z + F.when(features[i] == value, w).otherwise(0.0)
        return 1 / (1 + F.exp(-z))


def fit_span_model(counts: Sequence[tuple[tuple[int, ...], float]], steps: int = 500) -> SpanModel:
    """Train the classifier from counts per feature combination. Without any, nothing is added
    to the strict spans."""
    if not counts:
        return SpanModel(-30.0, ())
    right, chance = estimate_reliability([(f[1:5], n) for f, n in counts])
    names = sorted({(i, v) for f, _ in counts for i, v in enumerate(f)})
    w, bias, total = dict.fromkeys(names, 0.0), 0.0, sum(n for _, n in counts)
    for _ in range(steps):
        slope, slope_bias = dict.fromkeys(names, 0.0), 0.0
        for (f, n), p in zip(counts, chance):
            z = bias + sum(w[i, v] for i, v in enumerate(f))
            gap = (1 / (1 + math.exp(-z)) - p) * n / total
            slope_bias += gap
            for i, v in enumerate(f):
                slope[i, v] += gap
        bias -= slope_bias
        for k in names:
            w[k] -= slope[k] + 0.001 * w[k]
    return SpanModel(bias, tuple((i, v, x) for (i, v), x in w.items()), tuple(right))


def train_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Let the labelers vote on every candidate of the corpus and train the span classifier."""
    spans = _with_candidates(docs.select(text_col), text_col).select(F.explode(F.concat("_base", "_more")).alias("s"))
    counts = spans.groupBy(_features(F.col("s")).alias("f")).count().collect()
    return fit_span_model(sorted((tuple(r.f), float(r["count"])) for r in counts))


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of ``start``, ``kind`` (a number in
    ``KINDS``), ``end``, sorted; positions count code points and ``end`` is exclusive.

    ``base_spans`` are the strict ones; ``spans`` adds the candidates that overlap none of them
    and reach ``threshold``. Null texts are empty; a text may hold any number of matches. Repeated
    rows are judged one by one, and an empty table gives an empty result. Input columns named like
    the added ones are replaced.
    """
    short = lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))
    docs = _with_candidates(without(docs, "base_spans", "spans"), text_col)
    added = F.filter("_more", lambda s: model.probability(_features(s)) >= threshold)
    docs = docs.withColumn("base_spans", F.array_sort(F.transform("_base", short)))
    spans = F.array_sort(F.concat("base_spans", F.transform(added, short)))
    return docs.withColumn("spans", spans).drop("_base", "_more")


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")

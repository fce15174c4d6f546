"""Decode landed market-data API responses into raw bars.

Every response is one row: the request (symbol and dates), the HTTP status and
the raw body.  Decoding is a pure column transformation, so it scales with the
number of landed responses and needs no driver-side parsing.  It adds the reason
why a response gave no bars, or its bars: a job that stores the decoded responses
once has the bars, the rejected responses and the ingest report from one pass.

Numbers are read from the body as raw JSON text and cast leniently (see
:func:`tickvault.functions.numbers.lenient_number`), because payloads quote
numbers, write volumes with fractions or exponents, and sometimes carry words.
A field that is missing, null, ``false`` or empty reads as 0; any other
non-numeric value makes the whole response unusable.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.numbers import lenient_number, truncated_long
from tickvault.schemas import BRONZE_COLUMNS, FETCH_RUN_SCHEMA, RESPONSE_SCHEMA

SOURCE_LABEL = "market_api"
#: The ``reason`` of a usable response.
FETCHED = "fetched"
CORRUPT = "_corrupt"
MS_PER_DAY = 86_400_000

# Body fields of the daily open/close endpoint, by bar column.
DAILY_FIELDS = {"open": "open", "high": "high", "low": "low", "close": "close",
                "volume": "volume", "vwap": "vwap"}
# Element fields of the range (aggregates) endpoint's ``results``, by bar column.
RANGE_FIELDS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v", "vwap": "vw"}
RANGE_TIME_FIELD = "t"

#: One object of each endpoint, every field as raw text.
_DAILY_OBJECT = T.StructType([T.StructField(f, T.StringType()) for f in DAILY_FIELDS.values()])
_RANGE_ELEMENT = T.StructType(
    [T.StructField(f, T.StringType()) for f in [*RANGE_FIELDS.values(), RANGE_TIME_FIELD]])
_RANGE_OBJECT = T.StructType([T.StructField("results", T.ArrayType(_RANGE_ELEMENT))])
_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
#: The last day that the text form yyyy-MM-dd can name, in days since 1970-01-01.
_LAST_DAY = 2_932_896


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses with the declared schema."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def read_fetch_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FETCH_RUN_SCHEMA).parquet(path)


def status_ok(status: Column) -> Column:
    return status.isNotNull() & (status < 400)


def _parse_bodies(responses: DataFrame, schema: T.StructType, fields: dict[str, str]) -> DataFrame:
    """``responses`` with ``_body``: the parsed object, or NULL when the body isn't exactly one
    JSON object or quotes a ``false`` as a number.

    The parser ignores what follows an object, so the body is read as the only element of an
    array: anything after it makes the array malformed or longer. This happens once per row:
    generated columns are not copied into later expressions.
    """
    body = F.col("body")
    wrapper = T.StructType([T.StructField("bodies", T.ArrayType(schema)), T.StructField(CORRUPT, T.StringType())])
    wrapped = F.from_json(F.concat(F.lit('{"bodies":['), body, F.lit("]}")), wrapper, _JSON_OPTIONS)
    rows = responses.select(*responses.columns, F.inline(F.array(F.struct(wrapped.alias("_wrapped")))))
    quoted_false = rf'"({"|".join(fields.values())})"\s*:\s*"false"'
    single = (F.col(f"_wrapped.{CORRUPT}").isNull() & (F.size("_wrapped.bodies") == 1)
              & F.ltrim(body).startswith("{") & ~body.rlike(quoted_false))
    return rows.withColumn("_body", F.when(single, F.col("_wrapped.bodies")[0])).drop("_wrapped")


def _bar(date: Column, record: Column, fields: dict[str, str]) -> Column:
    """One bar; a value that can't be read is NULL."""
    values = {column: lenient_number(record[field])[0] for column, field in fields.items()}
    values["volume"] = truncated_long(values["volume"])
    return F.struct(date.alias("date"), *[value.alias(column) for column, value in values.items()])


def _utc_date(raw: Column) -> Column:
    """The UTC day of a time in epoch milliseconds as yyyy-MM-dd; a missing time reads as 0."""
    day = F.floor(lenient_number(raw)[0] / F.lit(MS_PER_DAY)).try_cast("int")
    return F.when(F.abs(day) <= _LAST_DAY, F.date_from_unix_date(day).cast("string"))


def _with_bars(parsed: DataFrame, bars: Column, needed: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``reason`` and ``bars``: the bars of a usable response, whose ``needed`` values could
    all be read, else NULL."""
    rows = parsed.select(*columns, "_body", F.inline(F.array(F.struct(bars.alias("_bars")))))
    readable = F.forall("_bars", lambda bar: reduce(and_, [bar[column].isNotNull() for column in needed]))
    usable = status_ok(F.col("status")) & F.col("_body").isNotNull() & readable
    rows = rows.withColumn("reason", response_reason(F.col("status"), F.coalesce(usable, F.lit(False))))
    return rows.select(*columns, "reason", F.when(F.col("reason") == FETCHED, F.col("_bars")).alias("bars"))


def parse_daily(responses: DataFrame) -> DataFrame:
    """Every daily response with ``reason`` (``fetched``, or why it gives no bar) and ``bars``.

    A usable response gives one bar, dated by the request and never by the body.
    """
    parsed = _parse_bodies(responses, _DAILY_OBJECT, DAILY_FIELDS)
    bar = _bar(F.col("start_date"), F.col("_body"), DAILY_FIELDS)
    return _with_bars(parsed, F.array(bar), list(DAILY_FIELDS), responses.columns)


def parse_range(responses: DataFrame) -> DataFrame:
    """Every range response with ``reason`` and ``bars``, one for each element of ``results``.

    ``date`` is the UTC calendar day of ``t`` (epoch milliseconds); an element without ``t`` is
    dated 1970-01-01. A usable response may hold zero bars (``results`` absent, null or empty).
    """
    parsed = _parse_bodies(responses, _RANGE_OBJECT, RANGE_FIELDS)
    results = F.coalesce(F.col("_body.results"), F.array().cast(T.ArrayType(_RANGE_ELEMENT)))
    bars = F.transform(results, lambda e: _bar(_utc_date(e[RANGE_TIME_FIELD]), e, RANGE_FIELDS))
    return _with_bars(parsed, bars, ["date", *RANGE_FIELDS], responses.columns)


def decode_responses(daily: DataFrame | None = None, ranged: DataFrame | None = None) -> DataFrame:
    """The landed responses of both endpoints, each decoded once.

    ``endpoint`` is ``daily`` or ``range``; ``reason`` and ``bars`` are those of
    :func:`parse_daily` and :func:`parse_range`. Only rejected responses keep their ``body``.
    """
    parts = [parse(responses).withColumn("endpoint", F.lit(endpoint))
             for endpoint, parse, responses in (("daily", parse_daily, daily), ("range", parse_range, ranged))
             if responses is not None]
    body = F.when(F.col("reason") != FETCHED, F.col("body"))
    return reduce(DataFrame.unionByName, parts).withColumn("body", body)


def decoded_bars(decoded: DataFrame, *columns: str) -> DataFrame:
    """One row per bar of the usable responses: the named columns, the bar, ``bar_index`` and ``source``."""
    rows = decoded.where(F.col("reason") == FETCHED).select(*columns, F.posexplode("bars").alias("bar_index", "_bar"))
    return rows.select(*columns, "bar_index", "_bar.*", F.lit(SOURCE_LABEL).alias("source"))


_BAR_COLUMNS = ("symbol", "date", *DAILY_FIELDS, "source")


def decode_daily_bars(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One bar per usable daily response, with the response's columns named in ``carry``.

    Symbol and date come from the request, never from the body; ``source`` is
    a constant label.
    """
    return daily_bars(parse_daily(responses), carry)


def daily_bars(decoded: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The bars of decoded daily responses."""
    return decoded_bars(decoded, "response_id", "symbol", *carry).select("response_id", *_BAR_COLUMNS, *carry)


def decode_range_bars(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One bar per element of each usable range response's ``results``, with the response's
    columns named in ``carry``.  ``bar_index`` is the 0-based position."""
    return range_bars(parse_range(responses), carry)


def range_bars(decoded: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The bars of decoded range responses."""
    return decoded_bars(decoded, "response_id", "symbol", *carry).select(
        "response_id", "bar_index", *_BAR_COLUMNS, *carry)


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """Every decoded response that gave no bars because it can't be used, as it landed.

    ``resolved`` tells whether the same endpoint has a usable response, of any run and landed
    before or after, for exactly the same symbol and dates. A usable response without bars is not
    rejected, and it resolves others.
    """
    request = ("endpoint", "symbol", "start_date", "end_date")
    answered = decoded.where(F.col("reason") == FETCHED).select(*[F.col(c).alias(f"_{c}") for c in request]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in request])
    rejected = decoded.where(F.col("reason") != FETCHED)
    return rejected.join(answered, same, "left").select(
        "endpoint", "response_id", "run_id", "symbol", "start_date", "end_date", "status", "body", "reason",
        F.col("_endpoint").isNotNull().alias("resolved"))


def decoding_counts(decoded: DataFrame) -> DataFrame:
    """Per endpoint: responses, those rejected, and bars decoded."""
    return decoded.groupBy("endpoint").agg(
        F.count("*").alias("responses"), F.count_if(F.col("reason") != FETCHED).alias("rejected"),
        F.coalesce(F.sum(F.size("bars")), F.lit(0)).alias("bars"))


def response_reason(status: Column, usable: Column) -> Column:
    """Why a response gave no bars: 403/404 mean the API has no data."""
    return (
        F.when(usable, F.lit(FETCHED))
        .when(status.isin(403, 404), F.lit("no_data"))
        .when(status_ok(status), F.lit("unparsable"))
        .otherwise(F.lit("error"))
    )


def response_outcomes(decoded: DataFrame) -> DataFrame:
    """One row per response: whether it is usable, why not, and its bar counts."""
    return decoded.select(
        "run_id", "symbol", "response_id", "fetched_at", "reason", (F.col("reason") == FETCHED).alias("usable"),
        F.coalesce(F.size("bars"), F.lit(0)).cast("long").alias("bars"),
        F.coalesce(F.size(F.filter("bars", lambda bar: bar["close"] == 0.0)), F.lit(0)).cast("long")
        .alias("zero_close_bars"))


def ingest_report(fetch_runs: DataFrame, daily: DataFrame | None = None,
                  ranged: DataFrame | None = None) -> DataFrame:
    """Per run and requested symbol: fetched, or why it was skipped, and bar counts.

    ``outcome`` is ``fetched`` when any response of the pair was usable,
    otherwise the reason of the pair's latest response (by ``fetched_at`` then
    ``response_id``): ``no_data``, ``unparsable`` or ``error``.
    """
    return report_of(fetch_runs, decode_responses(daily, ranged))


def report_of(fetch_runs: DataFrame, decoded: DataFrame) -> DataFrame:
    """The ingest report of decoded responses."""
    latest = F.struct(F.col("fetched_at"), F.col("response_id"))
    per_pair = response_outcomes(decoded).groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(F.col("usable").cast("int")).alias("_any_usable"),
        F.max_by(F.col("reason"), latest).alias("_latest_reason"),
        F.sum("bars").alias("bars"),
        F.sum("zero_close_bars").alias("zero_close_bars"),
    )
    runs = fetch_runs.select("run_id", "job")
    return per_pair.join(runs, "run_id", "left").select(
        "run_id", "symbol", "job", "responses",
        F.when(F.col("_any_usable") == 1, F.lit(FETCHED))
        .otherwise(F.col("_latest_reason")).alias("outcome"),
        "bars", "zero_close_bars",
    )


def bronze_batch(fetch_runs: DataFrame, daily: DataFrame | None = None,
                 ranged: DataFrame | None = None, keep_run: bool = False) -> DataFrame:
    """All decoded daily and range bars as Bronze rows.

    ``ingested_at`` is the start time of the response's run (NULL when the run
    is unknown).  Repeated bars all stay.  With ``keep_run`` the ``run_id``,
    ``job`` and ``started_at`` columns are kept for merge ordering.
    """
    return batch_of(fetch_runs, decode_responses(daily, ranged), keep_run)


def batch_of(fetch_runs: DataFrame, decoded: DataFrame, keep_run: bool = False) -> DataFrame:
    """The bars of decoded responses as Bronze rows."""
    runs = fetch_runs.select("run_id", "job", "started_at")
    bars = decoded_bars(decoded, "run_id", "symbol").join(runs, "run_id", "left")
    extra = ["run_id", "job", "started_at"] if keep_run else []
    return bars.withColumn("ingested_at", F.col("started_at")).select(*BRONZE_COLUMNS, *extra)

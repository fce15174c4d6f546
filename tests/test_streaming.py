"""Streaming jobs on responses landed as separate files.

The response bodies below are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from frames import RUNS_SCHEMA, bronze_frame, responses_frame
from tickvault.operators.clean import silver_bars
from tickvault.operators.indicators import gold_indicators
from tickvault.schemas import BRONZE_COLUMNS
from tickvault.sources.responses import decode_daily_bars, ingest_report
from tickvault.sources.store import TableStore
from tickvault.streaming import bronze as SB
from tickvault.streaming import decode as SD
from tickvault.streaming import report as SR

T0 = dt.datetime(2026, 3, 2, 21, 30)


def _responses(spark):
    rows = []
    for i in range(12):
        day = dt.date(2026, 3, 2) + dt.timedelta(days=i)
        body = f'{{"open": {10 + i}, "high": {11 + i}, "low": {9 + i}, "close": {10.5 + i}, "volume": {100 * i}}}'
        rows.append((i, 1, "AAA", day.isoformat(), 200, body, T0 + dt.timedelta(days=i)))
    rows.append((100, 1, "BBB", "2026-03-02", 429, '{"status":"ERROR"}', T0))
    rows.append((101, 1, "BBB", "2026-03-02", 200, '{"close": 7.5}', T0 + dt.timedelta(days=20)))
    # A late bar for AAA, dated before the bars that landed after it.
    rows.append((102, 1, "AAA", "2026-02-27", 200, '{"close": 3.0}', T0 + dt.timedelta(days=21)))
    return responses_frame(spark, rows)


def _land(responses, landing, parts):
    ordered = responses.withColumn("_n", F.col("response_id") % parts)
    for n in range(parts):
        ordered.where(F.col("_n") == n).drop("_n").coalesce(1).write.mode("append").parquet(landing)


def _wait(query):
    query.awaitTermination()
    assert query.exception() is None


def test_decode_stream_survives_restart(spark, work_dir):
    responses = _responses(spark)
    landing, sink, ck = (os.path.join(work_dir, p) for p in ("landing", "sink", "ck"))
    first, second = responses.where("response_id < 6"), responses.where("response_id >= 6")
    _land(first, landing, 3)
    _wait(SD.stream_decode_daily(SD.read_response_stream(spark, landing, 1), sink, ck))
    _land(second, landing, 3)
    _wait(SD.stream_decode_daily(SD.read_response_stream(spark, landing, 1), sink, ck))
    _wait(SD.stream_decode_daily(SD.read_response_stream(spark, landing, 1), sink, ck))
    assert_same(spark.read.parquet(sink).toPandas(), decode_daily_bars(responses).toPandas())


def test_ingest_report_stream_turns_error_into_fetched(spark, work_dir):
    responses = _responses(spark)
    runs = spark.createDataFrame([(1, "daily", None, "2026-03-02", "2026-03-02", 0, T0)], RUNS_SCHEMA)
    landing, empty, ck = (os.path.join(work_dir, p) for p in ("landing", "range", "ck"))
    table = TableStore(spark, os.path.join(work_dir, "tables")).table("report")
    responses.limit(0).write.parquet(empty)
    _land(responses.where("response_id != 101"), landing, 2)
    _wait(SR.stream_ingest_report(SD.read_response_stream(spark, landing, 1),
                                  SD.read_response_stream(spark, empty), runs, table, ck))
    assert {r["symbol"]: r["outcome"] for r in SR.read_report(table).collect()}["BBB"] == "error"
    _land(responses.where("response_id = 101"), landing, 1)
    _wait(SR.stream_ingest_report(SD.read_response_stream(spark, landing, 1),
                                  SD.read_response_stream(spark, empty), runs, table, ck))
    assert_same(SR.read_report(table).toPandas(), ingest_report(runs, responses).toPandas())


def test_gold_stream_recomputes_after_a_late_bar(spark, work_dir):
    responses = _responses(spark)
    base = bronze_frame(spark, [("AAA", "2026-02-26", 2.0, T0), ("CCC", "2026-02-26", 5.0, T0)])
    store = TableStore(spark, os.path.join(work_dir, "tables"))
    store.table("bronze").replace(base)
    SB.initialize_gold(store)
    landing, ck = os.path.join(work_dir, "landing"), os.path.join(work_dir, "ck")
    _land(responses, landing, 4)
    _wait(SB.stream_gold_indicators(SD.read_response_stream(spark, landing, 1), store, ck))
    landed = (decode_daily_bars(responses).join(responses.select("response_id", "fetched_at"), "response_id")
              .withColumn("ingested_at", F.col("fetched_at")).select(*BRONZE_COLUMNS))
    expected = gold_indicators(silver_bars(base.unionByName(landed)))
    assert_same(store.table("gold").read().toPandas(), expected.toPandas(), ignore=("transformed_at",))


def test_gold_stream_survives_a_crash_and_another_writer(spark, work_dir, monkeypatch):
    responses = _responses(spark)
    base = bronze_frame(spark, [("AAA", "2026-02-26", 2.0, T0), ("CCC", "2026-02-26", 5.0, T0), ("DDD", "2026-02-26", 6.0, T0)])
    store = TableStore(spark, os.path.join(work_dir, "tables"))
    bronze = store.table("bronze")
    bronze.replace(base)
    SB.initialize_gold(store, rows_per_bucket=1)
    assert store.table("gold").properties()["buckets"] == "3"
    landing, ck = os.path.join(work_dir, "landing"), os.path.join(work_dir, "ck")
    _land(responses, landing, 1)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped between the two commits")

    with monkeypatch.context() as patched:
        patched.setattr(SB, "refresh_gold", stopped)
        with pytest.raises(Exception, match="stopped between"):
            SB.stream_gold_indicators(SD.read_response_stream(spark, landing), store, ck).awaitTermination()
    late = bronze_frame(spark, [("EEE", "2026-02-26", 9.0, T0)])
    bronze.append(late)
    store.table("gold").replace(store.table("gold").read())

    _wait(SB.stream_gold_indicators(SD.read_response_stream(spark, landing), store, ck))
    landed = (decode_daily_bars(responses, carry=("fetched_at",)).withColumn("ingested_at", F.col("fetched_at"))
              .select(*BRONZE_COLUMNS))
    assert_same(bronze.read().toPandas(), base.unionByName(landed).unionByName(late).toPandas())
    expected = gold_indicators(silver_bars(base.unionByName(landed)))
    assert_same(store.table("gold").read().toPandas(), expected.toPandas(), ignore=("transformed_at",))


def test_bars_that_follow_are_added_to_gold_without_rewriting_it(spark, work_dir):
    store = TableStore(spark, work_dir)
    bronze, gold = store.table("bronze"), store.table("gold")
    bronze.replace(bronze_frame(spark, [("AAA", "2026-02-26", 2.0, T0), ("CCC", "2026-02-26", 5.0, T0)]))
    SB.initialize_gold(store)
    before = set(gold.read().inputFiles())
    bars = bronze_frame(spark, [("AAA", "2026-02-27", 3.0, T0)])
    bronze.append(bars)
    SB.refresh_gold(bronze.read(), gold, bars, 0)
    assert before < set(gold.read().inputFiles()) and gold.applied(SB.GOLD_STREAM, 0)
    assert_same(gold.read().toPandas(), gold_indicators(silver_bars(bronze.read())).toPandas(), ignore=("transformed_at",))

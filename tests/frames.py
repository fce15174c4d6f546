"""Small hand-made inputs for the unit tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from tickvault.schemas import BRONZE_SCHEMA, RESPONSE_SCHEMA

T0 = dt.datetime(2026, 3, 1, 21, 30)


def data_dir(scale: str) -> str:
    """The folder of one set of test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def silver_frame(spark, closes, symbol="AAA", start=dt.date(2026, 1, 5), step_days=1):
    """A Silver-shaped series: one bar per row, dates ``step_days`` apart."""
    rows = []
    for i, c in enumerate(closes):
        d = start + dt.timedelta(days=i * step_days)
        rows.append((symbol, d, c, c, c, c, 1000, 0.0, "test", T0, T0))
    schema = ("symbol string, date date, open double, high double, low double, close double, "
              "volume bigint, vwap double, source string, ingested_at timestamp, transformed_at timestamp")
    return spark.createDataFrame(rows, schema)


def bronze_frame(spark, rows):
    """Bronze rows from (symbol, date, close, ingested_at) tuples; other prices copy close."""
    full = [(s, d, c, c, c, c, 100, 0.0, "test", ts) for s, d, c, ts in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def responses_frame(spark, rows):
    """Responses from (response_id, run_id, symbol, date, status, body, fetched_at) tuples."""
    full = [(rid, run, sym, d, d, st, body, ts) for rid, run, sym, d, st, body, ts in rows]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("shard", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
])

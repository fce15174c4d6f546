"""Declared schemas and column lists of every layer.

Schemas are fixed and explicit; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ("symbol", "date")

# Landed API responses, one row per HTTP request made by a fetch run.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("shard", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
])

UNIVERSE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_on", T.DateType()),
])

PRICE_FIELDS = [
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("vwap", T.DoubleType()),
]

# Raw bars: the date is still the text the loader received.
BRONZE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.StringType())]
    + PRICE_FIELDS
    + [T.StructField("source", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume", "vwap",
    "source", "ingested_at", "transformed_at",
]

INDICATOR_COLUMNS = [
    "sma_20", "sma_50", "ema_12", "ema_26", "rsi_14",
    "macd_line", "macd_signal", "macd_histogram",
    "bb_upper", "bb_middle", "bb_lower",
]

GOLD_COLUMNS = SILVER_COLUMNS + INDICATOR_COLUMNS

SIGNAL_LABEL_COLUMNS = ["signal_rsi", "signal_macd", "signal_bb", "signal_sma_cross"]

SIGNALS_COLUMNS = [
    "symbol", "date", "close", "rsi_14", "macd_line", "macd_signal_line",
    "bb_upper", "bb_lower", "sma_20", "sma_50",
    *SIGNAL_LABEL_COLUMNS,
    "bullish_count", "bearish_count", "composite_signal", "signal_strength",
]

# Serving facts.
PRICE_FACT_COLUMNS = SILVER_COLUMNS
INDICATOR_FACT_COLUMNS = ["symbol", "date", *INDICATOR_COLUMNS]
SIGNAL_FACT_COLUMNS = SIGNALS_COLUMNS

AUDIT_REPORT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("message", T.StringType()),
])

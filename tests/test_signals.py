"""Signal labels on hand-made Gold rows."""

import datetime as dt

from tickvault.operators import signals as G

GOLD_SCHEMA = ("symbol string, date date, close double, rsi_14 double, macd_line double, "
               "macd_signal double, bb_upper double, bb_lower double, sma_20 double, sma_50 double")


def _gold(spark, rows):
    start = dt.date(2026, 1, 1)
    full = [("AAA", start + dt.timedelta(days=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, GOLD_SCHEMA)


def _labels(spark, rows, column):
    out = G.signals_table(_gold(spark, rows)).orderBy("date").collect()
    return [r[column] for r in out]


def _macd_rows(spreads):
    return [(10.0, 50.0, s, 0.0 if s is not None else None, 11.0, 9.0, 10.0, 10.0) for s in spreads]


def test_rsi_thresholds_are_strict(spark):
    rows = [(10.0, v, 0.0, 0.0, 11.0, 9.0, 10.0, 10.0) for v in (29.9, 30.0, 50.0, 70.0, 70.1, None)]
    assert _labels(spark, rows, "signal_rsi") == ["bullish", "neutral", "neutral", "neutral", "bearish", "neutral"]


def test_macd_crossovers(spark):
    assert _labels(spark, _macd_rows([-1.0, 1.0]), "signal_macd") == ["neutral", "bullish"]
    assert _labels(spark, _macd_rows([1.0, -1.0]), "signal_macd") == ["neutral", "bearish"]
    assert _labels(spark, _macd_rows([-1.0, 0.0, 1.0]), "signal_macd") == ["neutral"] * 3
    assert _labels(spark, _macd_rows([-1.0, None, 1.0]), "signal_macd") == ["neutral"] * 3


def test_sma_crossovers(spark):
    rows = [(10.0, 50.0, 0.0, 0.0, 11.0, 9.0, s20, 10.0) for s20 in (9.0, 11.0, 9.0, 10.0, 11.0)]
    assert _labels(spark, rows, "signal_sma_cross") == ["neutral", "bullish", "bearish", "neutral", "neutral"]


def test_bollinger_needs_both_bands(spark):
    rows = [
        (8.0, 50.0, 0.0, 0.0, 11.0, 9.0, 10.0, 10.0),
        (12.0, 50.0, 0.0, 0.0, 11.0, 9.0, 10.0, 10.0),
        (9.0, 50.0, 0.0, 0.0, 11.0, 9.0, 10.0, 10.0),
        (8.0, 50.0, 0.0, 0.0, None, 9.0, 10.0, 10.0),
        (11.0, 50.0, 0.0, 0.0, 11.0, 9.0, 10.0, 10.0),
    ]
    assert _labels(spark, rows, "signal_bb") == ["bullish", "bearish", "neutral", "neutral", "neutral"]


def test_composite_labels_and_strength(spark):
    # Net votes from -4 to 4, from hand-made component labels.
    schema = ("symbol string, date date, signal_rsi string, signal_macd string, signal_bb string, "
              "signal_sma_cross string")
    labels = []
    for net in range(-4, 5):
        bull, bear = max(net, 0), max(-net, 0)
        comps = ["bullish"] * bull + ["bearish"] * bear + ["neutral"] * (4 - bull - bear)
        labels.append(("AAA", dt.date(2026, 1, 1) + dt.timedelta(days=net + 4), *comps))
    df = spark.createDataFrame(labels, schema)
    out = G.signal_strength(G.composite_signal(G.signal_votes(df))).orderBy("date").collect()
    assert [r["composite_signal"] for r in out] == [
        "strong_sell", "strong_sell", "sell", "sell", "neutral", "buy", "buy", "strong_buy", "strong_buy"]
    assert [r["signal_strength"] for r in out] == [-1.0, -0.75, -0.5, -0.25, 0.0, 0.25, 0.5, 0.75, 1.0]
    assert all(r["bullish_count"] + r["bearish_count"] <= 4 for r in out)


def test_earliest_firing_rows(spark, small_dir):
    """With default periods RSI can fire from row 2, MACD from 3, Bollinger
    from 6 (five equal-weight rows cannot put the close outside two deviations
    earlier) and the SMA cross from 22."""
    from pyspark.sql import Window, functions as F
    from tickvault.plans import over_tables as Q
    sig = Q.signals_table(spark, small_dir)
    rn = sig.withColumn("rn", F.row_number().over(Window.partitionBy("symbol").orderBy("date")))
    firsts = rn.agg(
        F.min(F.when(F.col("signal_rsi") != "neutral", F.col("rn"))).alias("rsi"),
        F.min(F.when(F.col("signal_macd") != "neutral", F.col("rn"))).alias("macd"),
        F.min(F.when(F.col("signal_bb") != "neutral", F.col("rn"))).alias("bb"),
        F.min(F.when(F.col("signal_sma_cross") != "neutral", F.col("rn"))).alias("sma"),
    ).collect()[0]
    assert firsts["rsi"] is None or firsts["rsi"] >= 2
    assert firsts["macd"] is None or firsts["macd"] >= 3
    assert firsts["bb"] is None or firsts["bb"] >= 6
    assert firsts["sma"] is None or firsts["sma"] >= 22

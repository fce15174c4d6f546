"""Indicators on hand-made series, with values worked out from the formulas."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from frames import T0, silver_frame
from tickvault.operators import indicators as I

CLOSES = [10, 11, 13, 12, 12, 9]
# Period 3 for SMA, EMA, RSI and Bollinger (2 deviations); MACD spans 2/4/3.
EXPECTED = {
    "sma_3": [10, 10.5, 11.333333, 12, 12.333333, 11],
    "ema_3": [10, 10.5, 11.75, 11.875, 11.9375, 10.46875],
    "rsi_3": [None, 100, 100, 75, 66.666667, 0],
    "macd_line": [0, 0.266667, 0.782222, 0.410074, 0.226291, -0.670810],
    "macd_signal": [0, 0.133333, 0.457778, 0.433926, 0.330109, -0.170350],
    "macd_histogram": [0, 0.133333, 0.324444, -0.023852, -0.103817, -0.500459],
    "bb_upper": [None, 11.914214, 14.388384, 14, 13.488034, 14.464102],
    "bb_lower": [None, 9.085786, 8.278283, 10, 11.178633, 7.535898],
}


def _worked(spark):
    df = silver_frame(spark, [float(c) for c in CLOSES])
    df = I.sma(df, periods=(3,))
    df = I.rsi(df, period=3)
    df = I.bollinger_bands(df, period=3, std_dev=2)
    df = I.ema_and_macd(df, ema_spans=(3,), macd_spans=(2, 4, 3))
    return df.orderBy("date").collect()


def test_worked_example(spark):
    rows = _worked(spark)
    for column, expected in EXPECTED.items():
        got = [r[column] for r in rows]
        for g, e in zip(got, expected):
            if e is None:
                assert g is None, (column, got)
            else:
                assert g == pytest.approx(e, abs=1e-6), (column, got)


def test_flat_series_is_exact(spark):
    df = I.gold_indicators(silver_frame(spark, [100.1] * 60))
    rows = df.orderBy("date").collect()
    assert all(r["rsi_14"] is None for r in rows)
    assert all(r["sma_20"] == 100.1 and r["sma_50"] == 100.1 and r["bb_middle"] == 100.1 for r in rows)
    assert rows[0]["bb_upper"] is None and rows[0]["bb_lower"] is None
    assert all(r["bb_upper"] == 100.1 and r["bb_lower"] == 100.1 for r in rows[1:])
    assert all(r["ema_12"] == pytest.approx(100.1, abs=1e-9) for r in rows)
    assert all(abs(r["macd_line"]) < 1e-9 for r in rows)


def test_first_row_boundaries(spark):
    rows = I.gold_indicators(silver_frame(spark, [5.0, 6.0, 7.0])).orderBy("date").collect()
    first = rows[0]
    assert first["sma_20"] == first["ema_12"] == first["bb_middle"] == 5.0
    assert first["macd_line"] == first["macd_signal"] == first["macd_histogram"] == 0.0
    assert first["rsi_14"] is None and first["bb_upper"] is None


def test_series_independent_of_order_and_other_symbols(spark):
    rng = random.Random(7)
    a = [100 + rng.gauss(0, 2) for _ in range(80)]
    b = [50 + rng.gauss(0, 1) for _ in range(70)]
    alone_a = I.gold_indicators(silver_frame(spark, a, "AAA", step_days=2)).orderBy("date").collect()
    both = silver_frame(spark, a, "AAA", step_days=2).unionByName(silver_frame(spark, b, "BBB", step_days=3))
    mixed = I.gold_indicators(both.orderBy("close").repartition(5))
    got = mixed.where("symbol = 'AAA'").orderBy("date").collect()
    for x, y in zip(alone_a, got):
        for c in ("sma_20", "sma_50", "ema_12", "ema_26", "rsi_14", "macd_signal", "bb_upper"):
            if x[c] is None or y[c] is None:
                assert x[c] is None and y[c] is None, c
            else:
                assert x[c] == pytest.approx(y[c], rel=1e-12, abs=1e-12)


def test_appending_bars_leaves_earlier_values(spark):
    closes = [20 + math.sin(i / 3) for i in range(90)]
    short = I.gold_indicators(silver_frame(spark, closes[:60])).orderBy("date").collect()
    long = I.gold_indicators(silver_frame(spark, closes)).orderBy("date").collect()[:60]
    for x, y in zip(short, long):
        assert x.asDict() == y.asDict()


def test_laws_on_real_bars(spark, small_dir):
    from tickvault.plans import over_tables as Q
    gold = Q.gold_indicators(spark, small_dir)
    bad = gold.where(
        "rsi_14 < 0 or rsi_14 > 100 or bb_lower > bb_middle or bb_middle > bb_upper "
        "or bb_middle != sma_20 or abs(macd_line - (ema_12 - ema_26)) > 1e-9 * close").count()
    assert bad == 0
    assert gold.count() == Q.silver_bars(spark, small_dir).count()


def test_arrow_batch_boundaries_do_not_matter(spark):
    rng = random.Random(11)
    frames = [silver_frame(spark, [30 + rng.gauss(0, 1) for _ in range(n)], sym)
              for sym, n in (("AAA", 45), ("BBB", 3), ("CCC", 61))]
    df = frames[0].unionByName(frames[1]).unionByName(frames[2])
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    try:
        spark.conf.set(key, "7")
        small = {(r["symbol"], r["date"]): r for r in I.gold_indicators(df, with_prev_spreads=True).collect()}
    finally:
        spark.conf.set(key, previous)
    whole = {(r["symbol"], r["date"]): r for r in I.gold_indicators(df, with_prev_spreads=True).collect()}
    assert small.keys() == whole.keys()
    for k in whole:
        for c in ("ema_12", "ema_26", "macd_line", "macd_signal", "macd_histogram", "_prev_macd_spread"):
            a, b = small[k][c], whole[k][c]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12), (k, c)


def test_gold_leaves_every_silver_column_as_it_was(spark):
    # Made up for the test: prices that are NaN or missing, and volumes beyond 2^53.
    rows = [("AAA", dt.date(2026, 1, 5), float("nan"), None, 2.0, 3.0, 2**60 + 1, float("nan"), "api", None, None),
            ("AAA", dt.date(2026, 1, 6), None, float("nan"), 2.0, 4.0, None, None, None, T0, T0),
            ("BBB", dt.date(2026, 1, 5), 1.0, float("inf"), -0.0, 5.0, 2**60 + 3, 0.0, "", T0, None)]
    silver = spark.createDataFrame(rows, silver_frame(spark, [1.0]).schema)
    extra = silver.withColumns({"tags": F.array("source"), "exact": F.lit("12345678901234567890.12").cast("decimal(30,2)")})
    gold = I.gold_indicators(extra, with_prev_spreads=True)
    assert [f.dataType for f in gold.select(*extra.columns).schema] == [f.dataType for f in extra.schema]

    def printed(df):
        return sorted(map(repr, df.select(*extra.columns).collect()))

    assert printed(gold) == printed(extra)
    assert gold.where("isnan(open)").count() == 1 and gold.where("open is null").count() == 1


def test_gold_of_no_bars_is_empty(spark):
    assert I.gold_indicators(silver_frame(spark, [1.0]).where("false")).count() == 0


def test_extending_gold_equals_a_full_rebuild(spark):
    rng = random.Random(13)
    series = {"AAA": [30 + rng.gauss(0, 1) for _ in range(90)], "BBB": [5.0] * 70, "CCC": [1.0, 2.0, 3.0]}
    silver = None
    for symbol, closes in series.items():
        part = silver_frame(spark, closes, symbol)
        silver = part if silver is None else silver.unionByName(part)
    whole = {(r["symbol"], r["date"]): r for r in I.gold_indicators(silver).collect()}
    for cut in (dt.date(2026, 1, 6), dt.date(2026, 3, 10)):
        gold = I.gold_indicators(silver.where(F.col("date") <= cut))
        longer = I.extend_gold(gold, silver.where(F.col("date") > cut)).collect()
        assert len(longer) == len([1 for _, day in whole if day > cut])
        for row in longer:
            expected = whole[row["symbol"], row["date"]]
            for name, value in row.asDict().items():
                assert value == expected[name] or value == pytest.approx(expected[name], rel=1e-12, abs=1e-12), name

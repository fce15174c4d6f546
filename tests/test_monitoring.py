"""Run summaries, price revisions and market breadth on hand-made rows.

The responses below are made up for the tests.
"""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import RUNS_SCHEMA, T0, bronze_frame, data_dir, responses_frame
from tickvault.plans import monitoring as M
from tickvault.plans.over_tables import Tables, signal_backtest

HOUR = dt.timedelta(hours=1)


def _runs(spark):
    rows = [(1, "daily", T0), (2, "daily", T0 + HOUR), (3, "backfill", T0 + 2 * HOUR), (4, "backfill", T0 + 3 * HOUR), (5, "daily", T0)]
    return spark.createDataFrame([(i, j, None, None, None, 0, at) for i, j, at in rows], RUNS_SCHEMA)


def test_run_summary_counts_a_new_pair_once_and_shows_an_empty_backfill(spark):
    bronze = bronze_frame(spark, [("AAA", "2026-03-02", 1.0, T0)])
    daily = responses_frame(spark, [
        (1, 1, "AAA", "2026-03-02", 200, '{"close": 1}', T0), (2, 1, "BBB", "2026-03-02", 200, '{"close": 1}', T0),
        (3, 1, "BBB", "2026-03-02", 200, '{"close": 1}', T0), (4, 1, "CCC", "2026-03-02", 404, None, T0),
        (5, 2, "BBB", "2026-03-02", 200, '{"close": 2}', T0)])
    ranged = responses_frame(spark, [
        (6, 3, "AAA", "2026-03-02", 200, '{"results": [{"t": 1772773200000, "c": 2}]}', T0),
        (7, 4, "AAA", "2026-03-02", 200, '{"results": []}', T0)])
    got = {r[0]: tuple(r)[1:] for r in M.ingest_run_summary(bronze, _runs(spark), daily, ranged).collect()}
    assert got == {1: ("daily", 2, 1, 3, 2, "loaded"), 2: ("daily", 1, 0, 1, 0, "loaded"), 3: ("backfill", 1, 0, 1, 1, "loaded"),
                   4: ("backfill", 1, 0, 0, 0, "failed"), 5: ("daily", 0, 0, 0, 0, "empty")}


def test_revisions_need_a_later_response_with_another_close(spark):
    bronze = bronze_frame(spark, [(s, "2026-03-02", 10.0, T0) for s in ("AAA", "BBB", "CCC")] + [("DDD", "2026-03-02", 10.0, None)])
    daily = responses_frame(spark, [
        (1, 1, "AAA", "2026-03-02", 200, '{"close": 12}', T0 + HOUR), (2, 1, "AAA", "2026-03-02", 200, '{"close": 11}', T0 + 2 * HOUR),
        (3, 1, "BBB", "2026-03-02", 200, '{"close": 12}', T0 - HOUR), (4, 1, "CCC", "2026-03-02", 200, '{"close": 10}', T0 + HOUR),
        (5, 1, "DDD", "2026-03-02", 200, '{"close": 5}', T0)])
    got = {r["symbol"]: (r["landed_close"], r["ratio"]) for r in M.price_revisions(bronze, daily, daily.limit(0)).collect()}
    assert got == {"AAA": (11.0, 1.1), "DDD": (5.0, 0.5)}


def test_breadth_compares_with_the_preceding_row(spark):
    bronze = bronze_frame(spark, [("AAA", "2026-03-02", 1.0, T0), ("AAA", "2026-03-04", 2.0, T0), ("AAA", "2026-03-04", 3.0, T0),
                                  ("BBB", "2026-03-03", 5.0, T0), ("BBB", "2026-03-04", 4.0, T0), ("CCC", "2026-03-04", 1.0, T0)])
    got = {str(r["date"]): tuple(r)[1:5] for r in M.market_breadth(bronze).collect()}
    assert got == {"2026-03-02": (1, 0, 0, 0), "2026-03-03": (1, 0, 0, 0), "2026-03-04": (3, 1, 1, 1)}


def test_backtest_equals_pandas(spark):
    signals = M.settled_signals(Tables(spark, data_dir("odd")).bronze()).toPandas().sort_values(["symbol", "date"])
    got = {(r["composite_signal"], r["horizon"]): r for r in signal_backtest(spark, data_dir("odd")).collect()}
    seen = 0
    for horizon in (1, 5, 20):
        later = signals.groupby("symbol")["close"].shift(-horizon)
        rows = signals.assign(moved=later / signals["close"] - 1, rose=later > signals["close"])[later.notna()]
        for label, part in rows.groupby("composite_signal"):
            r, seen = got[label, horizon], seen + 1
            assert r["signals"] == len(part)
            expected = (part["moved"].mean(), part["moved"].median(), part["rose"].mean())
            assert np.allclose((r["mean_return"], r["median_return"], r["rise_share"]), expected, rtol=1e-9, atol=1e-12)
    assert seen == len(got)


def test_backfill_plan_covers_every_missing_day_once(spark):
    days = [f"2026-03-{d:02d}" for d in range(2, 12)]
    bars = [("ALL", d, 1.0, T0) for d in days]
    bars += [("GAP", days[2], 1.0, T0), ("GAP", days[8], 1.0, T0), ("GAP", days[0], 0.0, T0), ("GAP", days[6], 0.0, T0),
             ("GAP", days[6], None, T0), ("GAP", "2026-3-5", 1.0, T0), ("OFF", days[0], 1.0, T0)]
    expected = spark.createDataFrame([("ALL",), ("GAP",), ("NEW",)], "symbol string")
    plan = M.backfill_plan(bronze_frame(spark, bars), expected, max_days=4).collect()
    got = sorted((r["symbol"], str(r["start_date"]), str(r["end_date"]), r["missing_days"], r["blocked_days"]) for r in plan)
    assert got == [("GAP", days[3], days[6], 4, 1), ("GAP", days[7], days[7], 1, 0), ("GAP", days[9], days[9], 1, 0),
                   ("NEW", days[0], days[3], 4, 0), ("NEW", days[4], days[7], 4, 0), ("NEW", days[8], days[9], 2, 0)]
    assert M.backfill_plan(bronze_frame(spark, []), expected).count() == 0


def test_trades_equal_a_walk_through_each_series(spark):
    signals = M.settled_signals(Tables(spark, data_dir("odd")).bronze()).toPandas().sort_values(["symbol", "date"])
    want = []
    for symbol, rows in signals.groupby("symbol"):
        held, rows = None, list(zip(rows["date"], rows["close"], rows["composite_signal"]))
        for bar, (date, close, label) in enumerate(rows):
            if held is None and label in ("buy", "strong_buy"):
                held = (bar, date, close)
            elif held and label in ("sell", "strong_sell"):
                want.append((symbol, held[1], held[2], date, close, bar - held[0], close / held[2] - 1, True))
                held = None
        if held:
            date, close, _ = rows[-1]
            want.append((symbol, held[1], held[2], date, close, len(rows) - 1 - held[0], close / held[2] - 1, False))
    frame = spark.createDataFrame(signals[["symbol", "date", "close", "composite_signal"]])
    assert want and sorted(map(tuple, M.signal_trades(frame).collect())) == sorted(want)


def test_a_position_opened_on_the_last_row_ends_there(spark):
    rows = [("AAA", dt.date(2026, 3, day), float(day), label) for day, label in
            ((2, "sell"), (3, "buy"), (4, "hold"), (5, "strong_buy"), (6, "sell"), (9, "strong_sell"), (10, "buy"))]
    signals = spark.createDataFrame(rows, "symbol string, date date, close double, composite_signal string")
    got = [(r["entry_date"].day, r["exit_date"].day, r["bars_held"], r["closed"]) for r in M.signal_trades(signals).collect()]
    assert sorted(got) == [(3, 6, 3, True), (10, 10, 0, False)]
    assert M.signal_trades(signals.limit(0)).count() == 0


def test_restated_signals_equal_a_comparison_of_both_versions(spark):
    bronze = Tables(spark, data_dir("odd")).bronze()
    landed = sorted(r[0] for r in bronze.select("ingested_at").dropna().distinct().collect())
    known_at = landed[len(landed) // 2].astimezone(dt.timezone.utc)
    signals = lambda bars: {(r["symbol"], r["date"]): (r["close"], r["composite_signal"], r["signal_strength"])
                            for r in M.settled_signals(bars).collect()}
    known, current = signals(bronze.where(F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.lit(known_at)))), signals(bronze)
    want = {k: (*known[k], *current[k]) for k in known if known[k][2] != current[k][2]}
    got = {(r[0], r[1]): (r[2], r[4], r[6], r[3], r[5], r[7]) for r in M.signal_restatements(bronze, known_at).collect()}
    assert got == want
    assert M.signal_restatements(bronze, landed[-1].astimezone(dt.timezone.utc)).count() == 0


def test_risk_equals_pandas(spark):
    moves = {"AAA": (10.0, 12.0, 9.0, 9.9, 11.0), "BBB": (5.0, None, 6.0, 4.0, 4.4), "FLAT": (1.0,) * 5, "ONE": (3.0,)}
    bronze = bronze_frame(spark, [(s, f"2026-02-0{i + 2}", c, T0) for s, closes in moves.items() for i, c in enumerate(closes) if c])
    got = {r["symbol"]: r for r in M.risk_report(bronze, "AAA", dt.date(2026, 2, 13)).collect()}
    change = {s: pd.Series(closes, dtype=float).dropna().pct_change().dropna() for s, closes in moves.items()}
    for symbol, closes in moves.items():
        prices, r, own = pd.Series(closes, dtype=float).dropna(), got[symbol], change[symbol]
        both = pd.concat([own, change["AAA"]], axis=1, join="inner")
        beta = both.cov().iloc[0, 1] / both.iloc[:, 1].var() if len(both) > 1 else None
        want = (len(own), prices.iloc[-1] / prices.iloc[0] - 1, own.std() if len(own) > 1 else None, (prices / prices.cummax() - 1).min(), beta)
        assert tuple(r)[1:] == tuple(v if v is None else pytest.approx(v, abs=1e-12) for v in want), symbol
    flat = {r["symbol"]: r["beta"] for r in M.risk_report(bronze, "FLAT", dt.date(2026, 2, 13)).collect()}
    assert set(flat.values()) == {None}


def test_restatements_skip_symbols_with_newer_bars_only(spark, monkeypatch):
    known, later = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 9)
    bronze = bronze_frame(spark, [("NEW", "2026-03-02", 1.0, known), ("NEW", "2026-03-05", 2.0, later),
                                  ("OLD", "2026-03-02", 1.0, known), ("OLD", "2026-03-02", 2.0, later)])
    computed, compute = [], M.settled_signals

    def watched(bars):
        computed.extend(r["symbol"] for r in bars.collect())
        return compute(bars)

    monkeypatch.setattr(M, "settled_signals", watched)
    M.signal_restatements(bronze, known).collect()
    assert set(computed) == {"OLD"}


def test_bars_settle_alike_without_the_columns_after_the_close(spark):
    later = T0 + HOUR
    rows = [("AAA", "2026-03-02", 1.0, T0), ("AAA", "2026-03-02", 3.0, later), ("AAA", "2026-03-02", 2.0, later),
            ("BBB", "2026-03-02", 5.0, None), ("BBB", "2026-03-02", 4.0, None)]
    few = ["symbol", "date", "close", "ingested_at"]
    bronze = bronze_frame(spark, rows)
    got = M.settled_bars(bronze, few, parts=3).orderBy("symbol").collect()
    assert got == M.settled_bars(bronze).select(*few).orderBy("symbol").collect()
    assert [r["close"] for r in got] == [3.0, 5.0]

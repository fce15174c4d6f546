"""Cleaning: date parsing, invalid rows, deduplication and compaction."""

import datetime as dt

from frames import bronze_frame
from tickvault.operators import clean as C

T1 = dt.datetime(2026, 3, 1, 12, 0)
T2 = dt.datetime(2026, 3, 2, 12, 0)


def test_malformed_dates_become_null(spark):
    texts = ["2026-03-06", "2026-3-6", "2026/03/06", "06-03-2026", "2021-02-30", "bad", ""]
    df = bronze_frame(spark, [("AAA", t, 10.0, T1) for t in texts])
    got = [r["date"] for r in C.parse_bar_date(df).collect()]
    assert got == [dt.date(2026, 3, 6)] + [None] * 6


def test_invalid_bars_dropped(spark):
    rows = [("AAA", "2026-03-06", c, T1) for c in (None, 0.0, -1.0, float("nan"), 5.0)]
    rows.append((None, "2026-03-06", 5.0, T1))
    rows.append(("AAA", "bad", 5.0, T1))
    kept = C.drop_invalid_bars(C.parse_bar_date(bronze_frame(spark, rows))).collect()
    assert [(r["symbol"], r["close"]) for r in kept] == [("AAA", 5.0)]


def test_older_valid_row_beats_newer_invalid_in_silver_but_not_in_compaction(spark):
    rows = [("AAA", "2026-03-06", 10.0, T1), ("AAA", "2026-03-06", 0.0, T2)]
    df = bronze_frame(spark, rows)
    assert [r["close"] for r in C.silver_bars(df).collect()] == [10.0]
    assert [r["close"] for r in C.compact_bronze(df).collect()] == [0.0]


def test_dedup_keeps_latest_null_time_lowest_and_case_matters(spark):
    rows = [
        ("AAA", "2026-03-06", 10.0, None),
        ("AAA", "2026-03-06", 11.0, T1),
        ("aaa", "2026-03-06", 12.0, None),
        ("BBB", "2026-03-06", 13.0, T1),
        ("BBB", "2026-03-06", 14.0, T1),
    ]
    out = {(r["symbol"]): r for r in C.silver_bars(bronze_frame(spark, rows)).collect()}
    assert out["AAA"]["close"] == 11.0
    assert out["aaa"]["close"] == 12.0 and out["aaa"]["ingested_at"] is None
    # Tied rows: one whole row survives, the same one on every run.
    assert out["BBB"]["close"] in (13.0, 14.0)
    again = {(r["symbol"]): r for r in C.silver_bars(bronze_frame(spark, list(reversed(rows)))).collect()}
    assert again["BBB"]["close"] == out["BBB"]["close"]


def test_silver_is_stamped_once(spark):
    clock = dt.datetime(2026, 3, 14, 0, 0)
    rows = [("AAA", f"2026-03-0{d}", 10.0 + d, T1) for d in range(2, 7)]
    stamps = {r["transformed_at"] for r in C.silver_bars(bronze_frame(spark, rows), clock).collect()}
    assert stamps == {clock}

"""Decoding landed responses: the payload cases of both endpoints.

The response bodies below are made up for the tests.
"""

import datetime as dt

from frames import RUNS_SCHEMA, responses_frame
from tickvault.plans.jobs import JobReport, decode_job
from tickvault.sources import responses as R
from tickvault.sources.store import TableStore

TS = dt.datetime(2026, 3, 7, 21, 0)


def _daily(spark, cases):
    rows = [(i, 1, "AAA", "2026-03-06", st, body, TS) for i, (st, body) in enumerate(cases)]
    return responses_frame(spark, rows)


def test_daily_cases(spark):
    cases = [
        (200, '{"open": 10.0, "high": 10.8, "low": 9.9, "close": 10.5, "volume": 1200}'),
        (200, "{}"),
        (200, '{"volume": 12.9, "close": "2.5", "vwap": false, "open": null, "high": ""}'),
        (200, '{"close": "abc"}'),
        (200, '{"close": "1,234.50"}'),
        (200, '{"close": 1.5e2, "volume": 1.5e7}'),
        (403, '{"close": 1}'),
        (404, None),
        (500, '{"close": 1}'),
        (None, '{"close": 1}'),
        (200, '{"close": 10.5, "high": 11'),
        (200, "<html><body>upstream timeout</body></html>"),
        (200, "[1, 2]"),
        (200, '{"symbol": "ZZZ", "from": "2020-01-01", "close": 3}'),
    ]
    bars = {r["response_id"]: r for r in R.decode_daily_bars(_daily(spark, cases)).collect()}
    assert sorted(bars) == [0, 1, 2, 5, 13]
    assert (bars[0]["open"], bars[0]["close"], bars[0]["volume"]) == (10.0, 10.5, 1200)
    assert (bars[1]["open"], bars[1]["close"], bars[1]["volume"], bars[1]["vwap"]) == (0.0, 0.0, 0, 0.0)
    assert (bars[2]["volume"], bars[2]["close"], bars[2]["vwap"], bars[2]["open"], bars[2]["high"]) == (
        12, 2.5, 0.0, 0.0, 0.0)
    assert (bars[5]["close"], bars[5]["volume"]) == (150.0, 15_000_000)
    assert (bars[13]["symbol"], bars[13]["date"], bars[13]["source"]) == ("AAA", "2026-03-06", "market_api")


def _range(spark, cases):
    rows = [(i, 2, "AAA", "2026-03-02", st, body, TS) for i, (st, body) in enumerate(cases)]
    return responses_frame(spark, rows)


def test_range_cases(spark):
    # 1772773200000 ms is 2026-03-06 05:00 UTC.
    cases = [
        (200, '{"results": [{"t": 1772773200000, "o": 10.0, "h": 10.8, "l": 9.9, "c": 10.5, "v": 1200, "vw": 10.4},'
              ' {"t": 1772859600000, "o": 11, "c": "11.5", "v": 2.5e3}]}'),
        (200, '{"ticker": "AAA", "resultsCount": 0}'),
        (200, '{"results": []}'),
        (200, '{"results": [{"o": 1, "c": 2}]}'),
        (200, '{"results": [{"t": 1772773200000, "c": 2}, {"t": 1772859600000, "c": "n/a"}]}'),
        (500, '{"results": [{"t": 1772773200000, "c": 2}]}'),
        (200, "<html>upstream timeout</html>"),
    ]
    bars = R.decode_range_bars(_range(spark, cases)).orderBy("response_id", "bar_index").collect()
    got = [(r["response_id"], r["bar_index"], r["date"], r["close"], r["volume"], r["vwap"]) for r in bars]
    assert got == [
        (0, 0, "2026-03-06", 10.5, 1200, 10.4),
        (0, 1, "2026-03-07", 11.5, 2500, 0.0),
        (3, 0, "1970-01-01", 2.0, 0, 0.0),
    ]


def test_ingest_report_outcomes(spark):
    runs = spark.createDataFrame([(1, "daily", "2026-03-06", "2026-03-06", "2026-03-06", 0, TS)], RUNS_SCHEMA)
    later = TS + dt.timedelta(minutes=5)
    rows = [
        (1, 1, "AAA", "2026-03-06", 429, '{"status":"ERROR"}', TS),
        (2, 1, "AAA", "2026-03-06", 200, '{"close": 0}', later),
        (3, 1, "BBB", "2026-03-06", 404, None, TS),
        (4, 1, "CCC", "2026-03-06", 200, '{"close": "abc"}', TS),
        (5, 1, "DDD", "2026-03-06", None, None, TS),
        (6, 9, "EEE", "2026-03-06", 200, '{"close": 5}', TS),
    ]
    report = {r["symbol"]: r for r in R.ingest_report(runs, responses_frame(spark, rows)).collect()}
    assert (report["AAA"]["outcome"], report["AAA"]["responses"], report["AAA"]["bars"],
            report["AAA"]["zero_close_bars"]) == ("fetched", 2, 1, 1)
    assert report["BBB"]["outcome"] == "no_data"
    assert report["CCC"]["outcome"] == "unparsable"
    assert report["DDD"]["outcome"] == "error"
    assert report["EEE"]["job"] is None and report["EEE"]["outcome"] == "fetched"


def test_bodies_that_are_not_one_plain_object_give_no_bar(spark):
    cases = [
        (200, '{"close": 1} trailing'),
        (200, '{"close": 1} {"close": 2}'),
        (200, '{"close": 1}, {"close": 2}'),
        (200, "{'close': 1}"),
        (200, '{"close": "false"}'),
        (200, '{"close": " "}'),
        (200, ' {"close": 1} '),
        (200, '{"close": false, "note": "false"}'),
    ]
    assert {r["response_id"] for r in R.decode_daily_bars(_daily(spark, cases)).collect()} == {6, 7}


def test_an_impossible_time_rejects_only_its_own_response(spark):
    cases = [
        (200, '{"results": [{"t": 1e20, "c": 2}]}'),
        (200, '{"results": [{"t": 1772773200000, "c": 2}]}'),
        (200, '{"results": [{"t": 1772773200000, "c": 2}]} more'),
    ]
    assert [r["response_id"] for r in R.decode_range_bars(_range(spark, cases)).collect()] == [1]


def test_unusable_responses_are_counted(spark):
    runs = spark.createDataFrame([(1, "daily", "2026-03-06", "2026-03-06", "2026-03-06", 0, TS)], RUNS_SCHEMA)
    report = R.ingest_report(runs, _daily(spark, [(200, '{"close": 1} x'), (200, '{"close": 1}')]))
    row = report.collect()[0]
    assert (row["responses"], row["bars"]) == (2, 1)


def test_bodies_are_parsed_once_and_runs_need_no_join_on_responses(spark):
    daily = _daily(spark, [(200, '{"close": 1}')])
    runs = spark.createDataFrame([(1, "daily", "2026-03-06", "2026-03-06", "2026-03-06", 0, TS)], RUNS_SCHEMA)
    plan = R.bronze_batch(runs, daily)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and plan.count("Join") == 1


def test_rejected_responses_are_counted_and_kept_with_their_reason(spark, work_dir):
    later = TS + dt.timedelta(hours=1)
    daily = responses_frame(spark, [
        (1, 1, "AAA", "2026-03-06", 500, '{"close": 1}', later), (2, 7, "AAA", "2026-03-06", 200, "{}", TS),
        (3, 1, "BBB", "2026-03-06", 404, None, TS), (4, 1, "BBB", "2026-03-06", 200, "<html>", TS),
        (5, 1, "AAA", "2026-03-07", None, None, TS)])
    ranged = responses_frame(spark, [
        (6, 2, "BBB", "2026-03-06", 200, '{"results": [{"c": "abc"}]}', TS), (7, 2, "CCC", "2026-03-06", 429, "", TS),
        (8, 2, "CCC", "2026-03-06", 200, '{"results": []}', TS), (9, 2, "CCC", "2026-03-06", 200, '{"results": [{"c": 1}, {"c": 2}]}', TS)])
    report = JobReport()
    decoded = decode_job(TableStore(spark, work_dir), daily, ranged, report)
    got = {r["response_id"]: (r["endpoint"], r["body"], r["reason"], r["resolved"]) for r in R.rejected_responses(decoded).collect()}
    assert got == {
        1: ("daily", '{"close": 1}', "error", True), 3: ("daily", None, "no_data", False),
        4: ("daily", "<html>", "unparsable", False), 5: ("daily", None, "error", False),
        6: ("range", '{"results": [{"c": "abc"}]}', "unparsable", False), 7: ("range", "", "error", True)}
    assert report.stages == {"decode_daily": {"responses": 5, "rejected": 4, "bars": 1},
                             "decode_range": {"responses": 4, "rejected": 2, "bars": 2}}
    assert decoded.where("reason = 'fetched' and body is not null").count() == 0

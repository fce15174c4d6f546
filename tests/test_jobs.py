"""End-to-end jobs on the smallest tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from frames import RUNS_SCHEMA, bronze_frame, data_dir, responses_frame
from tickvault.operators.clean import silver_bars, stamp_transformed
from tickvault.operators.indicators import gold_indicators
from tickvault.plans import jobs as J
from tickvault.plans import monitoring as M
from tickvault.plans import over_tables as Q
from tickvault.plans.over_tables import Tables
from tickvault.sources.responses import bronze_batch
from tickvault.sources.store import AuditFailed, TableStore

RUN_DATE = "2026-03-13"
CLOCK = dt.datetime(2026, 3, 14, 0, 0)


def test_failed_audit_raises_and_keeps_live_silver(spark, work_dir):
    t = Tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, work_dir)
    J.ensure_bronze(store, [t.path("bronze_bars")])
    live = J.silver_job(store, t.expected_symbols(), CLOCK)
    before = live.count()
    published = store.table(J.SILVER).properties()
    expected = t.expected_symbols().unionByName(spark.createDataFrame([("NOSUCH",)], "symbol string"))
    with pytest.raises(AuditFailed) as failure:
        J.silver_job(store, expected, CLOCK)
    assert [r["name"] for r in failure.value.report if not r["passed"]] == ["symbols_complete"]
    assert store.table(J.SILVER).properties() == published
    assert store.table(J.SILVER).read().count() == before


def test_backfill_without_runs_raises(spark, work_dir):
    t = Tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, work_dir)
    with pytest.raises(RuntimeError):
        J.backfill_job(spark, store, t.sources(), "1999-01-01", "1999-01-31", [t.path("bronze_bars")])
    assert not store.table(J.SILVER).exists()


def test_retried_ingest_keeps_one_report_per_run(spark, work_dir, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, work_dir)
    J.ensure_bronze(store, [t.path("bronze_bars")])
    runs = t.fetch_runs().where(f"job = 'daily' and run_date = '{RUN_DATE}'")
    ids = {r["run_id"] for r in runs.collect()}
    real_apply = J.apply_runs

    def failing_apply(*args, **kwargs):
        raise RuntimeError("merge stopped before the Bronze commit")

    monkeypatch.setattr(J, "apply_runs", failing_apply)
    with pytest.raises(RuntimeError):
        J.ingest_runs(spark, store, t.sources(), runs)
    assert store.table(J.INGEST_REPORT).exists()
    monkeypatch.setattr(J, "apply_runs", real_apply)
    J.ingest_runs(spark, store, t.sources(), runs)

    report = store.table(J.INGEST_REPORT).read()
    per_pair = report.groupBy("run_id", "symbol").count()
    assert per_pair.where("count > 1").count() == 0
    assert {r["run_id"] for r in report.select("run_id").distinct().collect()} == ids


def test_an_empty_backfill_beside_a_full_one_fails_and_stays_pending(spark, work_dir):
    # The responses are made up for the test.
    start = dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame([(i, "backfill", None, "2026-01-01", "2026-03-01", 0, start + dt.timedelta(hours=i)) for i in (1, 2)], RUNS_SCHEMA)
    empty = (1, 1, "AAA", "2026-01-02", 200, '{"results": []}', start)
    full = (2, 2, "BBB", "2026-01-02", 200, '{"results": [{"t": 1767312000000, "c": 2}, {"t": 1767398400000, "c": 3}]}', start)
    store = TableStore(spark, work_dir)
    bronze = bronze_frame(spark, [("BBB", "2026-01-02", 1.0, start)])
    store.table(J.BRONZE).replace(bronze)
    none = responses_frame(spark, [])
    report = J.ingest_runs(spark, store, J.Sources(runs, none, responses_frame(spark, [empty, full])), runs, require_bars=True)
    done = report.stages["runs_0"]
    assert (done["runs"], done["failed_runs"], done["batch_rows"], done["rows_inserted"]) == (2, 1, 2, 1)
    assert [r["run_id"] for r in J.pending_runs(store, runs).collect()] == [1]

    late = (3, 1, "AAA", "2026-01-02", 200, '{"results": [{"t": 1767312000000, "c": 5}]}', start)
    J.ingest_runs(spark, store, J.Sources(runs, none, responses_frame(spark, [empty, late, full])), runs)
    got = {(r["symbol"], r["date"], r["close"]) for r in store.table(J.BRONZE).read().collect()}
    assert got == {("BBB", "2026-01-02", 1.0), ("BBB", "2026-01-03", 3.0), ("AAA", "2026-01-02", 5.0)}
    assert J.pending_runs(store, runs).count() == 0


@pytest.mark.parametrize("job, fault", [
    ("gold_job", lambda gold: gold.withColumn("volume", F.col("volume") + 1)),
    ("export_job", lambda fact: fact.where(F.col("RSI_14") < 50)),
    ("export_job", lambda fact: fact.withColumn("SMA_20", F.col("SMA_20") + 1)),
])
def test_readback_shows_faults_in_published_tables(spark, small_dir, monkeypatch, job, fault):
    publish = getattr(J, job)
    monkeypatch.setattr(J, job, lambda *args: fault(publish(*args)))
    with pytest.raises(RuntimeError, match="differs from Gold"):
        Q.published_readback(spark, small_dir)


def test_readback_returns_every_gold_row(spark, small_dir):
    assert Q.published_readback(spark, small_dir).count() == Tables(spark, small_dir).silver().count()


def test_merge_reports_batch_rows_and_inserted_rows(spark, small_dir, work_dir, monkeypatch):
    store, t = TableStore(spark, work_dir), Tables(spark, small_dir)
    monkeypatch.setattr(Q, "_store", lambda *args: store)
    merged = Q.merge_insert_only(spark, small_dir).count()
    info = {k: int(v) for k, v in store.table(J.BRONZE).properties().items() if k.endswith(("_rows", "_inserted"))}
    assert info["batch_rows"] == bronze_batch(t.fetch_runs(), t.daily_responses(), None).count()
    assert info["rows_inserted"] == merged - t.bronze().count() > 0


def test_signals_audit_counts_the_rows_of_gold(spark, small_dir, monkeypatch):
    def passed():
        return {r["name"]: r["passed"] for r in Q.audit_signals(spark, small_dir).collect()}["row_count"]

    signals = Q.G.signals_table
    assert passed()
    monkeypatch.setattr(Q.G, "signals_table", lambda gold: signals(gold).where("signal_strength > 0"))
    assert not passed()


def test_readback_of_odd_prices_and_large_volumes(spark, small_dir, monkeypatch):
    # Made up for the test: valid bars with NaN or missing prices and a volume beyond 2^53.
    odd = [("AAA", "2026-03-02", float("nan"), None, 1.0, 2.0, 2**60 + 1, float("nan"), "test", CLOCK),
           ("AAA", "2026-03-03", None, float("nan"), 1.0, 3.0, None, None, None, None)]
    bronze = Tables(spark, small_dir).bronze()
    monkeypatch.setattr(J, "ensure_bronze", lambda store, _: J.replace_bronze(
        store.table(J.BRONZE), bronze.unionByName(spark.createDataFrame(odd, bronze.schema))))
    got = Q.published_readback(spark, small_dir).where("symbol = 'AAA' and date >= '2026-03-02'").collect()
    assert [r["close"] for r in got] == [2.0, 3.0]


def test_revision_job_takes_over_the_revised_bars_once(spark, work_dir):
    t = Tables(spark, data_dir("sf0.001"))
    sources, store, first, second = t.sources(), TableStore(spark, work_dir), J.JobReport(), J.JobReport()
    # A made-up response that revises one stored bar.
    old = M.settled_bars(t.bronze()).orderBy("symbol", "date").first()
    landed = dt.datetime(2027, 1, 1)
    sources.daily_responses = responses_frame(spark, [
        (1, 1, old["symbol"], str(old["date"]), 200, f'{{"open": 7, "close": {old["close"] * 2}}}', landed)])
    sources.range_responses = t.range_responses().limit(0)
    gold = J.revision_job(store, sources, [t.path("bronze_bars")], CLOCK, first)
    got = gold.where((F.col("symbol") == old["symbol"]) & (F.col("date") == old["date"])).first()
    assert (got["open"], got["close"], got["ingested_at"]) == (7.0, old["close"] * 2, landed)
    bronze = store.table(J.BRONZE).read()
    assert bronze.count() == t.bronze().count() + 1
    assert_same(gold.toPandas(), gold_indicators(stamp_transformed(M.settled_bars(bronze), CLOCK)).toPandas())
    J.revision_job(store, sources, None, CLOCK, second)
    assert [r.stages["revisions"]["rows_inserted"] for r in (first, second)] == [1, 0]

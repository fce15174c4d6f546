"""Every query of the library, run over a folder of Parquet tables.

The folder holds ``bronze_bars``, ``universe``, ``fetch_runs``,
``daily_responses`` and ``range_responses`` (one ``<name>.parquet`` each).
Each function takes ``(spark, data_dir)`` and returns a DataFrame; the
parameters use the defaults a scheduled run over that data would use.  Jobs
that publish tables write them to a fresh folder below the session's
checkpoint directory (see :func:`tickvault.session.fresh_work_dir`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import audit as A
from tickvault.operators import clean as C
from tickvault.operators import indicators as I
from tickvault.operators import signals as G
from tickvault.plans import jobs as J
from tickvault.plans import monitoring as M
from tickvault.plans import serving as S
from tickvault.schemas import BRONZE_SCHEMA, UNIVERSE_SCHEMA
from tickvault.session import fresh_work_dir
from tickvault.sources import catalog
from tickvault.sources import export as X
from tickvault.sources import responses as R
from tickvault.sources.store import TableStore, report_frame

#: Last trading day in the landed Bronze table, and the dashboard's default range.
AS_OF = "2026-02-13"
RANGE = "6M"
DAILY_RUN_DATE = "2026-03-13"
BACKFILL_RANGE = ("2025-12-01", "2026-03-14")
READBACK_DATE = "2026-02-13"


class Tables:
    """Readers of the input tables, each with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def bronze(self) -> DataFrame:
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(self.path("bronze_bars"))

    def universe(self) -> DataFrame:
        return self.spark.read.schema(UNIVERSE_SCHEMA).parquet(self.path("universe"))

    def expected_symbols(self) -> DataFrame:
        return self.universe().where(F.col("active")).select("symbol")

    def fetch_runs(self) -> DataFrame:
        return R.read_fetch_runs(self.spark, self.path("fetch_runs"))

    def daily_responses(self) -> DataFrame:
        return R.read_responses(self.spark, self.path("daily_responses"))

    def range_responses(self) -> DataFrame:
        return R.read_responses(self.spark, self.path("range_responses"))

    def sources(self) -> J.Sources:
        return J.Sources(self.fetch_runs(), self.daily_responses(), self.range_responses(),
                         self.universe())

    def silver(self, clock: dt.datetime | None = None, parts: int = 0) -> DataFrame:
        return C.silver_bars(self.bronze(), clock, parts)

    def gold(self, with_prev_spreads: bool = False) -> DataFrame:
        return I.gold_indicators(self.silver(), with_prev_spreads=with_prev_spreads)

    def signals_full(self) -> DataFrame:
        """Gold with every signal column, in one shuffle after deduplication."""
        return G.with_signals(self.gold(with_prev_spreads=True))

    def signals(self) -> DataFrame:
        return G.signals_table(self.gold(with_prev_spreads=True))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_work_dir(spark, label))


def _materialized_gold(spark: SparkSession, t: Tables, label: str) -> tuple[TableStore, DataFrame]:
    """Gold written once to a work table, so that several facts read it back
    without recomputing the indicators."""
    store, rows = _store(spark, label), t.bronze().count()
    return store, J.store_gold(store, t.silver(parts=X.buckets_for(rows)), rows)


# Cleaning ---------------------------------------------------------------------

def parse_bar_date(spark, data_dir):
    return C.parse_bar_date(Tables(spark, data_dir).bronze())


def drop_invalid_bars(spark, data_dir):
    return C.drop_invalid_bars(C.parse_bar_date(Tables(spark, data_dir).bronze()))


def dedup_latest(spark, data_dir):
    bars = C.drop_invalid_bars(C.parse_bar_date(Tables(spark, data_dir).bronze()))
    return C.dedup_latest(bars)


def stamp_transformed(spark, data_dir):
    return C.stamp_transformed(Tables(spark, data_dir).bronze())


def silver_bars(spark, data_dir):
    return Tables(spark, data_dir).silver()


def compact_bronze(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "compact")
    J.ensure_bronze(store, [t.path("bronze_bars")])
    J.compact_bronze_table(store)
    return store.table(J.BRONZE).read()


def layer_row_counts(spark, data_dir):
    return J.layer_row_counts(Tables(spark, data_dir).bronze())


def approx_symbols_per_day(spark, data_dir):
    return S.approx_symbols_per_day(Tables(spark, data_dir).silver())


# Indicators -------------------------------------------------------------------

def sma(spark, data_dir):
    return I.sma(Tables(spark, data_dir).silver()).select("symbol", "date", "close", "sma_20", "sma_50")


def ema(spark, data_dir):
    return I.ema(Tables(spark, data_dir).silver().select("symbol", "date", "close"))


def rsi(spark, data_dir):
    return I.rsi(Tables(spark, data_dir).silver()).select("symbol", "date", "close", "rsi_14")


def macd(spark, data_dir):
    return I.macd(Tables(spark, data_dir).silver().select("symbol", "date", "close"))


def bollinger_bands(spark, data_dir):
    return I.bollinger_bands(Tables(spark, data_dir).silver()).select(
        "symbol", "date", "close", "bb_upper", "bb_middle", "bb_lower")


def gold_indicators(spark, data_dir):
    return Tables(spark, data_dir).gold()


# Signals ----------------------------------------------------------------------

def signal_rsi(spark, data_dir):
    return G.signal_rsi(I.rsi(Tables(spark, data_dir).silver())).select("symbol", "date", "rsi_14", "signal_rsi")


def signal_macd_cross(spark, data_dir):
    return Tables(spark, data_dir).signals_full().select(
        "symbol", "date", "macd_line", "macd_signal", "signal_macd")


def signal_bollinger(spark, data_dir):
    return G.signal_bollinger(I.bollinger_bands(Tables(spark, data_dir).silver())).select(
        "symbol", "date", "close", "bb_lower", "bb_upper", "signal_bb")


def signal_sma_cross(spark, data_dir):
    return G.signal_sma_cross(I.sma(Tables(spark, data_dir).silver())).select(
        "symbol", "date", "sma_20", "sma_50", "signal_sma_cross")


def signal_votes(spark, data_dir):
    return Tables(spark, data_dir).signals_full().select(
        "symbol", "date", "signal_rsi", "signal_macd", "signal_bb", "signal_sma_cross",
        "bullish_count", "bearish_count")


def composite_signal(spark, data_dir):
    return Tables(spark, data_dir).signals_full().select(
        "symbol", "date", "bullish_count", "bearish_count", "composite_signal")


def signal_strength(spark, data_dir):
    return Tables(spark, data_dir).signals_full().select(
        "symbol", "date", "bullish_count", "bearish_count", "signal_strength")


def signals_table(spark, data_dir):
    return Tables(spark, data_dir).signals()


# Audits -----------------------------------------------------------------------

def audit_row_count(spark, data_dir):
    return A.run_check(Tables(spark, data_dir).silver(), A.row_count(1))


def _staged(spark, label: str, df: DataFrame) -> DataFrame:
    """Write ``df`` once to a work table and read it back, as a publish job
    stages a layer before auditing it."""
    table = _store(spark, label).table("staged")
    table.replace(df)
    return table.read()


def audit_row_count_matches(spark, data_dir):
    silver = _staged(spark, "silver", Tables(spark, data_dir).silver())
    return A.run_check(I.gold_indicators(silver), A.row_count_matches(silver))


def audit_no_nulls(spark, data_dir):
    bars = C.parse_bar_date(Tables(spark, data_dir).bronze())
    checks = [A.no_nulls(c) for c in ("symbol", "date", "close")]
    return A.run_checks(bars, checks, details=("observed",)).select(
        "name", "passed", "observed", "message")


def audit_symbols_complete(spark, data_dir):
    t = Tables(spark, data_dir)
    return A.run_check(t.silver(), A.symbols_complete(t.expected_symbols()))


def audit_column_range(spark, data_dir):
    return A.run_check(Tables(spark, data_dir).silver(), A.column_range("close", *A.CLOSE_BOUNDS))


def audit_silver(spark, data_dir):
    t = Tables(spark, data_dir)
    return A.audit_silver(t.silver(), t.expected_symbols())


def audit_gold(spark, data_dir):
    t = Tables(spark, data_dir)
    silver = _staged(spark, "silver", t.silver())
    return A.audit_gold(I.gold_indicators(silver), silver, t.expected_symbols())


def audit_signals(spark, data_dir):
    t = Tables(spark, data_dir)
    gold = _staged(spark, "gold", t.gold())
    return A.audit_signals(G.signals_table(gold), gold, t.expected_symbols())


# Sources and sinks ------------------------------------------------------------

def decode_daily_bars(spark, data_dir):
    """The bars of all daily responses; the rejected responses are stored beside them, counted."""
    return R.daily_bars(J.decode_job(_store(spark, "decode"), daily=Tables(spark, data_dir).daily_responses()))


def decode_range_bars(spark, data_dir):
    """The bars of all range responses; the rejected responses are stored beside them, counted."""
    return R.range_bars(J.decode_job(_store(spark, "decode"), ranged=Tables(spark, data_dir).range_responses()))


def rejected_responses(spark, data_dir):
    """Every landed response that can't be decoded, and whether another one has made up for it."""
    t = Tables(spark, data_dir)
    return R.rejected_responses(J.decode_job(_store(spark, "rejected"), t.daily_responses(), t.range_responses()))


def ingest_report(spark, data_dir):
    t = Tables(spark, data_dir)
    return R.ingest_report(t.fetch_runs(), t.daily_responses(), t.range_responses())


def bronze_batch(spark, data_dir):
    t = Tables(spark, data_dir)
    return R.bronze_batch(t.fetch_runs(), t.daily_responses(), t.range_responses())


def merge_insert_only(spark, data_dir):
    """Merge the daily bars into a Bronze table laid out by month and read it back. The table's
    properties hold the batch's rows and the rows inserted."""
    t = Tables(spark, data_dir)
    store = _store(spark, "merge")
    J.ensure_bronze(store, [t.path("bronze_bars")])
    J.merge_batch(store, R.bronze_batch(t.fetch_runs(), t.daily_responses(), None))
    return store.table(J.BRONZE).read()


def layer_roundtrip(spark, data_dir):
    t = Tables(spark, data_dir)
    return catalog.layer_roundtrip(spark, t.bronze(), fresh_work_dir(spark, "layers"))


def write_audit_publish(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "publish")
    table = store.table(J.SILVER)
    expected = t.expected_symbols()
    rows = table.write_audit_publish(t.silver(), lambda staged: A.audit_silver(staged, expected))
    return report_frame(spark, rows)


def fact_prices(spark, data_dir):
    # Gold has the rows of Silver, so the price columns need no indicators.
    return X.fact_prices(Tables(spark, data_dir).silver())


def fact_indicators(spark, data_dir):
    return X.fact_indicators(Tables(spark, data_dir).gold())


def fact_signals(spark, data_dir):
    return X.fact_signals(Tables(spark, data_dir).signals())


def export_serving_table(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "export")
    return X.export_serving_table(store, X.PRICE_FACT, X.fact_prices(t.silver()))


def layer_readback(spark, data_dir):
    return S.layer_readback(Tables(spark, data_dir).bronze(), READBACK_DATE)


# Jobs -------------------------------------------------------------------------

def silver_job(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "silver-job")
    J.ensure_bronze(store, [t.path("bronze_bars")])
    return J.silver_job(store, t.expected_symbols())


def gold_job(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "gold-job")
    J.ensure_bronze(store, [t.path("bronze_bars")])
    J.silver_job(store, t.expected_symbols())
    return J.gold_job(store, t.expected_symbols())


def signals_job(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "signals-job")
    rows = t.bronze().count()
    J.store_gold(store, t.silver(parts=X.buckets_for(rows)), rows)
    live, _snapshot = J.signals_job(store, t.expected_symbols())
    return live


def export_job(spark, data_dir):
    t = Tables(spark, data_dir)
    store, _gold = _materialized_gold(spark, t, "export-job")
    return J.export_job(store)


def daily_job(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "daily-job")
    return J.daily_job(spark, store, t.sources(), DAILY_RUN_DATE, [t.path("bronze_bars")])


def backfill_job(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "backfill-job")
    start, end = BACKFILL_RANGE
    return J.backfill_job(spark, store, t.sources(), start, end, [t.path("bronze_bars")])


def revision_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return J.revision_job(_store(spark, "revision-job"), t.sources(), [t.path("bronze_bars")])


def run_replay(spark, data_dir):
    t = Tables(spark, data_dir)
    store = _store(spark, "replay")
    return J.run_replay(spark, store, t.sources(), [t.path("bronze_bars")])


# Serving ----------------------------------------------------------------------

def price_indicator_series(spark, data_dir):
    t = Tables(spark, data_dir)
    rows = t.bronze().count()
    parts = X.buckets_for(rows)
    prices, indicators = J.publish_series(_store(spark, "series"), t.silver(parts=parts), rows)
    return S.price_indicator_series(prices, indicators, AS_OF, RANGE, parts=parts)


def weekly_series(spark, data_dir):
    """Weekly candles from the two stored facts, with bars landed at the same moment settled."""
    store = _store(spark, "weekly")
    bronze = Tables(spark, data_dir).bronze()
    rows = bronze.count()
    J.store_gold(store, C.stamp_transformed(M.settled_bars(bronze, parts=X.buckets_for(rows))), rows)
    indicators = J.export_job(store)
    return S.weekly_series(store.read(X.PRICE_FACT), indicators)


def signal_series(spark, data_dir):
    return S.signal_series(Tables(spark, data_dir).signals(), AS_OF, RANGE)


def lookback_range(spark, data_dir):
    return S.lookback_range(Tables(spark, data_dir).silver(), AS_OF)


def latest_metrics(spark, data_dir):
    return S.latest_metrics(Tables(spark, data_dir).gold(), AS_OF, RANGE)


def multi_range_metrics(spark, data_dir):
    return S.multi_range_metrics(Tables(spark, data_dir).gold(), AS_OF)


def latest_date_snapshot(spark, data_dir):
    t = Tables(spark, data_dir)
    valid = C.drop_invalid_bars(C.parse_bar_date(t.bronze()))
    return S.latest_date_snapshot(t.signals(), valid.select(F.max("date")).scalar())


def latest_signal(spark, data_dir):
    return S.latest_signal(Tables(spark, data_dir).signals(), AS_OF, RANGE)


def signal_breakdown(spark, data_dir):
    return S.signal_breakdown(Tables(spark, data_dir).signals(), AS_OF, RANGE)


def recent_signals(spark, data_dir):
    return S.recent_signals(Tables(spark, data_dir).signals(), AS_OF, RANGE)


def chart_series(spark, data_dir):
    return S.chart_series(Tables(spark, data_dir).signals_full(), AS_OF, RANGE)


def dashboard_snapshot(spark, data_dir):
    return S.dashboard_snapshot(Tables(spark, data_dir).signals(), AS_OF, RANGE)


def symbol_coverage(spark, data_dir):
    t = Tables(spark, data_dir)
    return S.symbol_coverage(_staged(spark, "coverage", t.silver()), t.expected_symbols())


def _checksum(rows: DataFrame) -> Row:
    """The number of rows and the sum of their hashes, which don't depend on the rows' order."""
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first()


def _require_same_rows(name: str, stored: DataFrame, expected: DataFrame) -> None:
    """Raise when a stored table's rows, all columns included, are not the expected ones.

    Both sides are only summed up. Differing rows are looked for when the sums differ.
    """
    if tuple(_checksum(stored)) == tuple(_checksum(expected)):
        return
    sides = stored.withColumn("_side", F.lit(1)).unionByName(expected.withColumn("_side", F.lit(-1)))
    differing = sides.groupBy(*stored.columns).agg(F.sum("_side").alias("_surplus")).where("_surplus != 0")
    row = differing.first()
    raise RuntimeError(f"published {name} differs from Gold, for example: {row and row.asDict()}")


def published_readback(spark, data_dir):
    """Publish Silver, Gold and the indicator fact, then read all three back. Raises when the
    stored Silver or fact differs from Gold in any row or value."""
    t = Tables(spark, data_dir)
    store = _store(spark, "readback")
    J.ensure_bronze(store, [t.path("bronze_bars")])
    J.silver_job(store, t.expected_symbols())
    gold = J.gold_job(store, t.expected_symbols())
    fact = J.export_job(store)
    silver = S.silver_readback(store.table(J.SILVER).read())
    _require_same_rows("Silver", silver, gold.select(*silver.columns))
    _require_same_rows("indicator fact", fact, X.warehouse_typed(X.fact_indicators(gold)))
    return S.gold_readback(gold, store.table(J.GOLD).buckets())


# Monitoring -------------------------------------------------------------------

def ingest_run_summary(spark, data_dir):
    t = Tables(spark, data_dir)
    return M.ingest_run_summary(t.bronze(), t.fetch_runs(), t.daily_responses(), t.range_responses())


def price_revisions(spark, data_dir):
    t = Tables(spark, data_dir)
    return M.price_revisions(t.bronze(), t.daily_responses(), t.range_responses())


def market_breadth(spark, data_dir):
    return M.market_breadth(Tables(spark, data_dir).bronze())


def signal_backtest(spark, data_dir):
    returns = M.signal_returns(Tables(spark, data_dir).bronze())
    return M.signal_backtest(_staged(spark, "backtest", returns))


def signal_trades(spark, data_dir):
    return M.signal_trades(M.settled_signals(Tables(spark, data_dir).bronze()))


def signal_restatements(spark, data_dir, known_at=dt.datetime(2026, 1, 31, tzinfo=dt.timezone.utc)):
    return M.signal_restatements(Tables(spark, data_dir).bronze(), known_at)


def risk_report(spark, data_dir, benchmark="QVX"):
    return M.risk_report(Tables(spark, data_dir).bronze(), benchmark)


def backfill_plan(spark, data_dir):
    t = Tables(spark, data_dir)
    return M.backfill_plan(t.bronze(), t.expected_symbols())

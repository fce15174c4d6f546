"""Each query over the input tables equals its DuckDB reference SQL."""

import pytest

from compare import assert_same, duckdb_frame
from frames import data_dir
from tickvault.operators import audit_sql, clean_sql, indicators_sql, signals_sql
from tickvault.plans import over_tables as Q
from tickvault.plans import serving_sql
from tickvault.sources import responses_sql

CASES = {
    "parse_bar_date": (Q.parse_bar_date, clean_sql.PARSED_BARS),
    "drop_invalid_bars": (Q.drop_invalid_bars, clean_sql.VALID_BARS),
    "dedup_latest": (Q.dedup_latest, clean_sql.DEDUP_LATEST),
    "stamp_transformed": (Q.stamp_transformed, clean_sql.STAMP_TRANSFORMED),
    "silver_bars": (Q.silver_bars, clean_sql.SILVER_BARS),
    "compact_bronze": (Q.compact_bronze, clean_sql.COMPACT_BRONZE),
    "layer_readback": (Q.layer_readback, clean_sql.LAYER_READBACK),
    "gold_indicators": (Q.gold_indicators, indicators_sql.GOLD_INDICATORS),
    "ema": (Q.ema, indicators_sql.EMA),
    "sma": (Q.sma, indicators_sql.SMA),
    "rsi": (Q.rsi, indicators_sql.RSI),
    "bollinger_bands": (Q.bollinger_bands, indicators_sql.BOLLINGER_BANDS),
    "macd": (Q.macd, indicators_sql.MACD),
    "export_serving_table": (Q.export_serving_table, indicators_sql.EXPORT_PRICES),
    "fact_prices": (Q.fact_prices, indicators_sql.FACT_PRICES),
    "fact_indicators": (Q.fact_indicators, indicators_sql.FACT_INDICATORS),
    "fact_signals": (Q.fact_signals, signals_sql.SIGNALS_TABLE),
    "export_job": (Q.export_job, indicators_sql.EXPORT_INDICATORS),
    "silver_job": (Q.silver_job, clean_sql.SILVER_BARS),
    "gold_job": (Q.gold_job, indicators_sql.GOLD_INDICATORS),
    "signals_job": (Q.signals_job, signals_sql.SIGNALS_TABLE),
    "layer_roundtrip": (Q.layer_roundtrip, "SELECT * FROM bronze_bars"),
    "signals_table": (Q.signals_table, signals_sql.SIGNALS_TABLE),
    "signal_votes": (Q.signal_votes, signals_sql.SIGNAL_VOTES),
    "signal_rsi": (Q.signal_rsi, signals_sql.SIGNAL_RSI),
    "signal_macd_cross": (Q.signal_macd_cross, signals_sql.SIGNAL_MACD_CROSS),
    "signal_bollinger": (Q.signal_bollinger, signals_sql.SIGNAL_BOLLINGER),
    "signal_sma_cross": (Q.signal_sma_cross, signals_sql.SIGNAL_SMA_CROSS),
    "composite_signal": (Q.composite_signal, signals_sql.COMPOSITE_SIGNAL),
    "signal_strength": (Q.signal_strength, signals_sql.SIGNAL_STRENGTH),
    "audit_silver": (Q.audit_silver, audit_sql.AUDIT_SILVER),
    "audit_gold": (Q.audit_gold, audit_sql.AUDIT_GOLD),
    "audit_signals": (Q.audit_signals, audit_sql.AUDIT_SIGNALS),
    "audit_symbols_complete": (Q.audit_symbols_complete, audit_sql.AUDIT_SYMBOLS_COMPLETE),
    "audit_no_nulls": (Q.audit_no_nulls, audit_sql.AUDIT_NO_NULLS),
    "audit_row_count": (Q.audit_row_count, audit_sql.AUDIT_ROW_COUNT),
    "audit_row_count_matches": (Q.audit_row_count_matches, audit_sql.AUDIT_ROW_COUNT_MATCHES),
    "audit_column_range": (Q.audit_column_range, audit_sql.AUDIT_COLUMN_RANGE),
    "decode_daily_bars": (Q.decode_daily_bars, responses_sql.DECODE_DAILY_BARS),
    "decode_range_bars": (Q.decode_range_bars, responses_sql.DECODE_RANGE_BARS),
    "rejected_responses": (Q.rejected_responses, responses_sql.REJECTED_RESPONSES),
    "ingest_report": (Q.ingest_report, responses_sql.INGEST_REPORT),
    "bronze_batch": (Q.bronze_batch, responses_sql.BRONZE_BATCH),
    "merge_insert_only": (Q.merge_insert_only, responses_sql.MERGE_INSERT_ONLY),
    "lookback_range": (Q.lookback_range, serving_sql.LOOKBACK_RANGE),
    "multi_range_metrics": (Q.multi_range_metrics, serving_sql.MULTI_RANGE_METRICS),
    "latest_metrics": (Q.latest_metrics, serving_sql.LATEST_METRICS),
    "latest_signal": (Q.latest_signal, serving_sql.LATEST_SIGNAL),
    "signal_series": (Q.signal_series, serving_sql.SIGNAL_SERIES),
    "dashboard_snapshot": (Q.dashboard_snapshot, serving_sql.DASHBOARD_SNAPSHOT),
    "latest_date_snapshot": (Q.latest_date_snapshot, serving_sql.LATEST_DATE_SNAPSHOT),
    "signal_breakdown": (Q.signal_breakdown, serving_sql.SIGNAL_BREAKDOWN),
    "price_indicator_series": (Q.price_indicator_series, serving_sql.PRICE_INDICATOR_SERIES),
    "weekly_series": (Q.weekly_series, serving_sql.WEEKLY_SERIES),
    "chart_series": (Q.chart_series, serving_sql.CHART_SERIES),
    "recent_signals": (Q.recent_signals, serving_sql.RECENT_SIGNALS),
    "layer_row_counts": (Q.layer_row_counts, serving_sql.LAYER_ROW_COUNTS),
    "symbol_coverage": (Q.symbol_coverage, serving_sql.SYMBOL_COVERAGE),
}

IGNORED = ("transformed_at", "TRANSFORMED_AT", "message")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(query(spark, folder).toPandas(), duckdb_frame(folder, sql), ignore=IGNORED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_symbols_per_day_estimate_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = Q.approx_symbols_per_day(spark, folder).toPandas()
    exact = duckdb_frame(folder, clean_sql.EXACT_SYMBOLS_PER_DAY)
    got["date"] = got["date"].astype("datetime64[us]")
    exact["date"] = exact["date"].astype("datetime64[us]")
    merged = got.merge(exact, on="date", how="outer", suffixes=("", "_exact"))
    assert merged["symbols_estimate"].notna().all() and merged["symbols_estimate_exact"].notna().all()
    error = (merged["symbols_estimate"] - merged["symbols_estimate_exact"]).abs() / merged["symbols_estimate_exact"]
    assert error.max() <= 0.05

"""Reference SQL (DuckDB) for the serving queries at their scheduled defaults
(as-of 2026-02-13, range 6M: 2025-08-17 to 2026-02-13)."""

from tickvault.operators.clean_sql import DEDUP_LATEST, LATEST_ORDER, PARSED_BARS, VALID_BARS
from tickvault.operators.indicators_sql import GOLD_INDICATORS
from tickvault.operators.signals_sql import SIGNALS_FULL, SIGNALS_TABLE

AS_OF = "DATE '2026-02-13'"
START_6M = "DATE '2025-08-17'"
IN_6M = f"date BETWEEN {START_6M} AND {AS_OF}"

RANGES = f"""
SELECT * FROM (VALUES ('1M', {AS_OF} - INTERVAL 30 DAY), ('3M', {AS_OF} - INTERVAL 90 DAY),
                      ('6M', {AS_OF} - INTERVAL 180 DAY), ('1Y', {AS_OF} - INTERVAL 365 DAY),
                      ('YTD', date_trunc('year', {AS_OF}))) AS r(range_code, start_ts)
"""

LOOKBACK_RANGE = f"""
SELECT r.range_code, CAST(r.start_ts AS DATE) AS start_date, {AS_OF} AS end_date,
       CAST(count(s.symbol) AS BIGINT) AS bars, CAST(count(DISTINCT s.symbol) AS BIGINT) AS symbols
FROM ({RANGES}) AS r
LEFT JOIN ({DEDUP_LATEST}) AS s ON s.date BETWEEN CAST(r.start_ts AS DATE) AND {AS_OF}
GROUP BY r.range_code, r.start_ts
"""


def _metrics(rows: str, partition: str) -> str:
    return f"""
SELECT {partition}, date, close,
       CASE WHEN prev IS NULL THEN 0.0 ELSE close - prev END AS change,
       CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE (close - prev) / prev * 100.0 END AS pct_change,
       rsi_14, sma_20, sma_50, macd_line
FROM (
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY date DESC) AS rn,
         lead(close) OVER (PARTITION BY {partition} ORDER BY date DESC) AS prev
  FROM ({rows}) AS x
) AS y WHERE rn = 1
"""


LATEST_METRICS = _metrics(f"SELECT * FROM ({GOLD_INDICATORS}) AS g WHERE {IN_6M}", "symbol")

MULTI_RANGE_METRICS = _metrics(
    f"SELECT g.*, r.range_code FROM ({GOLD_INDICATORS}) AS g JOIN ({RANGES}) AS r "
    f"ON g.date BETWEEN CAST(r.start_ts AS DATE) AND {AS_OF}",
    "range_code, symbol")

_LATEST_SIGNAL_ROWS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM ({SIGNALS_TABLE}) AS s WHERE {IN_6M}
) AS x WHERE rn = 1
"""

_LABEL = ("CASE composite_signal WHEN 'strong_buy' THEN 'Strong Buy' WHEN 'buy' THEN 'Buy' "
          "WHEN 'neutral' THEN 'Neutral' WHEN 'sell' THEN 'Sell' WHEN 'strong_sell' THEN 'Strong Sell' END")

LATEST_SIGNAL = f"""
SELECT symbol, date, composite_signal, {_LABEL} AS signal_label, signal_strength,
       bullish_count, bearish_count
FROM ({_LATEST_SIGNAL_ROWS}) AS l
"""

SIGNAL_BREAKDOWN = f"""
SELECT symbol, date, 'RSI' AS component, upper(signal_rsi) AS label FROM ({_LATEST_SIGNAL_ROWS}) l
UNION ALL SELECT symbol, date, 'MACD Cross', upper(signal_macd) FROM ({_LATEST_SIGNAL_ROWS}) l
UNION ALL SELECT symbol, date, 'Bollinger', upper(signal_bb) FROM ({_LATEST_SIGNAL_ROWS}) l
UNION ALL SELECT symbol, date, 'SMA Cross', upper(signal_sma_cross) FROM ({_LATEST_SIGNAL_ROWS}) l
"""

SIGNAL_SERIES = f"""
SELECT symbol, date, close, rsi_14, signal_rsi, signal_macd, signal_bb, signal_sma_cross,
       bullish_count, bearish_count, composite_signal, signal_strength
FROM ({SIGNALS_TABLE}) AS s WHERE {IN_6M} ORDER BY symbol, date
"""

PRICE_INDICATOR_SERIES = f"""
SELECT symbol, date, open, high, low, close, volume, sma_20, sma_50, rsi_14, macd_line, macd_signal,
       macd_histogram, bb_upper, bb_middle, bb_lower
FROM ({GOLD_INDICATORS}) AS g WHERE {IN_6M} ORDER BY symbol, date
"""

CHART_SERIES = f"""
SELECT symbol, date, macd_histogram,
       CASE WHEN coalesce(macd_histogram, 0) < 0 THEN 'negative' ELSE 'non_negative' END
         AS histogram_direction,
       signal_strength,
       CASE WHEN signal_strength >= 0.25 THEN 'buy' WHEN signal_strength <= -0.25 THEN 'sell'
            ELSE 'neutral' END AS strength_zone
FROM ({SIGNALS_FULL}) AS s WHERE {IN_6M}
"""

DASHBOARD_SNAPSHOT = f"""
SELECT m.symbol, m.date, m.close, m.change, m.pct_change, m.rsi_14, m.sma_20, m.sma_50, m.macd_line,
       l.composite_signal, l.signal_label, l.signal_strength, l.bullish_count, l.bearish_count
FROM ({LATEST_METRICS}) AS m JOIN ({LATEST_SIGNAL}) AS l ON l.symbol = m.symbol
"""

LATEST_DATE_SNAPSHOT = f"""
SELECT symbol, date, close, rsi_14, composite_signal, signal_strength, signal_rsi, signal_macd,
       signal_bb, signal_sma_cross
FROM ({SIGNALS_TABLE}) AS s
WHERE date = (SELECT max(date) FROM ({SIGNALS_TABLE}) AS t)
ORDER BY symbol
"""

RECENT_SIGNALS = f"""
SELECT symbol, strftime(date, '%Y-%m-%d') AS date, close, signal_rsi AS "RSI", signal_macd AS "MACD",
       signal_bb AS "Bollinger", signal_sma_cross AS "SMA Cross", bullish_count AS "Bullish",
       bearish_count AS "Bearish", composite_signal AS "Composite",
       printf('%+.2f', signal_strength) AS "Strength"
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM ({SIGNALS_TABLE}) AS s WHERE {IN_6M}
) AS x WHERE rn <= 10
ORDER BY symbol, x.date
"""

LAYER_ROW_COUNTS = f"""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows FROM ({PARSED_BARS}) p
UNION ALL SELECT 'invalid', (SELECT count(*) FROM ({PARSED_BARS}) p) - (SELECT count(*) FROM ({VALID_BARS}) v)
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM ({VALID_BARS}) v) - (SELECT count(*) FROM ({DEDUP_LATEST}) d)
UNION ALL SELECT 'silver', count(*) FROM ({DEDUP_LATEST}) d
UNION ALL SELECT 'gold', count(*) FROM ({GOLD_INDICATORS}) g
UNION ALL SELECT 'signals', count(*) FROM ({SIGNALS_TABLE}) s
"""

SYMBOL_COVERAGE = f"""
WITH silver AS ({DEDUP_LATEST}),
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM silver) d),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars FROM silver GROUP BY symbol),
expected AS (SELECT DISTINCT symbol FROM universe WHERE active)
SELECT e.symbol, s.first_date, s.last_date, CAST(coalesce(s.bars, 0) AS BIGINT) AS bars,
       CAST(coalesce(l.day - f.day + 1, 0) AS BIGINT) AS trading_days,
       CAST(coalesce(l.day - f.day + 1 - s.bars, 0) AS BIGINT) AS missing_days,
       (s.last_date IS NULL OR s.last_date < (SELECT max(date) FROM silver)) AS stale
FROM expected e
LEFT JOIN spans s ON s.symbol = e.symbol
LEFT JOIN calendar f ON f.date = s.first_date
LEFT JOIN calendar l ON l.date = s.last_date
"""

# Of valid bars landed at the same moment, the one with the greatest close counts.
SETTLED_ORDER = """ingested_at DESC NULLS LAST, close DESC, open DESC NULLS LAST, high DESC NULLS LAST,
         low DESC NULLS LAST, volume DESC NULLS LAST, vwap DESC NULLS LAST, source DESC NULLS LAST"""
SETTLED_GOLD = GOLD_INDICATORS.replace(LATEST_ORDER, SETTLED_ORDER)

_OF_LAST_BAR = ", ".join(f"arg_max_null({c}, date) AS {c}" for c in (
    "sma_20", "sma_50", "rsi_14", "macd_line", "macd_signal", "macd_histogram", "bb_upper", "bb_middle", "bb_lower"))

WEEKLY_SERIES = f"""
SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week_start, max(date) AS last_date, count(*) AS bars,
       arg_min(open, date) FILTER (WHERE NOT isnan(open)) AS open,
       max(high) FILTER (WHERE NOT isnan(high)) AS high, min(low) FILTER (WHERE NOT isnan(low)) AS low,
       arg_max(close, date) AS close, CAST(sum(volume) AS DOUBLE) AS volume, {_OF_LAST_BAR}
FROM ({SETTLED_GOLD}) AS g GROUP BY symbol, date_trunc('week', date)
"""

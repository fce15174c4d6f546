"""Reference SQL (DuckDB) for the indicators and Gold, over the raw tables.

Windows use the same flat-window guards as the Spark operators.  EMA and MACD
are written as a recursive query over each symbol's numbered rows.
"""

from tickvault.operators.clean_sql import SILVER_BARS

_W = "PARTITION BY symbol ORDER BY date"


def _mean(period: int) -> str:
    frame = f"OVER ({_W} ROWS BETWEEN {period - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN min(close) {frame} = max(close) {frame} THEN min(close) {frame} "
            f"ELSE avg(close) {frame} END")


def _stddev(period: int) -> str:
    frame = f"OVER ({_W} ROWS BETWEEN {period - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count(close) {frame} < 2 THEN NULL "
            f"WHEN min(close) {frame} = max(close) {frame} THEN 0.0 "
            f"ELSE stddev_samp(close) {frame} END")


WINDOWED = f"""
SELECT *,
       {_mean(20)} AS sma_20,
       {_mean(50)} AS sma_50,
       {_mean(20)} + 2.0 * {_stddev(20)} AS bb_upper,
       {_mean(20)} AS bb_middle,
       {_mean(20)} - 2.0 * {_stddev(20)} AS bb_lower,
       coalesce(close - lag(close) OVER ({_W}), 0.0) AS change
FROM ({SILVER_BARS}) AS silver
"""

WITH_RSI = f"""
SELECT *,
       CASE WHEN avg(greatest(change, 0.0)) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
               + avg(greatest(-change, 0.0)) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) > 0
            THEN 100.0 * (avg(greatest(change, 0.0)) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                 / (avg(greatest(change, 0.0)) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                    + avg(greatest(-change, 0.0)) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)))
       END AS rsi_14,
       row_number() OVER ({_W}) AS rn
FROM ({WINDOWED}) AS windowed
"""

# e[t] = (1 - a) * e[t-1] + a * x[t], a = 2 / (span + 1), seeded with x[1].
RECURRENCES = f"""
WITH RECURSIVE numbered AS (
  SELECT symbol, date, close, rn FROM ({WITH_RSI}) AS w
),
rec(symbol, rn, ema_12, ema_26, macd_signal) AS (
  SELECT symbol, rn, close, close, CAST(0.0 AS DOUBLE) FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn,
         (1 - 2.0 / 13) * r.ema_12 + (2.0 / 13) * n.close,
         (1 - 2.0 / 27) * r.ema_26 + (2.0 / 27) * n.close,
         (1 - 2.0 / 10) * r.macd_signal + (2.0 / 10) * (
            ((1 - 2.0 / 13) * r.ema_12 + (2.0 / 13) * n.close)
          - ((1 - 2.0 / 27) * r.ema_26 + (2.0 / 27) * n.close))
  FROM rec r JOIN numbered n ON n.symbol = r.symbol AND n.rn = r.rn + 1
)
SELECT symbol, rn, ema_12, ema_26, ema_12 - ema_26 AS macd_line, macd_signal,
       (ema_12 - ema_26) - macd_signal AS macd_histogram
FROM rec
"""

GOLD_INDICATORS = f"""
WITH w AS ({WITH_RSI}), r AS ({RECURRENCES})
SELECT w.symbol, w.date, w.open, w.high, w.low, w.close, w.volume, w.vwap, w.source,
       w.ingested_at, w.transformed_at,
       w.sma_20, w.sma_50, r.ema_12, r.ema_26, w.rsi_14, r.macd_line, r.macd_signal,
       r.macd_histogram, w.bb_upper, w.bb_middle, w.bb_lower
FROM w JOIN r ON w.symbol = r.symbol AND w.rn = r.rn
"""

SMA = f"SELECT symbol, date, close, sma_20, sma_50 FROM ({GOLD_INDICATORS}) AS g"
EMA = f"SELECT symbol, date, close, ema_12, ema_26 FROM ({GOLD_INDICATORS}) AS g"
RSI = f"SELECT symbol, date, close, rsi_14 FROM ({GOLD_INDICATORS}) AS g"
MACD = f"SELECT symbol, date, close, macd_line, macd_signal, macd_histogram FROM ({GOLD_INDICATORS}) AS g"
BOLLINGER_BANDS = f"SELECT symbol, date, close, bb_upper, bb_middle, bb_lower FROM ({GOLD_INDICATORS}) AS g"
FACT_PRICES = (f"SELECT symbol, date, open, high, low, close, volume, vwap, source, ingested_at, "
               f"transformed_at FROM ({GOLD_INDICATORS}) AS g")
FACT_INDICATORS = (f"SELECT symbol, date, sma_20, sma_50, ema_12, ema_26, rsi_14, macd_line, macd_signal, "
                   f"macd_histogram, bb_upper, bb_middle, bb_lower FROM ({GOLD_INDICATORS}) AS g")

_TS = "%Y-%m-%dT%H:%M:%S.%fZ"

EXPORT_PRICES = f"""
SELECT symbol AS SYMBOL, strftime(date, '%Y-%m-%d') AS DATE, open AS OPEN, high AS HIGH, low AS LOW,
       close AS CLOSE, CAST(volume AS DOUBLE) AS VOLUME, vwap AS VWAP, source AS SOURCE,
       strftime(ingested_at, '{_TS}') AS INGESTED_AT, strftime(transformed_at, '{_TS}') AS TRANSFORMED_AT
FROM ({GOLD_INDICATORS}) AS g
"""

EXPORT_INDICATORS = f"""
SELECT symbol AS SYMBOL, strftime(date, '%Y-%m-%d') AS DATE, sma_20 AS SMA_20, sma_50 AS SMA_50,
       ema_12 AS EMA_12, ema_26 AS EMA_26, rsi_14 AS RSI_14, macd_line AS MACD_LINE,
       macd_signal AS MACD_SIGNAL, macd_histogram AS MACD_HISTOGRAM, bb_upper AS BB_UPPER,
       bb_middle AS BB_MIDDLE, bb_lower AS BB_LOWER
FROM ({GOLD_INDICATORS}) AS g
"""

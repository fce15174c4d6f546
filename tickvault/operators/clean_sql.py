"""Reference SQL (DuckDB) for the cleaning operators, over the raw tables.

Used by the tests to check the Spark operators independently.  Ties on
``ingested_at`` are broken by the remaining columns, largest first with
NULLs lowest, exactly as :func:`tickvault.operators.clean.latest_per_key`.
"""

PARSED_BARS = """
SELECT symbol,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       open, high, low, close, volume, vwap, source, ingested_at
FROM bronze_bars
"""

VALID_BARS = f"""
SELECT * FROM ({PARSED_BARS}) AS parsed
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
  AND NOT isnan(close) AND close > 0
"""

LATEST_ORDER = """ingested_at IS NOT NULL DESC, ingested_at DESC NULLS LAST,
         open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
         close DESC NULLS LAST, volume DESC NULLS LAST, vwap DESC NULLS LAST,
         source DESC NULLS LAST"""

DEDUP_LATEST = f"""
SELECT symbol, date, open, high, low, close, volume, vwap, source, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY {LATEST_ORDER}) AS rn
  FROM ({VALID_BARS}) AS valid
) AS ranked
WHERE rn = 1
"""

SILVER_BARS = f"""
SELECT *, CAST(current_timestamp AS TIMESTAMP) AS transformed_at FROM ({DEDUP_LATEST}) AS dedup
"""

COMPACT_BRONZE = f"""
SELECT symbol, date, open, high, low, close, volume, vwap, source, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY {LATEST_ORDER}) AS rn
  FROM bronze_bars
) AS ranked
WHERE rn = 1
"""

STAMP_TRANSFORMED = """
SELECT *, CAST(current_timestamp AS TIMESTAMP) AS transformed_at FROM bronze_bars
"""

LAYER_READBACK = """
SELECT * FROM bronze_bars WHERE date = '2026-02-13' ORDER BY symbol
"""

# Exact distinct symbols per date: what the per-day estimate approximates.
EXACT_SYMBOLS_PER_DAY = f"""
SELECT date, CAST(count(DISTINCT symbol) AS DOUBLE) AS symbols_estimate
FROM ({DEDUP_LATEST}) AS silver GROUP BY date
"""

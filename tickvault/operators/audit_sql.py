"""Reference SQL (DuckDB) for the audit checks and suites."""

from tickvault.operators.clean_sql import DEDUP_LATEST, PARSED_BARS
from tickvault.operators.indicators_sql import GOLD_INDICATORS
from tickvault.operators.signals_sql import SIGNALS_TABLE

EXPECTED = "SELECT DISTINCT symbol FROM universe WHERE active AND symbol IS NOT NULL"


def _missing(table: str) -> str:
    return (f"SELECT coalesce(list_sort(list(e.symbol)), []::VARCHAR[]) AS missing FROM ({EXPECTED}) AS e "
            f"WHERE e.symbol NOT IN (SELECT symbol FROM ({table}) AS t WHERE symbol IS NOT NULL)")


def _range(table: str, column: str, lo: float, hi: float) -> str:
    return (f"SELECT 'range_{column}' AS name, "
            f"coalesce(min({column}) >= {lo} AND max({column}) <= {hi}, true) AS passed, "
            f"min({column}) AS observed_min, max({column}) AS observed_max, '' AS message "
            f"FROM ({table}) AS t")


AUDIT_ROW_COUNT = f"""
SELECT 'row_count' AS name, count(*) >= 1 AS passed, count(*) AS observed, '' AS message
FROM ({DEDUP_LATEST}) AS silver
"""

AUDIT_ROW_COUNT_MATCHES = f"""
SELECT 'row_count_matches' AS name, g.n = s.n AS passed, g.n AS observed, s.n AS expected, '' AS message
FROM (SELECT count(*) AS n FROM ({GOLD_INDICATORS}) AS gold) AS g,
     (SELECT count(*) AS n FROM ({DEDUP_LATEST}) AS silver) AS s
"""

AUDIT_NO_NULLS = f"""
SELECT 'no_nulls_symbol' AS name, count(*) FILTER (WHERE symbol IS NULL) = 0 AS passed,
       count(*) FILTER (WHERE symbol IS NULL) AS observed, '' AS message FROM ({PARSED_BARS}) AS p
UNION ALL
SELECT 'no_nulls_date', count(*) FILTER (WHERE date IS NULL) = 0,
       count(*) FILTER (WHERE date IS NULL), '' FROM ({PARSED_BARS}) AS p
UNION ALL
SELECT 'no_nulls_close', count(*) FILTER (WHERE close IS NULL) = 0,
       count(*) FILTER (WHERE close IS NULL), '' FROM ({PARSED_BARS}) AS p
"""

AUDIT_SYMBOLS_COMPLETE = f"""
SELECT 'symbols_complete' AS name, len(missing) = 0 AS passed, CAST(len(missing) AS BIGINT) AS observed,
       missing, '' AS message
FROM ({_missing(DEDUP_LATEST)}) AS m
"""

AUDIT_COLUMN_RANGE = _range(DEDUP_LATEST, "close", 0.01, 1000000.0)


def _suite(rows: list[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT name, passed, '' AS message FROM ({r}) AS x" for r in rows)


AUDIT_SILVER = _suite([
    AUDIT_ROW_COUNT,
    AUDIT_SYMBOLS_COMPLETE,
    f"SELECT 'no_nulls_symbol' AS name, count(*) FILTER (WHERE symbol IS NULL) = 0 AS passed FROM ({DEDUP_LATEST}) s",
    f"SELECT 'no_nulls_date' AS name, count(*) FILTER (WHERE date IS NULL) = 0 AS passed FROM ({DEDUP_LATEST}) s",
    f"SELECT 'no_nulls_close' AS name, count(*) FILTER (WHERE close IS NULL) = 0 AS passed FROM ({DEDUP_LATEST}) s",
    AUDIT_COLUMN_RANGE,
])

AUDIT_GOLD = _suite([
    AUDIT_ROW_COUNT_MATCHES,
    f"SELECT 'symbols_complete' AS name, len(missing) = 0 AS passed FROM ({_missing(GOLD_INDICATORS)}) m",
    _range(GOLD_INDICATORS, "rsi_14", 0.0, 100.0),
    _range(GOLD_INDICATORS, "sma_20", 0.01, 1000000.0),
])

AUDIT_SIGNALS = _suite([
    f"SELECT 'row_count' AS name, s.n >= g.n AS passed FROM (SELECT count(*) n FROM ({SIGNALS_TABLE}) x) s, "
    f"(SELECT count(*) n FROM ({GOLD_INDICATORS}) y) g",
    f"SELECT 'symbols_complete' AS name, len(missing) = 0 AS passed FROM ({_missing(SIGNALS_TABLE)}) m",
    _range(SIGNALS_TABLE, "signal_strength", -1.0, 1.0),
])

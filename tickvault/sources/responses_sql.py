"""Reference SQL (DuckDB) for decoding landed responses and the ingest report."""

NUMBER_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _value(doc: str, field: str) -> str:
    """A body field read leniently: missing, null, false or empty give 0;
    numbers and numeric text give the number; anything else gives NULL."""
    t = f"json_type({doc}, '$.{field}')"
    raw = f"json_extract_string({doc}, '$.{field}')"
    return (f"(CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 0.0 "
            f"WHEN {t} = 'BOOLEAN' AND {raw} = 'false' THEN 0.0 "
            f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST({raw} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND trim({raw}) = '' THEN 0.0 "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match(trim({raw}), '{NUMBER_TEXT}') "
            f"THEN CAST(trim({raw}) AS DOUBLE) END)")


def _volume(doc: str, field: str) -> str:
    return f"CAST(trunc({_value(doc, field)}) AS BIGINT)"


_OBJECT = "(doc IS NOT NULL AND json_type(doc) = 'OBJECT')"
_DOC = "CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc"
_STATUS_OK = "(status IS NOT NULL AND status < 400)"

DAILY_PARSED = f"""
SELECT *,
       {_value('doc', 'open')} AS v_open, {_value('doc', 'high')} AS v_high,
       {_value('doc', 'low')} AS v_low, {_value('doc', 'close')} AS v_close,
       {_volume('doc', 'volume')} AS v_volume, {_value('doc', 'vwap')} AS v_vwap
FROM (SELECT *, {_DOC} FROM daily_responses) AS r
"""

DAILY_USABLE = f"""
SELECT *, coalesce({_STATUS_OK} AND {_OBJECT} AND v_open IS NOT NULL AND v_high IS NOT NULL
       AND v_low IS NOT NULL AND v_close IS NOT NULL AND v_volume IS NOT NULL AND v_vwap IS NOT NULL,
       false) AS usable
FROM ({DAILY_PARSED}) AS p
"""

DECODE_DAILY_BARS = f"""
SELECT response_id, symbol, start_date AS date, v_open AS open, v_high AS high, v_low AS low,
       v_close AS close, v_volume AS volume, v_vwap AS vwap, 'market_api' AS source
FROM ({DAILY_USABLE}) AS u WHERE usable
"""

RANGE_ELEMENTS = f"""
SELECT r.response_id, r.symbol, r.run_id, r.status, r.fetched_at, CAST(i AS INTEGER) AS bar_index,
       json_extract(r.doc, '$.results[' || i || ']') AS e
FROM (SELECT *, {_DOC} FROM range_responses) r,
     range(CAST(coalesce(CASE WHEN {_OBJECT} AND json_type(r.doc, '$.results') = 'ARRAY'
                         THEN json_array_length(r.doc, '$.results') END, 0) AS BIGINT)) AS g(i)
"""

RANGE_VALUES = f"""
SELECT *, {_value('e', 'o')} AS v_open, {_value('e', 'h')} AS v_high, {_value('e', 'l')} AS v_low,
       {_value('e', 'c')} AS v_close, {_volume('e', 'v')} AS v_volume, {_value('e', 'vw')} AS v_vwap,
       {_value('e', 't')} AS v_t
FROM ({RANGE_ELEMENTS}) AS x
"""

RANGE_USABLE = f"""
SELECT r.*, coalesce({_STATUS_OK} AND {_OBJECT}
         AND coalesce(json_type(doc, '$.results') IN ('ARRAY', 'NULL'), true)
         AND coalesce(b.all_ok, true), false) AS usable,
       coalesce(b.n_bars, 0) AS n_bars, coalesce(b.n_zero, 0) AS n_zero_close
FROM (SELECT *, {_DOC} FROM range_responses) r
LEFT JOIN (
  SELECT response_id, count(*) AS n_bars, count(*) FILTER (WHERE v_close = 0) AS n_zero,
         bool_and(v_open IS NOT NULL AND v_high IS NOT NULL AND v_low IS NOT NULL AND v_close IS NOT NULL
                  AND v_volume IS NOT NULL AND v_vwap IS NOT NULL AND v_t IS NOT NULL) AS all_ok
  FROM ({RANGE_VALUES}) AS v GROUP BY response_id
) AS b ON b.response_id = r.response_id
"""

DECODE_RANGE_BARS = f"""
SELECT v.response_id, v.bar_index, v.symbol,
       CAST(DATE '1970-01-01' + CAST(floor(v.v_t / 86400000) AS INTEGER) AS VARCHAR) AS date,
       v.v_open AS open, v.v_high AS high, v.v_low AS low, v.v_close AS close, v.v_volume AS volume,
       v.v_vwap AS vwap, 'market_api' AS source
FROM ({RANGE_VALUES}) AS v
JOIN ({RANGE_USABLE}) AS u ON u.response_id = v.response_id
WHERE u.usable
"""

_REASON = ("CASE WHEN usable THEN 'fetched' WHEN status IN (403, 404) THEN 'no_data' "
           "WHEN status IS NOT NULL AND status < 400 THEN 'unparsable' ELSE 'error' END")

OUTCOMES = f"""
SELECT run_id, symbol, response_id, fetched_at, usable, {_REASON} AS reason,
       CASE WHEN usable THEN 1 ELSE 0 END AS bars,
       CASE WHEN usable AND v_close = 0 THEN 1 ELSE 0 END AS zero_close_bars
FROM ({DAILY_USABLE}) AS d
UNION ALL
SELECT run_id, symbol, response_id, fetched_at, usable, {_REASON} AS reason,
       CASE WHEN usable THEN n_bars ELSE 0 END, CASE WHEN usable THEN n_zero_close ELSE 0 END
FROM ({RANGE_USABLE}) AS r
"""

INGEST_REPORT = f"""
SELECT p.run_id, p.symbol, f.job, p.responses, p.outcome, p.bars, p.zero_close_bars
FROM (
  SELECT run_id, symbol, count(*) AS responses,
         CASE WHEN bool_or(usable) THEN 'fetched'
              ELSE arg_max(reason, {{'f': fetched_at, 'r': response_id}}) END AS outcome,
         CAST(sum(bars) AS BIGINT) AS bars, CAST(sum(zero_close_bars) AS BIGINT) AS zero_close_bars
  FROM ({OUTCOMES}) AS o GROUP BY run_id, symbol
) AS p LEFT JOIN fetch_runs f ON f.run_id = p.run_id
"""

_DAILY_STAMPED = f"""
SELECT d.symbol, d.date, d.open, d.high, d.low, d.close, d.volume, d.vwap, d.source,
       f.started_at AS ingested_at
FROM ({DECODE_DAILY_BARS}) AS d
JOIN daily_responses r ON r.response_id = d.response_id
LEFT JOIN fetch_runs f ON f.run_id = r.run_id
"""

BRONZE_BATCH = f"""
{_DAILY_STAMPED}
UNION ALL
SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume, b.vwap, b.source,
       f.started_at AS ingested_at
FROM ({DECODE_RANGE_BARS}) AS b
JOIN range_responses r ON r.response_id = b.response_id
LEFT JOIN fetch_runs f ON f.run_id = r.run_id
"""

MERGE_INSERT_ONLY = f"""
SELECT * FROM bronze_bars
UNION ALL
SELECT * FROM ({_DAILY_STAMPED}) AS b
WHERE NOT EXISTS (SELECT 1 FROM bronze_bars t WHERE t.symbol = b.symbol AND t.date = b.date)
"""

_LANDED = "response_id, run_id, symbol, start_date, end_date, status, body"

REJECTED_RESPONSES = f"""
WITH landed AS (
  SELECT 'daily' AS endpoint, {_LANDED}, {_REASON} AS reason FROM ({DAILY_USABLE}) AS d
  UNION ALL
  SELECT 'range', {_LANDED}, {_REASON} FROM ({RANGE_USABLE}) AS r
)
SELECT l.*, EXISTS (SELECT 1 FROM landed AS u
                    WHERE u.reason = 'fetched' AND u.endpoint = l.endpoint AND u.symbol = l.symbol
                      AND u.start_date = l.start_date AND u.end_date = l.end_date) AS resolved
FROM landed AS l WHERE l.reason <> 'fetched'
"""

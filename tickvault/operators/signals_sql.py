"""Reference SQL (DuckDB) for the signal labels and the Signals table."""

from tickvault.operators.indicators_sql import GOLD_INDICATORS

_W = "PARTITION BY symbol ORDER BY date"


def _snapped(spread: str, scale: str) -> str:
    """Spreads within 1e-9 of the price scale are exact ties."""
    return f"(CASE WHEN abs({spread}) <= 1e-9 * abs({scale}) THEN 0.0 ELSE {spread} END)"


def _cross(spread: str) -> str:
    prev = f"lag({spread}) OVER ({_W})"
    return (f"CASE WHEN {prev} < 0 AND ({spread}) > 0 THEN 'bullish' "
            f"WHEN {prev} > 0 AND ({spread}) < 0 THEN 'bearish' ELSE 'neutral' END")


_MACD_SPREAD = _snapped("(macd_line - macd_signal)", "close")
_SMA_SPREAD = _snapped("(sma_20 - sma_50)", "close")


LABELLED = f"""
SELECT *,
       CASE WHEN rsi_14 < 30 * (1 - 1e-9) THEN 'bullish' WHEN rsi_14 > 70 * (1 + 1e-9) THEN 'bearish' ELSE 'neutral' END AS signal_rsi,
       {_cross(_MACD_SPREAD)} AS signal_macd,
       CASE WHEN close IS NULL OR bb_lower IS NULL OR bb_upper IS NULL THEN 'neutral'
            WHEN bb_lower - close > 1e-9 * close THEN 'bullish' WHEN close - bb_upper > 1e-9 * close THEN 'bearish'
            ELSE 'neutral' END AS signal_bb,
       {_cross(_SMA_SPREAD)} AS signal_sma_cross
FROM ({GOLD_INDICATORS}) AS gold
"""

VOTED = f"""
SELECT *,
       CAST((signal_rsi = 'bullish')::INT + (signal_macd = 'bullish')::INT
            + (signal_bb = 'bullish')::INT + (signal_sma_cross = 'bullish')::INT AS INTEGER) AS bullish_count,
       CAST((signal_rsi = 'bearish')::INT + (signal_macd = 'bearish')::INT
            + (signal_bb = 'bearish')::INT + (signal_sma_cross = 'bearish')::INT AS INTEGER) AS bearish_count
FROM ({LABELLED}) AS labelled
"""

SIGNALS_FULL = f"""
SELECT *,
       CASE WHEN bullish_count - bearish_count >= 3 THEN 'strong_buy'
            WHEN bullish_count - bearish_count >= 1 THEN 'buy'
            WHEN bullish_count - bearish_count = 0 THEN 'neutral'
            WHEN bullish_count - bearish_count >= -2 THEN 'sell'
            ELSE 'strong_sell' END AS composite_signal,
       round((bullish_count - bearish_count) / 4.0, 4) AS signal_strength,
       macd_signal AS macd_signal_line
FROM ({VOTED}) AS voted
"""

SIGNALS_TABLE = f"""
SELECT symbol, date, close, rsi_14, macd_line, macd_signal_line, bb_upper, bb_lower, sma_20, sma_50,
       signal_rsi, signal_macd, signal_bb, signal_sma_cross, bullish_count, bearish_count,
       composite_signal, signal_strength
FROM ({SIGNALS_FULL}) AS s
"""

SIGNAL_RSI = f"SELECT symbol, date, rsi_14, signal_rsi FROM ({SIGNALS_FULL}) AS s"
SIGNAL_MACD_CROSS = f"SELECT symbol, date, macd_line, macd_signal, signal_macd FROM ({SIGNALS_FULL}) AS s"
SIGNAL_BOLLINGER = f"SELECT symbol, date, close, bb_lower, bb_upper, signal_bb FROM ({SIGNALS_FULL}) AS s"
SIGNAL_SMA_CROSS = f"SELECT symbol, date, sma_20, sma_50, signal_sma_cross FROM ({SIGNALS_FULL}) AS s"
SIGNAL_VOTES = (f"SELECT symbol, date, signal_rsi, signal_macd, signal_bb, signal_sma_cross, "
                f"bullish_count, bearish_count FROM ({SIGNALS_FULL}) AS s")
COMPOSITE_SIGNAL = (f"SELECT symbol, date, bullish_count, bearish_count, composite_signal "
                    f"FROM ({SIGNALS_FULL}) AS s")
SIGNAL_STRENGTH = (f"SELECT symbol, date, bullish_count, bearish_count, signal_strength "
                   f"FROM ({SIGNALS_FULL}) AS s")

"""Rule-based trade signals from Gold, as native column expressions.

Each component label is ``bullish``, ``bearish`` or ``neutral`` and never
NULL: comparisons are strict, values that differ only by rounding noise count as
equal, and a missing input gives ``neutral``.  Crossovers
look at the symbol's previous row, so the table needs one window pass that
reuses Gold's partitioning on the symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.numbers import nan_to_null
from tickvault.operators.indicators import PREV_MACD_SPREAD, PREV_SMA_SPREAD, TIE_TOLERANCE, series_window
from tickvault.schemas import SIGNAL_LABEL_COLUMNS, SIGNALS_COLUMNS

BULLISH, BEARISH, NEUTRAL = "bullish", "bearish", "neutral"

#: Composite labels by net vote (bullish minus bearish), strongest first.
COMPOSITE_LABELS = ("strong_buy", "buy", "neutral", "sell", "strong_sell")


def rsi_label(rsi: Column, oversold: float = 30.0, overbought: float = 70.0) -> Column:
    value = nan_to_null(rsi)
    return (
        F.when(value < oversold * (1 - TIE_TOLERANCE), F.lit(BULLISH))
        .when(value > overbought * (1 + TIE_TOLERANCE), F.lit(BEARISH))
        .otherwise(F.lit(NEUTRAL))
    )


def snapped_spread(spread: Column, scale: Column, tolerance: float = TIE_TOLERANCE) -> Column:
    """``spread``, or exactly 0 when it is rounding noise relative to ``scale``:
    the two averages are then equal in exact arithmetic."""
    d = nan_to_null(spread)
    return F.when(F.abs(d) <= F.lit(tolerance) * F.abs(scale), F.lit(0.0)).otherwise(d)


def crossover_label(spread: Column, key: str = "symbol", time: str = "date",
                    previous: Column | None = None) -> Column:
    """Bullish when the spread turns from negative to positive, bearish for the
    reverse.  Touching exactly 0 on either row fires nothing.

    ``previous`` is the previous row's spread when already known; otherwise it
    is taken with ``lag`` over the symbol's series.
    """
    d = nan_to_null(spread)
    prev = nan_to_null(previous) if previous is not None else F.lag(d).over(series_window(key, time))
    return (
        F.when((prev < 0) & (d > 0), F.lit(BULLISH))
        .when((prev > 0) & (d < 0), F.lit(BEARISH))
        .otherwise(F.lit(NEUTRAL))
    )


def band_label(close: Column, lower: Column, upper: Column) -> Column:
    c, lo, hi = nan_to_null(close), nan_to_null(lower), nan_to_null(upper)
    present = c.isNotNull() & lo.isNotNull() & hi.isNotNull()
    noise = F.lit(TIE_TOLERANCE) * c
    return (
        F.when(present & (lo - c > noise), F.lit(BULLISH))
        .when(present & (c - hi > noise), F.lit(BEARISH))
        .otherwise(F.lit(NEUTRAL))
    )


def signal_rsi(gold: DataFrame, oversold: float = 30.0, overbought: float = 70.0) -> DataFrame:
    return gold.withColumn("signal_rsi", rsi_label(F.col("rsi_14"), oversold, overbought))


def signal_macd_cross(gold: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    return gold.withColumn("signal_macd", crossover_label(macd_spread(), key, time))


def signal_bollinger(gold: DataFrame) -> DataFrame:
    return gold.withColumn(
        "signal_bb", band_label(F.col("close"), F.col("bb_lower"), F.col("bb_upper")))


def signal_sma_cross(gold: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    return gold.withColumn("signal_sma_cross", crossover_label(sma_spread(), key, time))


def vote_count(labels: list[str], value: str) -> Column:
    total = F.lit(0)
    for name in labels:
        total = total + (F.col(name) == value).cast("int")
    return total.cast("int")


def composite_label(net: Column) -> Column:
    strong_buy, buy, neutral, sell, strong_sell = COMPOSITE_LABELS
    return (
        F.when(net >= 3, F.lit(strong_buy))
        .when(net >= 1, F.lit(buy))
        .when(net == 0, F.lit(neutral))
        .when(net >= -2, F.lit(sell))
        .otherwise(F.lit(strong_sell))
    )


def strength(net: Column, components: int = 4) -> Column:
    return F.round(net.cast("double") / float(components), 4)


def signal_labels(gold: DataFrame, key: str = "symbol", time: str = "date",
                  oversold: float = 30.0, overbought: float = 70.0) -> DataFrame:
    """Gold plus the four component labels.

    When Gold carries the previous-row spread helpers (see
    ``gold_indicators(with_prev_spreads=True)``) no window is needed.
    """
    prev_macd = F.col(PREV_MACD_SPREAD) if PREV_MACD_SPREAD in gold.columns else None
    prev_sma = F.col(PREV_SMA_SPREAD) if PREV_SMA_SPREAD in gold.columns else None
    return gold.withColumns({
        "signal_rsi": rsi_label(F.col("rsi_14"), oversold, overbought),
        "signal_macd": crossover_label(macd_spread(), key, time, prev_macd),
        "signal_bb": band_label(F.col("close"), F.col("bb_lower"), F.col("bb_upper")),
        "signal_sma_cross": crossover_label(sma_spread(), key, time, prev_sma),
    })


def macd_spread() -> Column:
    """MACD line minus signal line; both derive from prices, so the tie scale is the close."""
    return snapped_spread(F.col("macd_line") - F.col("macd_signal"), F.col("close"))


def sma_spread() -> Column:
    """Fast minus slow moving average, with the close as the tie scale."""
    return snapped_spread(F.col("sma_20") - F.col("sma_50"), F.col("close"))


def signal_votes(labelled: DataFrame, labels=SIGNAL_LABEL_COLUMNS) -> DataFrame:
    labels = list(labels)
    return labelled.withColumns({
        "bullish_count": vote_count(labels, BULLISH),
        "bearish_count": vote_count(labels, BEARISH),
    })


def composite_signal(voted: DataFrame) -> DataFrame:
    net = F.col("bullish_count") - F.col("bearish_count")
    return voted.withColumn("composite_signal", composite_label(net))


def signal_strength(voted: DataFrame, components: int = 4) -> DataFrame:
    net = F.col("bullish_count") - F.col("bearish_count")
    return voted.withColumn("signal_strength", strength(net, components))


def with_signals(gold: DataFrame, key: str = "symbol", time: str = "date",
                 oversold: float = 30.0, overbought: float = 70.0) -> DataFrame:
    """Gold with every signal column appended (labels decided before rounding)."""
    return (
        signal_labels(gold, key, time, oversold, overbought)
        .transform(signal_votes)
        .transform(composite_signal)
        .transform(signal_strength)
        .withColumn("macd_signal_line", F.col("macd_signal"))
    )


def signals_table(gold: DataFrame, key: str = "symbol", time: str = "date",
                  oversold: float = 30.0, overbought: float = 70.0) -> DataFrame:
    """The eighteen-column Signals table, one row per Gold row."""
    return with_signals(gold, key, time, oversold, overbought).select(*SIGNALS_COLUMNS)

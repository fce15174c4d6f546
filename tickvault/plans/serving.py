"""Serving queries: what the dashboard shows, for every symbol at once.

Indicators and signals are computed over each symbol's full history; date
ranges are applied afterwards (a symbol filter, by contrast, is pushed all the
way into the scan).  "Last row per symbol" uses ``row_number`` over a
descending window, which Spark plans as a per-partition group limit, so only
the winning rows reach the final window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.dates import DEFAULT_RANGE, RANGE_CODES, as_date, lookback_ranges, lookback_start

COMPONENT_NAMES = (
    ("RSI", "signal_rsi"),
    ("MACD Cross", "signal_macd"),
    ("Bollinger", "signal_bb"),
    ("SMA Cross", "signal_sma_cross"),
)
#: Signal strength at or beyond which the chart shades a buy or sell zone.
STRENGTH_ZONE = 0.25


def for_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Restrict to some symbols; pushed down to the scan."""
    if not symbols:
        return df
    return df.where(F.col("symbol").isin(list(symbols)))


def in_range(df: DataFrame, start: dt.date, end: dt.date, column: str = "date") -> DataFrame:
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def in_lookback(df: DataFrame, as_of, range_code: str = DEFAULT_RANGE) -> DataFrame:
    end = as_date(as_of)
    return in_range(df, lookback_start(end, range_code), end)


def in_key_order(df: DataFrame, parts: int = 0) -> DataFrame:
    """``df`` sorted by symbol and date, in so many ``parts`` (0: as the session sets)."""
    if not parts:
        return df.orderBy("symbol", "date")
    return df.repartitionByRange(parts, "symbol", "date").sortWithinPartitions("symbol", "date")


SERIES_PRICES = ("symbol", "date", "open", "high", "low", "close", "volume")
SERIES_INDICATORS = ("sma_20", "sma_50", "rsi_14", "macd_line", "macd_signal", "macd_histogram",
                     "bb_upper", "bb_middle", "bb_lower")


def price_indicator_series(prices: DataFrame, indicators: DataFrame, as_of=None,
                           range_code: str = DEFAULT_RANGE, symbols=None, parts: int = 0) -> DataFrame:
    """Prices joined to indicators on ``(symbol, date)`` within a range, in order (see :func:`in_key_order`)."""
    p = in_lookback(for_symbols(prices, symbols), as_of, range_code)
    i = in_lookback(for_symbols(indicators, symbols), as_of, range_code)
    joined = p.select(*SERIES_PRICES).join(
        i.select("symbol", "date", *SERIES_INDICATORS), ["symbol", "date"], "inner")
    return in_key_order(joined, parts)


def weekly_series(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Weekly candles with the indicators of each week's last bar, over the whole history.

    ``prices`` and ``indicators`` are the two stored facts, joined on symbol and date. Weeks run
    from Monday to Sunday, and weeks without bars are absent. Missing and NaN prices and volumes are skipped;
    zeros count.
    """
    day = F.to_date("date")
    bars = prices.withColumn("date", day).join(
        indicators.select("symbol", day.alias("date"), *SERIES_INDICATORS), ["symbol", "date"])

    def known(column):
        return F.when(~F.isnan(column), F.col(column))

    last = F.max_by(F.struct("close", *SERIES_INDICATORS), "date")
    weeks = bars.groupBy(F.col("symbol").alias("symbol"), F.to_date(F.date_trunc("week", "date")).alias("week_start")).agg(
        F.max("date").alias("last_date"), F.count("*").alias("bars"),
        F.min_by("open", F.when(known("open").isNotNull(), F.col("date"))).alias("open"),
        F.max(known("high")).alias("high"), F.min(known("low")).alias("low"),
        F.sum(known("volume")).alias("volume"), last.alias("_last"))
    return weeks.select("symbol", "week_start", "last_date", "bars", "open", "high", "low",
                        F.col("_last.close").alias("close"), "volume",
                        *[F.col(f"_last.{c}").alias(c) for c in SERIES_INDICATORS])


def signal_series(signals: DataFrame, as_of=None, range_code: str = DEFAULT_RANGE,
                  symbols=None) -> DataFrame:
    return (
        in_lookback(for_symbols(signals, symbols), as_of, range_code)
        .select("symbol", "date", "close", "rsi_14", "signal_rsi", "signal_macd", "signal_bb",
                "signal_sma_cross", "bullish_count", "bearish_count", "composite_signal",
                "signal_strength")
        .orderBy("symbol", "date")
    )


def _range_tags(as_of, codes) -> tuple[Column, dt.date]:
    """An array of the range codes whose range holds the row's date."""
    ranges = lookback_ranges(as_of, codes)
    earliest = min(start for _, start, _ in ranges)
    tags = F.array(*[
        F.when(F.col("date").between(F.lit(start), F.lit(end)), F.lit(code))
        for code, start, end in ranges
    ])
    return F.filter(tags, lambda t: t.isNotNull()), earliest


def lookback_range(silver: DataFrame, as_of=None, codes=RANGE_CODES) -> DataFrame:
    """Each range code's inclusive dates with the bars and symbols it holds.

    One pass: every bar in the widest range is tagged with the codes whose
    range holds it, then counted per code.
    """
    end = as_date(as_of)
    tags, earliest = _range_tags(end, codes)
    counted = (
        in_range(silver.select("symbol", "date"), earliest, end)
        .select("symbol", F.explode(tags).alias("range_code"))
        .groupBy("range_code")
        .agg(F.count(F.lit(1)).alias("bars"), F.countDistinct("symbol").alias("symbols"))
    )
    spark = silver.sparkSession
    schema = T.StructType([
        T.StructField("range_code", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ])
    ranges = spark.createDataFrame(lookback_ranges(end, codes), schema)
    return (
        ranges.join(counted, "range_code", "left")
        .select("range_code", "start_date", "end_date",
                F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
                F.coalesce("symbols", F.lit(0)).cast("long").alias("symbols"))
    )


def _latest_with_previous(df: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Each partition's last row by date, with the previous row's close.

    Only ``row_number`` runs over the date window, so Spark limits each group
    to its top two rows before the shuffle; the previous close is then read
    from those two rows, under the same partitioning (no second shuffle).
    """
    w = Window.partitionBy(*partition).orderBy(F.col("date").desc())
    top_two = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    by_rank = Window.partitionBy(*partition).orderBy("_rn")
    return (
        top_two.withColumn("_prev_close", F.lead("close").over(by_rank))
        .where(F.col("_rn") == 1)
    )


def _metrics(prev: Column, close: Column) -> dict[str, Column]:
    change = F.when(prev.isNull(), F.lit(0.0)).otherwise(close - prev)
    pct = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(change / prev * 100.0)
    return {"change": change, "pct_change": pct}


METRIC_COLUMNS = ["symbol", "date", "close", "change", "pct_change", "rsi_14", "sma_20", "sma_50",
                  "macd_line"]


def latest_metrics(gold: DataFrame, as_of=None, range_code: str = DEFAULT_RANGE,
                   symbols=None) -> DataFrame:
    """Each symbol's last bar in the range, with change against the previous bar
    in the range (0 when it is the only one)."""
    rows = in_lookback(for_symbols(gold, symbols), as_of, range_code).select(
        "symbol", "date", "close", "rsi_14", "sma_20", "sma_50", "macd_line")
    last = _latest_with_previous(rows, ["symbol"])
    m = _metrics(F.col("_prev_close"), F.col("close"))
    return last.select("symbol", "date", "close", m["change"].alias("change"),
                       m["pct_change"].alias("pct_change"), "rsi_14", "sma_20", "sma_50", "macd_line")


def multi_range_metrics(gold: DataFrame, as_of=None, codes=RANGE_CODES, symbols=None) -> DataFrame:
    """``latest_metrics`` under every range code, in one shuffle."""
    end = as_date(as_of)
    tags, earliest = _range_tags(end, codes)
    rows = (
        in_range(for_symbols(gold, symbols), earliest, end)
        .select("symbol", "date", "close", "rsi_14", "sma_20", "sma_50", "macd_line",
                F.explode(tags).alias("range_code"))
    )
    last = _latest_with_previous(rows, ["range_code", "symbol"])
    m = _metrics(F.col("_prev_close"), F.col("close"))
    return last.select("range_code", "symbol", "date", "close", m["change"].alias("change"),
                       m["pct_change"].alias("pct_change"), "rsi_14", "sma_20", "sma_50", "macd_line")


def signal_label(composite: Column) -> Column:
    """``strong_buy`` -> ``Strong Buy``."""
    return F.initcap(F.regexp_replace(composite, "_", " "))


def _latest_rows(df: DataFrame, partition=("symbol",)) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.col("date").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_signal(signals: DataFrame, as_of=None, range_code: str = DEFAULT_RANGE,
                  symbols=None) -> DataFrame:
    """Each symbol's own most recent signal in the range."""
    rows = in_lookback(for_symbols(signals, symbols), as_of, range_code).select(
        "symbol", "date", "composite_signal", "signal_strength", "bullish_count", "bearish_count")
    return _latest_rows(rows).select(
        "symbol", "date", "composite_signal",
        signal_label(F.col("composite_signal")).alias("signal_label"),
        "signal_strength", "bullish_count", "bearish_count")


def signal_breakdown(signals: DataFrame, as_of=None, range_code: str = DEFAULT_RANGE,
                     symbols=None) -> DataFrame:
    """The latest signal's four components as rows with upper-case labels."""
    rows = in_lookback(for_symbols(signals, symbols), as_of, range_code).select(
        "symbol", "date", *[c for _, c in COMPONENT_NAMES])
    latest = _latest_rows(rows).select(
        "symbol", "date", *[F.col(c).alias(name) for name, c in COMPONENT_NAMES])
    long = latest.unpivot(["symbol", "date"], [name for name, _ in COMPONENT_NAMES],
                          "component", "label")
    return long.select("symbol", "date", "component", F.upper("label").alias("label"))


def recent_signals(signals: DataFrame, as_of=None, range_code: str = DEFAULT_RANGE,
                   symbols=None, k: int = 10) -> DataFrame:
    """The last ``k`` signals of each symbol in the range, oldest first, as the
    history table shows them: ISO date, the components' labels under their display names, and the
    signed strength with two decimals."""
    rows = in_lookback(for_symbols(signals, symbols), as_of, range_code)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    recent = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return (
        recent.orderBy("symbol", "date").select(
            "symbol",
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            "close",
            F.col("signal_rsi").alias("RSI"),
            F.col("signal_macd").alias("MACD"),
            F.col("signal_bb").alias("Bollinger"),
            F.col("signal_sma_cross").alias("SMA Cross"),
            F.col("bullish_count").alias("Bullish"),
            F.col("bearish_count").alias("Bearish"),
            F.col("composite_signal").alias("Composite"),
            F.format_string("%+.2f", F.col("signal_strength")).alias("Strength"),
        )
    )


def chart_series(signals_with_histogram: DataFrame, as_of=None, range_code: str = DEFAULT_RANGE,
                 symbols=None, zone: float = STRENGTH_ZONE) -> DataFrame:
    """Per bar: MACD histogram direction (missing counts as 0) and strength zone."""
    rows = in_lookback(for_symbols(signals_with_histogram, symbols), as_of, range_code)
    hist = F.col("macd_histogram")
    s = F.col("signal_strength")
    return rows.select(
        "symbol", "date", "macd_histogram",
        F.when(F.coalesce(hist, F.lit(0.0)) < 0, F.lit("negative"))
        .otherwise(F.lit("non_negative")).alias("histogram_direction"),
        "signal_strength",
        F.when(s >= zone, F.lit("buy")).when(s <= -zone, F.lit("sell"))
        .otherwise(F.lit("neutral")).alias("strength_zone"),
    )


def latest_date_snapshot(signals: DataFrame, latest_date: Column | None = None) -> DataFrame:
    """Signals of every symbol with a row on the table-wide latest date.

    ``latest_date`` may be given as a scalar subquery over a cheaper table with
    the same dates (such as the cleaned bars); by default it is taken from
    ``signals`` itself.
    """
    if latest_date is None:
        latest_date = signals.select(F.max("date")).scalar()
    return (
        signals.where(F.col("date") == latest_date)
        .select("symbol", "date", "close", "rsi_14", "composite_signal", "signal_strength",
                "signal_rsi", "signal_macd", "signal_bb", "signal_sma_cross")
        .orderBy("symbol")
    )


def dashboard_snapshot(signals: DataFrame, as_of=None, range_code: str = DEFAULT_RANGE,
                       symbols=None) -> DataFrame:
    """Latest metrics and latest signal of every symbol, from the same last row.

    Both come from one window over the Signals rows in the range (which carry
    close, RSI, both SMAs and the MACD line), so no join is needed.
    """
    rows = in_lookback(for_symbols(signals, symbols), as_of, range_code)
    last = _latest_with_previous(rows, ["symbol"])
    m = _metrics(F.col("_prev_close"), F.col("close"))
    return last.select(
        "symbol", "date", "close", m["change"].alias("change"), m["pct_change"].alias("pct_change"),
        "rsi_14", "sma_20", "sma_50", "macd_line", "composite_signal",
        signal_label(F.col("composite_signal")).alias("signal_label"),
        "signal_strength", "bullish_count", "bearish_count")


def layer_readback(bronze: DataFrame, run_date: str) -> DataFrame:
    """Bronze rows whose date text is exactly ``run_date``, by symbol."""
    return bronze.where(F.col("date") == F.lit(run_date)).orderBy("symbol")


#: The Gold columns shown when verifying a rebuild.
GOLD_READBACK_COLUMNS = ("symbol", "date", "close", "sma_20", "ema_12", "rsi_14", "macd_line",
                         "bb_upper", "bb_lower")


def silver_readback(silver: DataFrame) -> DataFrame:
    """Silver sorted by symbol and date, to verify a rebuild."""
    return silver.orderBy("symbol", "date")


def gold_readback(gold: DataFrame, parts: int = 0) -> DataFrame:
    """Nine Gold columns sorted by symbol and date, to verify a rebuild."""
    return in_key_order(gold.select(*GOLD_READBACK_COLUMNS), parts)


def approx_symbols_per_day(silver: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per date (HyperLogLog++, mergeable partials)."""
    return silver.groupBy("date").agg(
        F.approx_count_distinct("symbol", relative_sd).cast("double").alias("symbols_estimate"))


def symbol_coverage(silver: DataFrame, expected_symbols: DataFrame) -> DataFrame:
    """Per expected symbol: first and last clean bar, bars held, trading days
    in that span, days missing, and whether it is stale (its last bar is
    before the table-wide latest date).

    The trading calendar is the set of dates that hold any bar.  It is bounded
    by the number of days, not by the data, so ranking it and broadcasting it
    against per-symbol ranges is safe; no symbol is paired with every date.
    """
    calendar = silver.select("date").distinct()
    ranked = calendar.withColumn("_day", F.row_number().over(Window.orderBy("date")))
    latest = calendar.select(F.max("date")).scalar()
    spans = silver.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"))
    first = F.broadcast(ranked.select(F.col("date").alias("first_date"), F.col("_day").alias("_first_day")))
    last = F.broadcast(ranked.select(F.col("date").alias("last_date"), F.col("_day").alias("_last_day")))
    with_days = spans.join(first, "first_date", "left").join(last, "last_date", "left")
    expected = expected_symbols.select("symbol").distinct()
    out = expected.join(with_days, "symbol", "left")
    span_days = (F.col("_last_day") - F.col("_first_day") + 1).cast("long")
    return out.select(
        "symbol", "first_date", "last_date",
        F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
        F.coalesce(span_days, F.lit(0)).alias("trading_days"),
        F.coalesce(span_days - F.col("bars"), F.lit(0)).cast("long").alias("missing_days"),
        (F.col("last_date").isNull() | (F.col("last_date") < latest)).alias("stale"),
    )

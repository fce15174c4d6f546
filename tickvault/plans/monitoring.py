"""Monitoring of the ingest and the market: what runs brought, what the source has revised
since, which gaps a backfill should request, how the whole market moved, what followed the
trade signals, which signals were restated and how risky each symbol is."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.clean import dealt_by_key, drop_invalid_bars, latest_per_key, parse_bar_date
from tickvault.operators.indicators import TIE_TOLERANCE, gold_indicators
from tickvault.operators.signals import signals_table
from tickvault.plans.serving import in_lookback
from tickvault.schemas import BRONZE_COLUMNS, KEY
from tickvault.sources.responses import bronze_batch, decode_daily_bars, decode_range_bars, ingest_report

#: Bars that one range response holds at most.
RESPONSE_BARS = 500
#: The approximate quantiles are off by at most one row in so many.
QUANTILE_ACCURACY = 10_000


def settled_bars(bronze: DataFrame, columns: Sequence[str] = BRONZE_COLUMNS, parts: int = 0) -> DataFrame:
    """The latest valid bar per symbol and date; of several landed at the same moment, the one
    with the greatest close. Other ``columns`` than the key, the close and ``ingested_at`` may be
    left out: they only settle what is left after the close. ``parts`` are those of
    :func:`~tickvault.operators.clean.dealt_by_key`."""
    valid = drop_invalid_bars(parse_bar_date(bronze.select(*columns)))
    close_first = [*KEY, "close", *[c for c in columns if c not in (*KEY, "close")]]
    return latest_per_key(dealt_by_key(valid.select(*close_first), parts=parts)).select(*columns)


def settled_signals(bronze: DataFrame) -> DataFrame:
    """The Signals table over the settled bars."""
    silver = settled_bars(bronze).withColumn("transformed_at", F.current_timestamp())
    return signals_table(gold_indicators(silver, with_prev_spreads=True))


def ingest_run_summary(bronze: DataFrame, fetch_runs: DataFrame, daily: DataFrame, ranged: DataFrame) -> DataFrame:
    """One row per run: symbols fetched and skipped, bars decoded, rows new to Bronze, status.

    Runs take their turn by start time, then id. A pair of symbol and date counts as inserted
    for the run that brings it first, if Bronze did not hold it. A backfill without bars has
    ``failed``; a daily run without bars is ``empty``, as on a holiday.
    """
    runs = fetch_runs.select("run_id", "job", "started_at")
    is_daily = F.col("job") == "daily"
    daily = daily.join(runs.where(is_daily).select("run_id"), "run_id", "left_semi")
    ranged = ranged.join(runs.where(~is_daily).select("run_id"), "run_id", "left_semi")
    fetched = F.col("outcome") == "fetched"
    symbols = ingest_report(fetch_runs, daily, ranged).groupBy("run_id").agg(
        F.count_if(fetched).alias("fetched_symbols"), F.count_if(~fetched).alias("skipped_symbols"),
        F.sum("bars").alias("batch_rows"))

    per_run = bronze_batch(fetch_runs, daily, ranged, keep_run=True).groupBy(*KEY, "run_id", "started_at").count()
    first = per_run.groupBy(*KEY).agg(F.min(F.struct("started_at", "run_id", "count")).alias("first"))
    inserted = (first.join(bronze.select(*KEY).distinct(), list(KEY), "left_anti")
                .groupBy(F.col("first.run_id").alias("run_id")).agg(F.sum("first.count").alias("inserted_rows")))
    counts = ("fetched_symbols", "skipped_symbols", "batch_rows", "inserted_rows")
    joined = runs.join(symbols, "run_id", "left").join(inserted, "run_id", "left").fillna(0, list(counts))
    status = F.when(F.col("batch_rows") > 0, "loaded").when(is_daily, "empty").otherwise("failed")
    return joined.select("run_id", "job", *counts, status.alias("status"))


def _revised(bronze: DataFrame, daily: DataFrame, ranged: DataFrame, parts: int = 0) -> DataFrame:
    """Stored bars with another close than the latest landed one, which is in ``bar``. Both are
    settled in the same ``parts``, so joining them moves nothing."""
    order = ("fetched_at", "response_id", "bar_index")
    bar = [c for c in BRONZE_COLUMNS if c not in (*KEY, "ingested_at")]
    landed = (decode_daily_bars(daily, carry=("fetched_at",)).withColumn("bar_index", F.lit(0)).select(*KEY, *bar, *order)
              .unionByName(decode_range_bars(ranged, carry=("fetched_at",)).select(*KEY, *bar, *order)))
    latest = dealt_by_key(drop_invalid_bars(parse_bar_date(landed)), parts=parts).groupBy(*KEY).agg(
        F.max_by(F.struct(*bar), F.struct(*order)).alias("bar"), F.max("fetched_at").alias("fetched_at"))
    stored = settled_bars(bronze, (*KEY, "close", "ingested_at"), parts).withColumnRenamed("close", "stored_close")
    later = F.col("ingested_at").isNull() | (F.col("fetched_at") > F.col("ingested_at"))
    return stored.join(latest, list(KEY)).where(later & (F.col("stored_close") != F.col("bar.close")))


def price_revisions(bronze: DataFrame, daily: DataFrame, ranged: DataFrame) -> DataFrame:
    """Stored bars whose close the source has changed in a later response.

    Inserts never overwrite, so these bars keep the old price until a compacting backfill or
    :func:`~tickvault.plans.jobs.revision_job`.
    """
    return _revised(bronze, daily, ranged).select(
        *KEY, "stored_close", F.col("bar.close").alias("landed_close"),
        (F.col("bar.close") / F.col("stored_close")).alias("ratio"), "fetched_at")


def revised_bars(bronze: DataFrame, daily: DataFrame, ranged: DataFrame, parts: int = 0) -> DataFrame:
    """The landed bars behind :func:`price_revisions`, whole and shaped like Bronze."""
    whole = _revised(bronze, daily, ranged, parts).select(
        "symbol", F.col("date").cast("string").alias("date"), "bar.*", F.col("fetched_at").alias("ingested_at"))
    return whole.select(*BRONZE_COLUMNS)


def market_breadth(bronze: DataFrame) -> DataFrame:
    """Per trading date: symbols, how many rose and fell since their last bar, how many stand
    above their 50-row average, and the balance of the trade signals."""
    signals = settled_signals(bronze)
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    close, label = F.col("close"), F.col("composite_signal")
    return signals.withColumn("_before", before).groupBy("date").agg(
        F.count("*").alias("symbols"),
        F.count_if(close > F.col("_before")).alias("advancing"),
        F.count_if(close < F.col("_before")).alias("declining"),
        F.count_if(close - F.col("sma_50") > TIE_TOLERANCE * close).alias("above_sma_50"),
        F.count_if(label.isin("buy", "strong_buy")).alias("buy_signals"),
        F.count_if(label.isin("sell", "strong_sell")).alias("sell_signals"),
        F.avg("signal_strength").alias("mean_strength"))


def signal_returns(bronze: DataFrame, horizons: Sequence[int] = (1, 5, 20)) -> DataFrame:
    """Every bar's return after so many rows of its symbol's series, with the bar's composite
    signal. Bars without such a later row are absent."""
    series = Window.partitionBy("symbol").orderBy("date")
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(series).alias("later")) for h in horizons])
    rows = settled_signals(bronze).select("symbol", "date", "close", "composite_signal").withColumn("_later", later)
    ratio = F.col("later") / F.col("close") - 1
    return (rows.select("composite_signal", "close", F.inline("_later")).where(F.col("later").isNotNull())
            .select("composite_signal", "horizon", ratio.alias("return"), (F.col("later") > F.col("close")).alias("rose")))


def signal_backtest(returns: DataFrame) -> DataFrame:
    """How prices moved after each composite signal: bars, mean and median return, share of rises.

    ``returns`` (see :func:`signal_returns`) is read twice, so pass a stored table. The median is
    exact: approximate quantiles enclose it, and only the few values between them are ranked.
    """
    group = ["composite_signal", "horizon"]
    around = [0.5 - 2 / QUANTILE_ACCURACY, 0.5 + 2 / QUANTILE_ACCURACY]
    totals = returns.groupBy(*group).agg(
        F.count("*").alias("signals"), F.avg("return").alias("mean_return"),
        (F.count_if("rose") / F.count("*")).alias("rise_share"),
        F.percentile_approx("return", around, QUANTILE_ACCURACY).alias("_around"))
    # One row per label and horizon, whatever the size of the data.
    placed = returns.join(F.broadcast(totals.select(*group, "signals", "_around")), group)
    # All values below the band count as one, so that they never meet in one task.
    value = F.when(F.col("return") >= F.col("_around")[0], F.col("return"))
    counts = (placed.where(F.col("return") <= F.col("_around")[1])
              .groupBy(*group, "signals", value.alias("value")).agg(F.count("*").alias("rows")))
    upto = F.sum("rows").over(Window.partitionBy(*group).orderBy(F.col("value").asc_nulls_first()))
    ranked = counts.withColumn("_upto", upto)
    lower = F.min(F.when(F.col("_upto") >= F.floor((F.col("signals") + 1) / 2), F.col("value")))
    upper = F.min(F.when(F.col("_upto") >= F.floor(F.col("signals") / 2) + 1, F.col("value")))
    medians = ranked.groupBy(*group).agg(((lower + upper) / 2).alias("median_return"))
    return totals.join(medians, group).select(*group, "signals", "mean_return", "median_return", "rise_share")


def signal_trades(signals: DataFrame) -> DataFrame:
    """The positions of a trader who buys on the first buy signal and sells on the next sell signal.

    A position is open exactly while the last signal other than ``hold`` is a buy. Trades are thus
    the rows at which that signal turns, and one sort per symbol finds them all. A position that
    no sell signal closes is valued at the symbol's last row.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    label = F.col("composite_signal")
    side = F.when(label.isin("buy", "strong_buy"), True).when(label.isin("sell", "strong_sell"), False)
    holding = F.coalesce(F.last(side, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    rows = signals.select("symbol", "date", "close", side.alias("_side"), holding.alias("_holding"),
                          F.row_number().over(series).alias("_bar"), F.lead("date").over(series).isNull().alias("_last"))
    opens, closes = F.col("_side") & ~F.col("_holding"), ~F.col("_side") & F.col("_holding")
    turns = rows.withColumns({"_opens": F.coalesce(opens, F.lit(False)), "_closes": F.coalesce(closes, F.lit(False))})
    row = F.struct("date", "close", "_bar", "_closes")
    # A position opened on the last row ends there.
    trades = (turns.where(F.col("_opens") | F.col("_closes") | F.col("_last"))
              .withColumn("_exit", F.coalesce(F.lead(row).over(series), row)).where("_opens"))
    return trades.select(
        "symbol", F.col("date").alias("entry_date"), F.col("close").alias("entry_close"),
        F.col("_exit.date").alias("exit_date"), F.col("_exit.close").alias("exit_close"),
        (F.col("_exit._bar") - F.col("_bar")).cast("long").alias("bars_held"),
        (F.col("_exit.close") / F.col("close") - 1).alias("trade_return"), F.col("_exit._closes").alias("closed"))


def signal_restatements(bronze: DataFrame, known_at: dt.datetime) -> DataFrame:
    """Signals that bars landed after ``known_at`` have changed, as they were and as they are.

    Signals depend on their own symbol's bars up to their date, so both versions are computed just
    for the symbols that such a bar has reached on or before their last known date.
    """
    late = F.coalesce(F.col("ingested_at") > F.lit(known_at), F.lit(False))
    reached = drop_invalid_bars(parse_bar_date(bronze)).groupBy("symbol").agg(
        F.min(F.when(late, F.col("date"))).alias("first_late"), F.max(F.when(~late, F.col("date"))).alias("last_known"))
    touched = bronze.join(reached.where("first_late <= last_known"), "symbol", "left_semi")
    version = lambda bars, name: settled_signals(bars).select(
        "symbol", "date", F.col("close").alias(f"{name}_close"), F.col("composite_signal").alias(f"{name}_signal"),
        F.col("signal_strength").alias(f"{name}_strength"))
    both = version(touched.where(~late), "known").join(version(touched, "current"), ["symbol", "date"])
    return both.where("known_strength != current_strength").select(
        "symbol", "date", "known_close", "current_close", "known_signal", "current_signal", "known_strength", "current_strength")


def risk_report(bronze: DataFrame, benchmark: str, as_of: dt.date | None = None, range_code: str = "1Y") -> DataFrame:
    """Each symbol's return, volatility, worst drawdown and beta against ``benchmark`` in a range.

    Returns compare neighbouring bars in the range. Beta uses the dates on which the symbol and
    the benchmark both have one. It is null below two such dates or if the benchmark never moved
    differently.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    close = F.col("close")
    moves = in_lookback(settled_bars(bronze), as_of, range_code).select(
        "symbol", "date", "close", (close / F.lag("close").over(series) - 1).alias("move"),
        (close / F.max("close").over(series) - 1).alias("drawdown"))
    # One row per date of the range, whatever the number of symbols.
    market = moves.where((F.col("symbol") == benchmark) & F.col("move").isNotNull()).select("date", F.col("move").alias("market"))
    shared = F.when(F.col("move").isNotNull(), F.col("market"))
    beta = F.when(F.min(shared) < F.max(shared), F.covar_samp("move", "market") / F.var_samp(shared))
    return moves.join(F.broadcast(market), "date", "left").groupBy("symbol").agg(
        F.count("move").alias("returns"), (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("total_return"),
        F.stddev_samp("move").alias("volatility"), F.min("drawdown").alias("max_drawdown"), beta.alias("beta"))


def backfill_plan(bronze: DataFrame, expected_symbols: DataFrame, max_days: int = RESPONSE_BARS) -> DataFrame:
    """The date ranges to request again so that every expected symbol has a bar on each trading
    day from its first one on.

    A trading day is a date on which any symbol has a clean bar. Ranges hold at most ``max_days``
    of them. ``blocked_days`` are days for which Bronze holds only invalid bars: an insert-only
    merge does not replace these. Gaps are found between neighbouring bars, so no symbol is
    paired with every day.
    """
    bars = parse_bar_date(bronze.select(*BRONZE_COLUMNS)).where("symbol is not null and date is not null")
    clean = drop_invalid_bars(bars).select(*KEY, F.lit(True).alias("clean"))
    days = bars.select(*KEY, F.lit(False).alias("clean")).unionByName(clean).groupBy(*KEY).agg(F.max("clean").alias("clean"))
    # The calendar grows with the days on record only, not with the bars.
    calendar = (clean.select("date").distinct()
                .select("date", F.row_number().over(Window.orderBy("date")).alias("day")))
    last_day = F.coalesce(calendar.agg(F.max("day")).scalar(), F.lit(0))
    held = days.join(F.broadcast(calendar), "date").select("symbol", "day", "clean")
    end = expected_symbols.select("symbol", (last_day + 1).alias("day"), F.lit(True).alias("clean"))
    known = held.join(expected_symbols.select("symbol"), "symbol", "left_semi").unionByName(end)

    before = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    first_clean = F.min(F.when(F.col("clean"), F.col("day"))).over(Window.partitionBy("symbol"))
    last_clean = F.last(F.when(F.col("clean"), F.col("day")), ignorenulls=True).over(before)
    placed = known.withColumns({"_first": first_clean, "_gap": F.coalesce(last_clean, F.lit(0)) + 1})
    # Without any bar, the first "clean" day is the one after the calendar's end.
    placed = placed.where((F.col("_gap") > F.col("_first")) | (F.col("_first") > last_day))
    start = F.col("_gap") + F.floor((F.col("day") - F.col("_gap")) / max_days).cast("int") * max_days
    blocked = placed.where(~F.col("clean")).groupBy("symbol", start.alias("start")).agg(F.count("*").alias("blocked_days"))
    gaps = placed.where(F.col("clean") & (F.col("day") > F.col("_gap")))
    ranges = (gaps.select("symbol", (F.col("day") - 1).alias("_end"),
                          F.explode(F.sequence("_gap", F.col("day") - 1, F.lit(max_days))).alias("start"))
              .withColumn("end", F.least("_end", F.col("start") + max_days - 1)))
    named = [F.broadcast(calendar.select(F.col("day").alias(day), F.col("date").alias(f"{day}_date"))) for day in ("start", "end")]
    return (ranges.join(blocked, ["symbol", "start"], "left").join(named[0], "start").join(named[1], "end")
            .select("symbol", "start_date", "end_date", (F.col("end") - F.col("start") + 1).cast("long").alias("missing_days"),
                    F.coalesce("blocked_days", F.lit(0)).cast("long").alias("blocked_days")))

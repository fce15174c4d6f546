"""Technical indicators per symbol, in date order.

Periods count rows, not calendar days, and every indicator emits a value from
a symbol's first row (partial windows).  SMA, RSI and Bollinger Bands are
native window aggregates.  EMA and MACD are recurrences that no window frame
expresses, so they run in one Arrow pass over the sorted series, which reads only
the symbol and the price and hands every other column through untouched.

That pass streams Arrow batches and carries each series' last value from
one batch to the next, so no symbol's history is ever collected into one
pandas frame.  The windows are planned first and the pass reuses their hash
partitioning and sort order on the symbol: the whole Gold build costs one
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.schemas import GOLD_COLUMNS

#: Spreads (fast minus slow average) within this fraction of the price scale
#: are exact ties: equal in exact arithmetic, different only by rounding.
TIE_TOLERANCE = 1e-9
#: Before the span (or ``signal``): helper columns with an average to continue from.
START = "_start_"


def series_window(key: str = "symbol", time: str = "date"):
    return Window.partitionBy(key).orderBy(time)


def trailing(period: int, key: str = "symbol", time: str = "date"):
    """The last ``period`` rows up to and including the current one."""
    return series_window(key, time).rowsBetween(-(period - 1), 0)


def _changes_before(x: Column, key: str, time: str) -> Column:
    """Running count of rows whose value differs from the previous row's."""
    w = series_window(key, time)
    changed = F.coalesce((x != F.lag(x).over(w)).cast("long"), F.lit(0))
    return F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0))


def _flat(changes: Column, period: int, key: str, time: str) -> Column:
    """True when every value in the trailing window equals the current one.

    Exact: the window is flat when no row inside it differs from its
    predecessor, i.e. the running change count did not move across it.
    """
    before = F.lag(changes, period - 1).over(series_window(key, time))
    return (changes - F.coalesce(before, F.lit(0))) == 0


def rolling_mean(value: Column, period: int, key: str = "symbol", time: str = "date",
                 flat: Column | None = None) -> Column:
    """Mean over the trailing window; exact on a flat window.

    Summing equal values can drift in the last bit; on a flat window the mean
    is the value itself.  ``flat`` may be passed in when already computed.
    """
    if flat is None:
        flat = _flat(_changes_before(value, key, time), period, key, time)
    return F.when(flat, value).otherwise(F.avg(value).over(trailing(period, key, time)))


def rolling_stddev(value: Column, period: int, key: str = "symbol", time: str = "date",
                   flat: Column | None = None) -> Column:
    """Sample standard deviation over the trailing window: NULL for one row,
    exactly 0 for a flat window."""
    if flat is None:
        flat = _flat(_changes_before(value, key, time), period, key, time)
    first = F.lag(value).over(series_window(key, time)).isNull()
    return (
        F.when(first, F.lit(None).cast("double"))
        .when(flat, F.lit(0.0))
        .otherwise(F.stddev_samp(value).over(trailing(period, key, time)))
    )


def sma(df: DataFrame, periods=(20, 50), column: str = "close", key: str = "symbol",
        time: str = "date", prefix: str = "sma_") -> DataFrame:
    """Simple moving averages of ``column`` over each trailing period."""
    staged = df.withColumn("_changes", _changes_before(F.col(column), key, time))
    out = staged.withColumns({
        f"{prefix}{p}": rolling_mean(F.col(column), p, key, time, _flat(F.col("_changes"), p, key, time))
        for p in periods
    })
    return out.drop("_changes")


def rsi(df: DataFrame, period: int = 14, column: str = "close", key: str = "symbol",
        time: str = "date", name: str | None = None) -> DataFrame:
    """Relative strength index from simple rolling means of gains and losses.

    The first row counts as a change of 0.  ``100 * G / (G + L)`` is NULL when
    the window holds no movement; dividing first keeps it within [0, 100].
    """
    name = name or f"rsi_{period}"
    x = F.col(column)
    change = F.coalesce(x - F.lag(x).over(series_window(key, time)), F.lit(0.0))
    staged = df.withColumns({"_gain": F.greatest(change, F.lit(0.0)),
                             "_loss": F.greatest(-change, F.lit(0.0))})
    frame = trailing(period, key, time)
    staged = staged.withColumns({"_g": F.avg("_gain").over(frame), "_l": F.avg("_loss").over(frame)})
    total = F.col("_g") + F.col("_l")
    return staged.withColumn(name, F.when(total > 0, F.lit(100.0) * (F.col("_g") / total))).drop(
        "_gain", "_loss", "_g", "_l")


def bollinger_bands(df: DataFrame, period: int = 20, std_dev: float = 2.0, column: str = "close",
                    key: str = "symbol", time: str = "date", prefix: str = "bb_") -> DataFrame:
    """Middle band = trailing mean; bands = middle +/- ``std_dev`` sample deviations."""
    x = F.col(column)
    staged = df.withColumn("_changes", _changes_before(x, key, time))
    flat = _flat(F.col("_changes"), period, key, time)
    staged = staged.withColumns({
        "_mid": rolling_mean(x, period, key, time, flat),
        "_sd": rolling_stddev(x, period, key, time, flat),
    })
    width = F.lit(float(std_dev)) * F.col("_sd")
    return staged.withColumns({
        f"{prefix}upper": F.col("_mid") + width,
        f"{prefix}middle": F.col("_mid"),
        f"{prefix}lower": F.col("_mid") - width,
    }).drop("_changes", "_mid", "_sd")


def _recurrence_fn(key: str, column: str, ema_spans, macd_spans, out_names, prev_spread=None):
    """Build the batch function for ``mapInArrow``.

    Rows arrive clustered by ``key`` and sorted by ``(key, time)``, in Arrow
    batches that may cut a symbol's series in two.  Only the key and the value
    column are read; every other column leaves the batch as it came.  Each
    batch runs pandas' grouped exponential smoothing (one vectorised call per
    series for all symbols of the batch); the last value of each series is
    carried into the next batch and seeds the continuation of the same symbol.
    A row with a value in a ``START`` column starts from that average instead of
    from its own price.
    A closure, so that it pickles by value and workers need only pandas.
    """
    fast, slow, signal = macd_spans if macd_spans else (None, None, None)

    def smooth(values, groups, span, seed):
        import numpy as np
        import pandas as pd
        if seed is not None:
            values = np.concatenate([[seed], values])
            groups = np.concatenate([groups[:1], groups])
        out = pd.Series(values).groupby(groups, sort=False).ewm(alpha=2.0 / (span + 1.0), adjust=False).mean()
        flat = out.reset_index(level=0, drop=True).sort_index().to_numpy()
        return flat[1:] if seed is not None else flat

    def run(batches):
        import numpy as np
        import pyarrow as pa
        carry_key, carry = None, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.schema.names
            keys = batch.column(names.index(key))
            groups = keys.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            values = batch.column(names.index(column)).to_numpy(zero_copy_only=False).astype("float64")
            first_key, last_key = (keys[0].as_py(),), (keys[-1].as_py(),)
            cont = carry_key == first_key
            seed = (lambda name: carry.get(name)) if cont else (lambda name: None)

            def started(values, name):
                if START + name not in names:
                    return values
                known = batch.column(names.index(START + name)).to_numpy(zero_copy_only=False)
                return np.where(np.isnan(known), values, known)

            series = {}
            for span in sorted(set(ema_spans) | ({fast, slow} if macd_spans else set())):
                series[span] = smooth(started(values, str(span)), groups, span, seed(("ema", span)))
            new = {out_names["ema"][span]: series[span] for span in ema_spans}
            last = {("ema", span): series[span][-1] for span in series}
            if macd_spans:
                line = series[fast] - series[slow]
                sig = smooth(started(line, "signal"), groups, signal, seed("signal"))
                hist = line - sig
                new |= {out_names["macd_line"]: line, out_names["macd_signal"]: sig,
                        out_names["macd_histogram"]: hist}
                if prev_spread:
                    spread = np.where(np.abs(hist) <= TIE_TOLERANCE * np.abs(values), 0.0, hist)
                    prev = np.empty_like(spread)
                    prev[1:] = spread[:-1]
                    prev[0] = carry.get("spread", np.nan) if cont else np.nan
                    starts = np.empty(len(groups), dtype=bool)
                    starts[0] = not cont
                    starts[1:] = groups[1:] != groups[:-1]
                    prev[starts] = np.nan
                    new[prev_spread] = prev
                last.update({"signal": sig[-1], "spread": spread[-1] if prev_spread else hist[-1]})
            carry_key, carry = last_key, last
            # A missing value of a new column is NULL, not NaN.
            added = [pa.array(values, pa.float64(), from_pandas=True) for values in new.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*names, *new])

    return run


def ema_and_macd(df: DataFrame, ema_spans=(12, 26), macd_spans=(12, 26, 9), column: str = "close",
                 key: str = "symbol", time: str = "date", ema_prefix: str = "ema_",
                 macd_prefix: str = "macd_", prev_spread: str | None = None,
                 clustered: bool = False) -> DataFrame:
    """EMA (``e[1] = x[1]``, ``e[t] = (1-a) e[t-1] + a x[t]``, ``a = 2/(span+1)``)
    and MACD (line = EMA fast - EMA slow, signal = EMA of the line,
    histogram = line - signal) in one pass over each symbol's series.

    ``column`` must be non-null (Silver guarantees it).  Input columns pass
    through unchanged; the new columns are appended.  With ``prev_spread``
    the pass also emits the previous row's ``line - signal``, which the MACD
    crossover needs, so signals can follow without another shuffle.

    ``clustered`` says that ``df`` is already hash-partitioned by ``key``
    (as after the indicator windows); otherwise it is repartitioned first.
    Either way each partition is sorted by ``(key, time)``, which Spark skips
    when the windows already left it in that order.
    """
    out_names = {"ema": {s: f"{ema_prefix}{s}" for s in ema_spans}}
    new = [out_names["ema"][s] for s in ema_spans]
    if macd_spans:
        out_names.update({
            "macd_line": f"{macd_prefix}line",
            "macd_signal": f"{macd_prefix}signal",
            "macd_histogram": f"{macd_prefix}histogram",
        })
        new += [out_names["macd_line"], out_names["macd_signal"], out_names["macd_histogram"]]
        if prev_spread:
            new.append(prev_spread)
    source = (df if clustered else df.repartition(key)).sortWithinPartitions(key, time)
    schema = T.StructType(list(source.schema.fields) + [T.StructField(n, T.DoubleType()) for n in new])
    fn = _recurrence_fn(key, column, tuple(ema_spans), tuple(macd_spans or ()), out_names,
                        prev_spread if macd_spans else None)
    return source.mapInArrow(fn, schema=schema)


def ema(df: DataFrame, spans=(12, 26), column: str = "close", key: str = "symbol",
        time: str = "date") -> DataFrame:
    """Exponential moving averages seeded with the first value."""
    return ema_and_macd(df, ema_spans=spans, macd_spans=None, column=column, key=key, time=time)


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, column: str = "close",
         key: str = "symbol", time: str = "date") -> DataFrame:
    """MACD line, signal line and histogram."""
    return ema_and_macd(df, ema_spans=(), macd_spans=(fast, slow, signal), column=column,
                        key=key, time=time)


#: Helper columns carrying each symbol's previous-row spreads to the signals.
PREV_MACD_SPREAD = "_prev_macd_spread"
PREV_SMA_SPREAD = "_prev_sma_spread"


def gold_indicators(silver: DataFrame, sma_periods=(20, 50), ema_spans=(12, 26), rsi_period: int = 14,
                    macd_spans=(12, 26, 9), bb_period: int = 20, bb_std_dev: float = 2.0,
                    column: str = "close", key: str = "symbol", time: str = "date",
                    with_prev_spreads: bool = False) -> DataFrame:
    """Gold: Silver plus all eleven indicators over each symbol's full history.

    Native windows first, then the grouped recurrence pass; both share the
    hash partitioning on ``key``.  ``with_prev_spreads`` appends the previous
    row's SMA and MACD spreads (helper columns for the crossover signals), so
    that signals computed in the same plan need no second shuffle.
    """
    windows = _windowed(silver, sma_periods, rsi_period, bb_period, bb_std_dev, column, key, time)
    if with_prev_spreads and len(sma_periods) >= 2:
        fast_sma, slow_sma = (F.col(f"sma_{p}") for p in sma_periods[:2])
        spread = F.when(F.abs(fast_sma - slow_sma) <= F.lit(TIE_TOLERANCE) * F.abs(F.col(column)),
                        F.lit(0.0)).otherwise(fast_sma - slow_sma)
        windows = windows.withColumn(PREV_SMA_SPREAD, F.lag(spread).over(series_window(key, time)))
    gold = ema_and_macd(windows, ema_spans, macd_spans, column, key, time,
                        prev_spread=PREV_MACD_SPREAD if with_prev_spreads else None, clustered=True)
    ordered = [c for c in GOLD_COLUMNS if c in gold.columns]
    extra = [c for c in gold.columns if c not in ordered]
    return gold.select(*ordered, *extra)


def extend_gold(gold: DataFrame, silver: DataFrame, sma_periods=(20, 50), ema_spans=(12, 26), rsi_period: int = 14,
                macd_spans=(12, 26, 9), bb_period: int = 20) -> DataFrame:
    """Gold rows for the Silver rows that follow the last Gold row of their symbol.

    They equal those of a full rebuild: the windows need no more than the last rows of Gold, and
    the averages continue from its last row.
    """
    known = [c for c in silver.columns if c in gold.columns]
    age = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    reach = max(*sma_periods, rsi_period + 1, bb_period)
    starts = {START + str(span): F.col(f"ema_{span}") for span in {*ema_spans, *macd_spans[:2]}}
    starts[START + "signal"] = F.col("macd_signal")
    tail = gold.withColumn("_age", age).where(F.col("_age") <= reach)
    tail = tail.select(*known, "_age", *[F.when(F.col("_age") == 1, c).alias(n) for n, c in starts.items()])
    rows = tail.unionByName(silver.select(*known, F.lit(0).alias("_age")), allowMissingColumns=True)
    windows = _windowed(rows, sma_periods, rsi_period, bb_period).where(F.col("_age") <= 1)
    return (ema_and_macd(windows, ema_spans, macd_spans, clustered=True).where(F.col("_age") == 0)
            .select(*gold.columns))


def _windowed(silver: DataFrame, sma_periods=(20, 50), rsi_period: int = 14, bb_period: int = 20,
              bb_std_dev: float = 2.0, column: str = "close", key: str = "symbol", time: str = "date") -> DataFrame:
    """The rows with every indicator that is a window aggregate."""
    x = F.col(column)
    w = series_window(key, time)
    prev = F.lag(x).over(w)
    change = F.coalesce(x - prev, F.lit(0.0))
    staged = silver.withColumns({
        "_first": prev.isNull(),
        "_changed": F.coalesce((x != prev).cast("long"), F.lit(0)),
        "_gain": F.greatest(change, F.lit(0.0)),
        "_loss": F.greatest(-change, F.lit(0.0)),
    })
    staged = staged.withColumn(
        "_changes", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = sorted(set(sma_periods) | {bb_period})
    rsi_frame = trailing(rsi_period, key, time)
    bb_frame = trailing(bb_period, key, time)
    staged = staged.withColumns({
        **{f"_flat{p}": _flat(F.col("_changes"), p, key, time) for p in periods},
        **{f"_avg{p}": F.avg(x).over(trailing(p, key, time)) for p in periods},
        "_sd": F.stddev_samp(x).over(bb_frame),
        "_g": F.avg("_gain").over(rsi_frame),
        "_l": F.avg("_loss").over(rsi_frame),
    })
    mean = {p: F.when(F.col(f"_flat{p}"), x).otherwise(F.col(f"_avg{p}")) for p in periods}
    sd = (F.when(F.col("_first"), F.lit(None).cast("double"))
          .when(F.col(f"_flat{bb_period}"), F.lit(0.0)).otherwise(F.col("_sd")))
    total = F.col("_g") + F.col("_l")
    width = F.lit(float(bb_std_dev)) * sd
    windows = staged.withColumns({
        **{f"sma_{p}": mean[p] for p in sma_periods},
        f"rsi_{rsi_period}": F.when(total > 0, F.lit(100.0) * (F.col("_g") / total)),
        "bb_upper": mean[bb_period] + width,
        "bb_middle": mean[bb_period],
        "bb_lower": mean[bb_period] - width,
    })
    helpers = [c for c in windows.columns if c.startswith("_") and c not in silver.columns]
    return windows.drop(*helpers)

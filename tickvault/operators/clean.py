"""Bronze to Silver: parse dates, drop invalid bars, keep the latest bar per key.

Deduplication is an aggregation, not a window: ``max`` over a struct whose
leading fields rank rows by ``ingested_at`` picks one whole row per key.  Spark
sorts the rows of such an aggregate, so they are dealt out by symbol and date
first: sorting whole scan splits would take memory, or spill, in proportion to
the files.  The watchlist symbols, re-landed with their whole history, spread by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.dates import iso_date
from tickvault.schemas import BRONZE_COLUMNS, KEY


def parse_bar_date(bronze: DataFrame, column: str = "date") -> DataFrame:
    """Turn the text date into a date; malformed text becomes NULL."""
    return bronze.withColumn(column, iso_date(F.col(column)))


def is_valid_bar() -> Column:
    """Whether a bar has a symbol, a date and a positive, non-NaN close.

    Other columns are not checked: a bar with high below low is valid.
    """
    close = F.col("close")
    return (
        F.col("symbol").isNotNull()
        & F.col("date").isNotNull()
        & close.isNotNull()
        & ~F.isnan(close)
        & (close > 0)
    )


def drop_invalid_bars(bars: DataFrame) -> DataFrame:
    """Keep the valid bars (see :func:`is_valid_bar`)."""
    return bars.filter(is_valid_bar())


def _latest_first(columns: list[str], order_column: str) -> Column:
    """A struct that orders rows by ``order_column`` (NULL lowest), then by the
    remaining columns so that ties resolve to the same row on every run."""
    rest = [c for c in columns if c != order_column]
    ranked = [
        F.col(order_column).isNotNull().alias("_has_order"),
        F.col(order_column).alias("_order"),
    ]
    return F.struct(*ranked, *[F.col(c) for c in rest])


def latest_per_key(df: DataFrame, keys=KEY, order_column: str = "ingested_at") -> DataFrame:
    """One row per key, the one with the greatest ``order_column``.

    A NULL ``order_column`` ranks below every value.  Among rows tied on the
    greatest value the winner is fixed by the other columns (deterministic).
    """
    columns = df.columns
    payload = [c for c in columns if c not in keys]
    best = F.max(_latest_first(payload, order_column)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    select = []
    for c in columns:
        if c in keys:
            select.append(F.col(c))
        elif c == order_column:
            select.append(F.col("_best._order").alias(c))
        else:
            select.append(F.col(f"_best.{c}").alias(c))
    return out.select(*select)


def dealt_by_key(bars: DataFrame, keys=KEY, parts: int = 0) -> DataFrame:
    """The bars with all rows of a key in one partition, of so many ``parts`` (0: as the session sets)."""
    return bars.repartition(parts, *keys) if parts else bars.repartition(*keys)


def dedup_latest(bars: DataFrame, keys=KEY, parts: int = 0) -> DataFrame:
    """Keep the most recently ingested bar per ``(symbol, date)``."""
    return latest_per_key(dealt_by_key(bars, keys, parts), keys, "ingested_at")


def settle_keys(parsed: DataFrame, keys=KEY) -> DataFrame:
    """Per key of the parsed bars: rows ``landed``, those of them ``valid``, and ``bar``, the
    columns of the valid bar that :func:`dedup_latest` keeps (NULL without one)."""
    payload = [c for c in parsed.columns if c not in keys]
    latest = F.max(F.when(is_valid_bar(), _latest_first(payload, "ingested_at")))
    return parsed.groupBy(*keys).agg(F.count("*").alias("landed"), F.count_if(is_valid_bar()).alias("valid"),
                                     latest.alias("bar"))


def settled_bars(settled: DataFrame, columns=BRONZE_COLUMNS) -> DataFrame:
    """The kept bars of :func:`settle_keys`."""
    bar = {c: F.col("bar._order" if c == "ingested_at" else f"bar.{c}") for c in columns if c not in KEY}
    return settled.where("bar is not null").select(*[bar.get(c, F.col(c)).alias(c) for c in columns])


def stamp_transformed(df: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Add ``transformed_at``: the given clock, or the query's current time."""
    stamp = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn("transformed_at", stamp)


def silver_bars(bronze: DataFrame, clock: dt.datetime | None = None, parts: int = 0) -> DataFrame:
    """Silver: parse, drop invalid rows, deduplicate in so many ``parts``, then stamp.

    Filtering comes before deduplication, so an older valid bar beats a newer
    invalid one for the same key.
    """
    return (
        bronze.select(*BRONZE_COLUMNS)
        .transform(parse_bar_date)
        .transform(drop_invalid_bars)
        .transform(dedup_latest, parts=parts)
        .transform(lambda df: stamp_transformed(df, clock))
    )


def compact_bronze(bronze: DataFrame) -> DataFrame:
    """Keep the latest row per exact ``(symbol, date)`` text pair, unfiltered.

    Unlike Silver, no validity check applies: a newer zero-close bar evicts an
    older valid one, and malformed date texts form their own pairs.
    """
    return latest_per_key(bronze.select(*BRONZE_COLUMNS), KEY, "ingested_at")

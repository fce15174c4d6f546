"""Date parsing and the dashboard's lookback ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

#: Dashboard range codes and how many calendar days before the as-of date
#: each starts; YTD starts on 1 January of the as-of year.
RANGE_DAYS = {"1M": 30, "3M": 90, "6M": 180, "1Y": 365}
RANGE_CODES = ("1M", "3M", "6M", "1Y", "YTD")
DEFAULT_RANGE = "6M"


def iso_date(text: Column) -> Column:
    """Text of exactly ``yyyy-MM-dd`` naming a real day, else NULL.

    The pattern check comes first, so the lenient built-in cast (which would
    also accept ``2026-3-6``) only sees well-formed text, and rejects
    impossible days such as ``2021-02-30``.
    """
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def as_date(value: str | dt.date | None) -> dt.date:
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def lookback_start(as_of: str | dt.date | None, range_code: str = DEFAULT_RANGE) -> dt.date:
    """First day of a dashboard range ending on ``as_of`` (inclusive)."""
    end = as_date(as_of)
    code = range_code.upper()
    if code == "YTD":
        return dt.date(end.year, 1, 1)
    if code not in RANGE_DAYS:
        raise ValueError(f"unknown range code {range_code!r}; expected one of {RANGE_CODES}")
    return end - dt.timedelta(days=RANGE_DAYS[code])


def lookback_ranges(as_of: str | dt.date | None, codes=RANGE_CODES) -> list[tuple[str, dt.date, dt.date]]:
    end = as_date(as_of)
    return [(code, lookback_start(end, code), end) for code in codes]

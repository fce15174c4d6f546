"""Lenient reading of numbers that arrive as raw JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as JSON writes it, or as a quoted string holding one:
# optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent.  Thousands separators and words are not numbers.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Values that a payload uses for "no value"; they count as zero.
EMPTY_TEXTS = ("", "false")


def lenient_number(raw: Column) -> tuple[Column, Column]:
    """Parse the raw text of one JSON field.

    Returns ``(value, usable)``.  A missing, null, ``false`` or empty field is
    usable and reads as 0.0; text holding a decimal number is usable and reads
    as that number; anything else is unusable (value NULL).
    """
    text = F.trim(raw)
    is_empty = raw.isNull() | raw.isin(*EMPTY_TEXTS)
    is_number = text.rlike(DECIMAL_TEXT)
    value = (
        F.when(is_empty, F.lit(0.0))
        .when(is_number, text.try_cast("double"))
    )
    usable = is_empty | (is_number & value.isNotNull())
    return value, usable


def truncated_long(value: Column) -> Column:
    """Truncate a double toward zero into a bigint; NULL if out of range."""
    return value.try_cast("long")


def nan_to_null(col: Column) -> Column:
    """NaN counts as missing, as in the pandas convention of the source data."""
    return F.when(~F.isnan(col), col)

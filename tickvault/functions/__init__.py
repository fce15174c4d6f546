"""Column expressions shared by the operators."""

from tickvault.functions.dates import iso_date, lookback_start, RANGE_DAYS, RANGE_CODES
from tickvault.functions.numbers import lenient_number, nan_to_null

__all__ = ["iso_date", "lookback_start", "RANGE_DAYS", "RANGE_CODES", "lenient_number", "nan_to_null"]

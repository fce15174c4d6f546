"""Column helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str) -> Column:
    """The text column ``name``; null reads as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character untouched."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns an operator is about to add, in any letter case, so that a
    clashing input column is replaced instead of becoming ambiguous."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])

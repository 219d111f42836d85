"""Normalisation of dirty text columns (status, channel, segment, city ...)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_trim(col: Column | str) -> Column:
    """Outer spaces removed, then lower case; null stays null."""
    return F.lower(F.trim(_c(col)))


def upper_trim(col: Column | str) -> Column:
    """Outer spaces removed, then upper case; null stays null."""
    return F.upper(F.trim(_c(col)))


def lower_trim_nullif_empty(col: Column | str) -> Column:
    """Like ``lower_trim``, with text that is empty after trimming as null."""
    t = lower_trim(col)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def status_is(col: Column | str, *values: str) -> Column:
    """Status text, trimmed and lower-cased, is one of ``values`` (null is false)."""
    return F.coalesce(lower_trim(col).isin(*values), F.lit(False))

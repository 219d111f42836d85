"""Names of scripts, templates and dated output files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stem(name: Column | str) -> Column:
    """The file name without its last extension."""
    n = _c(name)
    return F.when(n.contains("."), F.regexp_replace(n, r"\.[^.]*$", "")).otherwise(n)


def strip_bom(text: Column | str) -> Column:
    """Text without a leading byte-order mark."""
    return F.regexp_replace(_c(text), "^\ufeff", "")


def dated_name(template_name: Column | str, run_date: Column, pattern: str = "yyyyMMdd") -> Column:
    """Output name of a template for a run date.

    Every run of an optional underscore plus eight ASCII digits is removed
    from the stem (left to right, without overlap), then ``_``, the run date
    in ``pattern`` and ``.xlsx`` are appended.
    """
    base = F.regexp_replace(stem(template_name), "_?[0-9]{8}", "")
    return F.concat(base, F.lit("_"), F.date_format(run_date, pattern), F.lit(".xlsx"))

"""Deduplication of re-delivered records.

Payments arrive more than once: exact repeats and re-deliveries of a
pending payment as paid.  Reports count each payment once, as its latest
delivery by ingested_at.  Rows equal in key and arrival time are
identical, so any one of them may win.

The dedup is a hash aggregation on the key with ``max_by`` over a struct of
the needed columns: Spark combines map-side (each task keeps one row per key
it saw) before the single shuffle on the key, and a key has only a few
deliveries, so no reducer is skewed even when one shop or member is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(dt: T.DataType) -> bool:
    return isinstance(dt, _FIXED_WIDTH) or (isinstance(dt, T.DecimalType) and dt.precision <= 18)


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: str,
                  columns: Sequence[str] | None = None, latest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the greatest (or least) ``order``.

    ``columns`` limits the carried columns (key and order are always kept),
    so that the scan reads only what the report needs.  When every carried
    column is fixed-width, each is picked with its own ``max_by``/``min_by``,
    which Spark runs as a hash aggregation; otherwise the columns travel as
    one struct (a sort-based aggregation).  Rows tied on key and order are
    identical, so both forms pick the same values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = list(columns) if columns is not None else [c for c in df.columns]
    carried = [c for c in wanted if c not in keys]
    if order not in carried:
        carried.append(order)
    pick = F.max_by if latest else F.min_by
    src = df.select(*keys, *carried)
    types = {f.name: f.dataType for f in src.schema.fields}
    if all(_fixed_width(types[c]) for c in carried):
        aggs = [pick(F.col(c), F.col(order)).alias(c) for c in carried if c != order]
        aggs.append((F.max if latest else F.min)(order).alias(order))
        out = src.groupBy(*keys).agg(*aggs)
    else:
        picked = src.groupBy(*keys).agg(pick(F.struct(*carried), F.col(order)).alias("_row"))
        out = picked.select(*keys, *[F.col("_row")[c].alias(c) for c in carried])
    order_cols = keys + [c for c in wanted if c not in keys]
    if order not in order_cols:
        order_cols.append(order)
    return out.select(*order_cols)


def latest_payments(payments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each payment once, as its delivery with the greatest ingested_at."""
    return latest_by_key(payments, "payment_id", "ingested_at", columns)


def first_payments(payments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each payment once, as its delivery with the least ingested_at."""
    return latest_by_key(payments, "payment_id", "ingested_at", columns, latest=False)

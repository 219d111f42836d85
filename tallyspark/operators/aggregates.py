"""Grouped aggregation from a declarative spec.

``group_aggregate(df, keys, spec)`` groups by ``keys`` and applies reducers
per column: ``{"amount": ["sum", "count", "mean"]}`` gives columns
``amount_sum``, ``amount_count``, ``amount_mean``; a spec without lists
keeps the plain column names.  Rows with a null key are dropped unless
``dropna=False``, and the result is sorted by the keys.

All built-in reducers are Spark aggregate expressions, combined map-side.
Holistic reducers (``median``, ``quantile`` and rank reducers) are computed
with ``operators.ranks`` and a user's own functions with ``operators.folds``.
Neither gathers a whole group in one task; both are joined back on the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.folds import FoldReducer, fold_groups
from tallyspark.operators.joins import join_on_keys
from tallyspark.operators.ranks import (median_bounds, rank_positions, rank_quantile, rank_window_mean,
                                        trimmed_bounds)


@dataclass(frozen=True)
class RankReducer:
    """A user reducer: the mean of the order statistics with 1-based rank in (lo(n), hi(n)].

    This family covers medians, exact quantiles, trimmed and interquartile
    means.  It runs distributed for any group size.
    """
    lo: Callable[[Column], Column]
    hi: Callable[[Column], Column]
    name: str = "rank"


@dataclass(frozen=True)
class Quantile:
    """The ``q``-quantile, interpolated linearly."""
    q: float = 0.5
    name: str = "quantile"


Reducer = str | RankReducer | Quantile | FoldReducer


def trimmed_mean(fraction: float, name: str = "trimmed") -> RankReducer:
    """Sort, drop floor(n * fraction) values at each end, average the rest."""
    lo, hi = trimmed_bounds(fraction)
    return RankReducer(lo, hi, name)


def _order_col(order_by: Sequence[str] | None) -> Column | None:
    if not order_by:
        return None
    return F.struct(*order_by)


def builtin_reducer(name: str, c: Column, order: Column | None, index: str | None = None) -> Column | None:
    """Spark expression of a named reducer over column ``c`` (None for holistic ones).

    ``idxmin`` and ``idxmax`` give the ``index`` of the row with the least and the
    greatest number; of equal numbers, the first row in ``order``.
    """
    x = c
    n = F.count(x)
    if name == "sum":
        return F.coalesce(F.sum(x), F.lit(0))
    if name == "count":
        return n
    if name == "size":
        return F.count(F.lit(1))
    if name == "mean":
        return F.avg(x)
    if name == "min":
        return F.min(x)
    if name == "max":
        return F.max(x)
    if name == "var":
        return F.when(n >= 2, F.var_samp(x.cast("double")))
    if name == "std":
        return F.when(n >= 2, F.stddev_samp(x.cast("double")))
    if name == "sem":
        return F.when(n >= 2, F.stddev_samp(x.cast("double")) / F.sqrt(n))
    if name == "skew":
        g1 = F.skewness(x.cast("double"))
        adj = g1 * F.sqrt(n * (n - 1)) / (n - 2)
        return F.when(n < 3, F.lit(None).cast("double")).when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(adj)
    if name == "nunique":
        return F.count_distinct(x)
    if name == "prod":
        return F.coalesce(F.product(x.cast("double")), F.lit(1.0))
    if name == "any":
        return F.coalesce(F.bool_or(x.cast("boolean")), F.lit(False))
    if name == "all":
        return F.coalesce(F.bool_and(x.cast("boolean")), F.lit(True))
    if name in ("first", "last"):
        if order is None:
            raise ValueError(f"reducer {name!r} needs order_by")
        ordered = F.when(x.isNotNull(), order)
        return F.min_by(x, ordered) if name == "first" else F.max_by(x, ordered)
    if name in ("idxmin", "idxmax"):
        if index is None:
            raise ValueError(f"reducer {name!r} needs index")
        extreme = F.struct((x if name == "idxmin" else -x).alias("x"), *([order.alias("order")] if order is not None else []))
        return F.min_by(index, F.when(x.isNotNull(), extreme))
    return None


HOLISTIC = {"median": median_bounds}


def group_aggregate(df: DataFrame, keys: Sequence[str] | str,
                    spec: Mapping[str, Reducer | Sequence[Reducer]],
                    dropna: bool = True, order_by: Sequence[str] | None = None,
                    sort: bool = True, index: str | None = None) -> DataFrame:
    """Group by ``keys`` and apply the reducers of ``spec`` (see module doc).

    ``order_by`` says which row is first for ``first``, ``last`` and ties of
    ``idxmin`` and ``idxmax``; the latter two return the column ``index``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    src = df.dropna(subset=keys) if dropna else df
    order = _order_col(order_by)
    simple: list[Column] = []
    holistic: list[tuple[str, str, RankReducer | Quantile | FoldReducer]] = []
    names: list[str] = []
    for column, reducers in spec.items():
        listed = isinstance(reducers, (list, tuple))
        for r in (reducers if listed else [reducers]):
            label = r if isinstance(r, str) else getattr(r, "name", "reducer")
            out = f"{column}_{label}" if listed else column
            names.append(out)
            if r == "quantile":
                r = Quantile()
            if isinstance(r, (RankReducer, Quantile, FoldReducer)):
                holistic.append((out, column, r))
                continue
            if r in HOLISTIC:
                lo, hi = HOLISTIC[r]()
                holistic.append((out, column, RankReducer(lo, hi, r)))
                continue
            expr = builtin_reducer(r, F.col(column), order, index)
            if expr is None:
                raise ValueError(f"unknown reducer {r!r}")
            simple.append(expr.alias(out))
    if simple:
        result = src.groupBy(*keys).agg(*simple)
    else:
        result = src.select(*keys).distinct()
    ranked: dict[str, DataFrame] = {}
    for out, column, reducer in holistic:
        if isinstance(reducer, FoldReducer):
            stat = fold_groups(src, keys, column, reducer, out)
        else:
            if column not in ranked:
                ranked[column] = rank_positions(src, keys, column)
            if isinstance(reducer, Quantile):
                stat = rank_quantile(ranked[column], keys, reducer.q, out)
            else:
                stat = rank_window_mean(ranked[column], keys, reducer.lo, reducer.hi, out)
        result = join_on_keys(result, stat, keys, "left")
    result = result.select(*keys, *names)
    return result.orderBy(*keys) if sort else result

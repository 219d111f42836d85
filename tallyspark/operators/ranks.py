"""Exact rank statistics per group without gathering a group in one task.

``rank_positions`` gives, for every distinct value of a group, its weight
(number of rows) and the number of rows of the group below it.  From those,
medians, exact quantiles, trimmed means and ranks follow as plain
aggregations.

How it scales: values are first counted per (group, value), combining
map-side.  The counts are dealt out in ranges of (group, value) and kept in a
checkpoint, so a hot group lies in many ranges.  Sums per group and range (a
small table) give each range's offset, and a window within each range the
local running count.  The largest unit of work is one range of one group,
whose size follows the number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import join_on_keys
from tallyspark.session import ensure_checkpoint_dir


def rank_positions(df: DataFrame, keys: Sequence[str], value: str | Column, ranges: int | None = None) -> DataFrame:
    """Columns: keys..., v (the value), w (rows with v), below (rows < v), n (group rows).

    Null values are left out; null keys form their own groups.  ``ranges`` sets
    the number of ranges; by default Spark's shuffle settings do.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    counts = (df.select(*keys, v.alias("v")).where(F.col("v").isNotNull())
                .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("w")))
    order = [F.col(k) for k in keys] + [F.col("v")]
    dealt = counts.repartitionByRange(ranges, *order) if ranges else counts.repartitionByRange(*order)
    # computed once: ranges are drawn from a sample, and every later step needs the same ones
    ensure_checkpoint_dir(df.sparkSession)
    dealt = dealt.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*keys, "_range").agg(F.sum("w").alias("_rows"))
                    .select(*keys, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                            F.sum("_rows").over(Window.partitionBy(*keys)).alias("n")))
    smaller = Window.partitionBy(*keys, "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    local = dealt.withColumn("_below", F.coalesce(F.sum("w").over(smaller), F.lit(0)))
    joined = join_on_keys(local, offsets, keys + ["_range"])
    return joined.select(*keys, "v", "w", (F.col("_before") + F.col("_below")).alias("below"), "n")


def rank_window_mean(positions: DataFrame, keys: Sequence[str],
                     lo: Callable[[Column], Column], hi: Callable[[Column], Column],
                     name: str) -> DataFrame:
    """Mean of the order statistics with 1-based rank in ``(lo(n), hi(n)]`` per group.

    ``positions`` comes from ``rank_positions``.  This covers medians
    (``lo = floor((n-1)/2)``, ``hi = floor(n/2)+1``), exact quantiles and
    trimmed means.  Groups whose window is empty get null.
    """
    n = F.col("n")
    overlap = F.greatest(F.lit(0), F.least(F.col("below") + F.col("w"), hi(n)) - F.greatest(F.col("below"), lo(n)))
    return (positions.withColumn("ov", overlap)
                     .where(F.col("ov") > 0)
                     .groupBy(*keys)
                     .agg((F.sum(F.col("v").cast("double") * F.col("ov")) / F.sum("ov")).alias(name)))


def rank_quantile(positions: DataFrame, keys: Sequence[str], q: float, name: str) -> DataFrame:
    """The ``q``-quantile per group, interpolated linearly between the two nearest values."""
    at = F.lit(float(q)) * (F.col("n") - 1)
    low, v = F.floor(at), F.col("v").cast("double")
    high = F.least(low + 1, F.col("n") - 1)

    def holds(rank: Column) -> Column:
        return (F.col("below") <= rank) & (rank < F.col("below") + F.col("w"))

    ends = positions.where(holds(low) | holds(high)).groupBy(*keys).agg(
        F.max(F.when(holds(low), v)).alias("_a"), F.max(F.when(holds(high), v)).alias("_b"), F.max(at - low).alias("_f"))
    return ends.select(*keys, (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_f")).alias(name))


def median_bounds() -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Rank window of the median: the middle value, or the two middle values."""
    return (lambda n: F.floor((n - 1) / 2), lambda n: F.floor(n / 2) + 1)


def trimmed_bounds(fraction: float) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Rank window that drops floor(n * fraction) values at each end.

    The cut is computed in integers (``fraction`` as an exact ratio), so
    that 10% of 30 is 3 and never 2 through binary rounding.
    """
    ratio = Fraction(fraction).limit_denominator(1_000_000)

    def cut(n: Column) -> Column:
        return F.floor((n * F.lit(ratio.numerator)).cast("decimal(38,0)") / F.lit(ratio.denominator))

    return (cut, lambda n: n - cut(n))


def exact_median(df: DataFrame, keys: Sequence[str], value: str | Column, name: str) -> DataFrame:
    lo, hi = median_bounds()
    return rank_window_mean(rank_positions(df, keys, value), keys, lo, hi, name)

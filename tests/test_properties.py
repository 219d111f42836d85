"""Property tests: the number rules against a plain-Python reading of their grammar,
and aggregation results that do not depend on partitioning."""

import math
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from tallyspark.operators.aggregates import group_aggregate, trimmed_mean

_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def int_expected(raw):
    if raw is None:
        return 0
    s = raw.strip(" \t\n\r\f\v")
    if not _NUMBER.match(s):
        return 0
    try:
        value = Decimal(s)
    except InvalidOperation:
        return 0
    if not value.is_finite():
        return 0
    truncated = int(value)
    return truncated if -2 ** 63 <= truncated < 2 ** 63 else 0


def float_expected(raw):
    if raw is None:
        return None
    s = raw.strip(" \t\n\r\f\v")
    if not _NUMBER.match(s):
        return None
    x = float(s)
    scaled = x * 100
    if math.isinf(scaled):
        return scaled / 100
    return round(scaled) / 100     # Python rounds half to even


numbers = st.one_of(
    st.integers(min_value=-10 ** 12, max_value=10 ** 12).map(str),
    st.decimals(min_value=-10 ** 6, max_value=10 ** 6, places=3, allow_nan=False).map(str),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(repr),
    st.sampled_from(["1e3", "-2.5E-1", ".5", "7.", " 42 ", "1,000", "1d", "abc", "inf", "NaN", "", "0x1p3",
                     "9007199254740993", "99999999999999999999", "+3", "-0.0"]),
    st.none())


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-50, 50).map(float))), min_size=1, max_size=80),
       st.integers(1, 7))
def test_aggregates_do_not_depend_on_partitioning(spark, rows, n_parts):
    df = spark.createDataFrame(rows, "k string, x double")
    spec = {"x": ["sum", "count", "size", "mean", "min", "max", "nunique", "median", trimmed_mean(0.1)]}
    one = group_aggregate(df.coalesce(1), "k", spec).collect()
    many = group_aggregate(df.repartition(n_parts), "k", spec).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]

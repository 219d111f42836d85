"""Transform rules, JSON records and grouped aggregation specs."""

import pytest
from pyspark.sql import functions as F
from tallyspark.operators.aggregates import group_aggregate, trimmed_mean


def test_null_groups(spark):
    rows = [(1, "A", None), (2, "A", 1.0), (3, "A", 3.0), (4, "B", None), (5, None, 9.0)]
    df = spark.createDataFrame(rows, "id bigint, k string, v double")
    spec = {"v": ["sum", "count", "size", "mean", "var", "first", "last", "nunique", "prod", "median"]}
    out = {r["k"]: r.asDict() for r in group_aggregate(df, "k", spec, order_by=["id"]).collect()}
    assert set(out) == {"A", "B"}
    a, b = out["A"], out["B"]
    assert (a["v_sum"], a["v_count"], a["v_size"], a["v_mean"], a["v_var"]) == (4.0, 2, 3, 2.0, 2.0)
    assert (a["v_first"], a["v_last"], a["v_nunique"], a["v_prod"], a["v_median"]) == (1.0, 3.0, 2, 3.0, 2.0)
    assert (b["v_sum"], b["v_count"], b["v_size"], b["v_mean"], b["v_var"]) == (0.0, 0, 1, None, None)
    assert (b["v_first"], b["v_last"], b["v_nunique"], b["v_prod"], b["v_median"]) == (None, None, 0, 1.0, None)


def test_split_groups_rank_exactly(spark):
    """Groups split into many value ranges still get exact ranks."""
    import random
    from tallyspark.operators.ranks import median_bounds, rank_positions, rank_window_mean
    rnd = random.Random(11)
    rows = [(k, float(rnd.randint(0, 5000))) for k in ("a", "b", None) for _ in range(4000)]
    rows += [("c", 1.0), ("c", 2.0)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(7)
    lo, hi = median_bounds()
    got = {r["k"]: r["m"] for r in rank_window_mean(rank_positions(df, ["k"], "x", ranges=8),
                                                      ["k"], lo, hi, "m").collect()}
    for k in ("a", "b", None, "c"):
        xs = sorted(x for kk, x in rows if kk == k)
        n = len(xs)
        want = xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2
        assert got[k] == pytest.approx(want), k


def test_reducers_written_in_python(spark):
    """A trimmed mean and a range, given as functions, over a hot group in many partitions."""
    import random
    from collections import Counter
    from tallyspark.operators.folds import FoldReducer

    def trimmed(counts):
        values = sorted(counts.elements())
        cut = len(values) // 10
        kept = values[cut:len(values) - cut]
        return sum(kept) / len(kept)

    reducers = [
        FoldReducer(Counter, lambda s, v: s + Counter(v.tolist()), lambda a, b: a + b, trimmed, "trimmed"),
        FoldReducer(lambda: None, lambda s, v: (min(v), max(v)) if s is None else (min(s[0], *v), max(s[1], *v)),
                    lambda a, b: b if a is None else (min(a[0], b[0]), max(a[1], b[1])), lambda s: s[1] - s[0], "range")]
    rnd = random.Random(3)
    rows = [(7, float(rnd.randint(0, 90))) for _ in range(3000)] + [(None, 4.0), (None, 6.5), (8, None), (9, -1.0)]
    df = spark.createDataFrame(rows, "k bigint, x double").repartition(40)
    got = {r["k"]: (r["x_trimmed"], r["x_range"])
           for r in group_aggregate(df, "k", {"x": reducers}, dropna=False).collect()}
    hot = sorted(x for k, x in rows if k == 7)
    assert got[7] == (pytest.approx(sum(hot[300:2700]) / 2400), hot[-1] - hot[0])
    assert got[None] == (5.25, 2.5)
    assert got[8] == (None, None)
    assert got[9] == (-1.0, 0.0)


def test_trimmed_mean_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    rows += [(f"g{i}", float(rnd.randint(-5, 5))) for i in range(40) for _ in range(rnd.randint(1, 25))]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: r["x_trimmed"] for r in group_aggregate(df, "k", {"x": [trimmed_mean(0.1)]}).collect()}
    groups = {}
    for k, x in rows:
        groups.setdefault(k, []).append(x)
    for k, xs in groups.items():
        xs.sort()
        cut = len(xs) // 10
        kept = xs[cut:len(xs) - cut]
        assert got[k] == pytest.approx(sum(kept) / len(kept)), k

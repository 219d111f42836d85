"""Downlines against following every link in plain Python.  All members are made up."""

import random

import pytest

from tallyspark.operators.trees import below


def plain(parent):
    found = {}
    for start in parent:
        seen, at, steps = {start}, start, 0
        while (at := parent.get(at)) is not None and at not in seen:
            steps += 1
            seen.add(at)
            n, depth = found.get(at, (0, 0))
            found[at] = n + 1, max(depth, steps)
    return {r: (sum(p == r and m != r for m, p in parent.items()), n, d) for r, (n, d) in found.items()}


def links(kind):
    pick = random.Random(kind)
    if kind == "chain":
        return {i: i + 1 for i in range(150)}
    if kind == "circles":  # of several lengths, with chains and a star hanging on them
        rings = {s + i: s + (i + 1) % n for s, n in ((0, 2), (10, 3), (20, 7), (40, 8), (60, 33)) for i in range(n)}
        return rings | {100 + i: 99 + i if i else 21 for i in range(70)} | {300 + i: 62 for i in range(20)}
    if kind == "odd":
        return {1: 1, 2: None, 3: 1, 4: 999, 5: 4}
    return {i: pick.choice([None, 1, pick.randrange(200), pick.randrange(200)]) for i in range(200)}


@pytest.mark.parametrize("kind", ["chain", "circles", "odd", "random"])
def test_downlines_equal_plain_walks(spark, kind):
    parent = links(kind)
    df = spark.createDataFrame(list(parent.items()), "m long, r long")
    got = {r.node: (r.direct, r.below, r.depth) for r in below(df, "m", "r").collect()}
    assert got == plain(parent)


def test_no_links(spark):
    assert below(spark.createDataFrame([(1, None)], "m long, r long"), "m", "r").count() == 0

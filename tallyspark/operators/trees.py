"""How much hangs below each node where every node has at most one parent.

Each round doubles the distance that a node looks down and the distance that
it points up: what a node knows goes to the ancestor that it points to, and the
node then points to where that ancestor points.  So chains of any length take
logarithmically many rounds, and every round is one aggregation and two joins.

Nodes whose links lead round in a circle are found because they never run out
of ancestors.  The circle's links are cut, and its nodes get their results from
the trees that hang on it, again by doubling distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir


def _kept(df: DataFrame) -> DataFrame:
    """``df`` as a written table.  A checkpoint would carry what Spark has inferred about its
    columns into the next round, which doubles with every round."""
    folder = new_work_dir(df.sparkSession, "below")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _jumped(nodes: DataFrame, *more: str) -> DataFrame:
    """``nodes`` with what stands at the node that each points to: its own ``up`` as ``next``, and the columns ``more``."""
    there = nodes.where("up is not null").select(F.col("node").alias("there"), F.col("up").alias("next"),
                                                 *[F.col(c).alias(f"next_{c}") for c in more])
    return nodes.join(there, F.col("up") == F.col("there"), "left").drop("there")


def _contracted(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``node``, ``size`` (with itself) and ``height`` of every subtree, and the links left over if some lead in a circle."""
    nodes = _kept(links.select("node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("size"), F.lit(0).cast("long").alias("height")))
    reach, before = 1, None
    while True:
        above = nodes.where("up is not null").count()
        # the nodes further down than this have ancestors at every distance up to it, so in trees the count shrinks
        if above == 0 or above == before:
            return nodes.select("node", "size", "height"), nodes.where("up is not null").select("node", "up") if above else None
        below = nodes.where("up is not null").groupBy(F.col("up").alias("at")).agg(
            F.sum("size").alias("more"), (F.max("height") + reach).alias("deeper"))
        nodes = _kept(_jumped(nodes).join(below, F.col("node") == F.col("at"), "left").select(
            "node", F.col("next").alias("up"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
            F.greatest("height", "deeper").alias("height")))
        reach, before = 2 * reach, above


def _circle_nodes(left: DataFrame) -> DataFrame:
    """The nodes on circles, as ``on``: those that are still pointed to after any number of steps."""
    before = None
    while True:
        on = left.select(F.col("up").alias("on")).distinct()
        n = on.count()
        if n == before:
            return _kept(on)
        left, before = _kept(_jumped(left).select("node", F.col("next").alias("up"))), n


def _circles(ring: DataFrame) -> DataFrame:
    """``node``, ``size`` and ``height`` for nodes on circles; ``ring`` has node, up, and size and height of the hanging trees."""
    named, changed = _kept(ring.select("node", "up", F.col("node").alias("low"))), 1
    while changed:  # the least node of each circle names it
        step = _kept(_jumped(named, "low").withColumn("least", F.least("low", "next_low")))
        changed = step.where("least < low").count()
        named = step.select("node", F.col("next").alias("up"), F.col("least").alias("low"))
    whole = _kept(ring.join(named.select(F.col("node").alias("of"), "low"), F.col("node") == F.col("of")).groupBy("low").agg(
        F.count("*").alias("length"), F.sum("size").alias("total")))
    nodes = _kept(ring.join(named.select(F.col("node").alias("of"), "low"), F.col("node") == F.col("of")).join(whole, "low").select(
        "node", "up", "height", "length", "total"))
    reach, done = 1, None
    while True:
        # two stretches of ``reach`` nodes cover a circle of up to twice that length
        step = _jumped(nodes, "height")
        ready = step.where(F.col("length") < 2 * reach).select("node", F.col("total").alias("size"), F.greatest(
            F.col("height"), F.col("next_height") + F.col("length") - reach).alias("height"))
        done = ready if done is None else done.unionByName(ready)
        longer = step.where(F.col("length") >= 2 * reach)
        below = longer.select(F.col("up").alias("at"), (F.col("height") + reach).alias("deeper"))
        nodes = _kept(longer.join(below, F.col("node") == F.col("at")).select(
            "node", F.col("next").alias("up"), F.greatest("height", "deeper").alias("height"), "length", "total"))
        reach *= 2
        if nodes.isEmpty():
            return _kept(done)


def below(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Columns ``node``, ``direct``, ``below`` and ``depth`` of every node that others lead to.

    ``df`` has one row per ``node`` with its ``parent``.  ``direct`` counts the
    nodes whose parent this is, ``below`` all that lead to it over any number of
    links, each once and never itself, and ``depth`` is the most links that one
    of them needs to get there first.  A parent needn't be a node of its own.
    Null parents and links to oneself count for nothing.
    """
    links = _kept(df.select(F.col(node).alias("node"), F.col(parent).alias("parent")).where("parent is not null and node != parent"))
    roots = links.select(F.col("parent").alias("node")).distinct().join(links.select("node"), "node", "left_anti")
    every = links.unionByName(roots.withColumn("parent", F.lit(None).cast(dict(links.dtypes)["parent"])))
    found, circular = _contracted(every)
    if circular is not None:
        on = _circle_nodes(circular)
        cut = every.join(on, F.col("node") == F.col("on"), "left").select(
            "node", F.when(F.col("on").isNull(), F.col("parent")).alias("parent"))
        hanging, _ = _contracted(cut)
        ring = _circles(hanging.join(on, F.col("node") == F.col("on")).join(
            links.select(F.col("node").alias("of"), F.col("parent").alias("up")), F.col("node") == F.col("of")).select(
                "node", "up", "size", "height"))
        found = hanging.join(ring, "node", "left_anti").unionByName(ring)
    direct = links.groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("direct"))
    return found.join(direct, F.col("node") == F.col("of")).select(
        "node", "direct", (F.col("size") - 1).alias("below"), F.col("height").cast("int").alias("depth"))

"""Connected components of a large graph by alternating star operations.

Each round links every node's larger neighbours to its smallest neighbour,
then every node's smaller neighbours likewise, until only stars remain whose
centres are the smallest nodes (the large-star / small-star method).  Minima
are combined before each shuffle, and edges never reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import checkpointed


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours ``v`` to the smallest of them; ``u`` holds the node."""
    centre = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("centre"))
    return edges.join(centre, edges["u"] == centre["node"])


def _large(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(
        F.struct(F.col("u").alias("u"), F.col("v").alias("v")),
        F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    return (_star(both).where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "centre").alias("v")).distinct())


def _small(edges: DataFrame) -> DataFrame:
    linked = _star(edges).select("centre", F.explode(F.array("u", "v")).alias("u"))
    return linked.where("u > centre").select("u", F.col("centre").alias("v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every
    node of ``edges`` that is not itself the smallest of its component.

    Edges from a node to itself and edges with a null end link nothing.
    """
    now = checkpointed(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                            .where(f"`{a}` is not null and `{b}` is not null and u > v").distinct())
    state = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state or seen[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state, now = seen, checkpointed(_small(_large(now)))

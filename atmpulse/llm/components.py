"""Connected components of an edge table, found by rounds of joins.

Alternates two steps until the edges form stars (Kiveris et al., 2014): the
large step links every larger neighbour of a node to the smallest node it
knows, the small step does so for the smaller neighbours. Every round is
written to the session's shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmpulse.session import materialize


def _step(neighbours: DataFrame, larger: bool) -> DataFrame:
    """Links each neighbour ``v`` of ``u`` to the smallest node that ``u`` knows."""
    least = neighbours.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    linked = neighbours.join(least, "u")
    if larger:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v")))
    return linked.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v: long); a component is its smallest node.

    Nodes without an edge to another node are not listed.
    """
    edges = materialize(
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = materialize(_step(_step(both, larger=True), larger=False), "edges")
        # Stars: every node has one edge, and no centre has one of its own.
        nodes = edges.select("u").unionByName(edges.select(F.col("v").alias("u")).distinct())
        unsettled = nodes.groupBy("u").count().where("count > 1").limit(1)
        if unsettled.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

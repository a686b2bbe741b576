"""Connected components of a large graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cedolino.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links ``a`` - ``b`` of integers.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest one, then its smaller neighbours and itself.  Paths
    shrink to stars within a few rounds, whatever their length.  The smallest node of a component
    is not listed itself.
    """
    edges = stored(links.selectExpr("greatest(a, b) as node", "least(a, b) as component").where("node > component").distinct(), "links")
    state = None
    while (now := _state(edges)) != state:
        state = now
        both = edges.unionAll(edges.selectExpr("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("component > node").selectExpr("component as node", "least as component")
        edges = stored(large.distinct(), "links")
        least = edges.groupBy("node").agg(F.min("component").alias("least"))
        small = edges.join(least, "node").where("component > least").selectExpr("component as node", "least as component")
        edges = stored(small.unionAll(least.selectExpr("node", "least as component")).distinct(), "links")
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())

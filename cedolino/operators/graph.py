"""Shortest payment paths from a set of sources, by breadth-first search.

Each round joins the current frontier with the edge list and removes
addresses already reached; the number of rounds is the graph's depth from
the sources, not its size.  Each round checkpoints only the addresses it
adds, to the shared checkpoint folder, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hops_from(sources: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Fewest hops from any source to every reachable address.

    ``sources``: ``address``; ``edges``: ``src, dst`` (directed, distinct).
    Returns ``address, hops`` (0 for the sources).
    """
    reached = sources.select("address", F.lit(0).alias("hops")).distinct().checkpoint()
    frontier = reached
    depth = 0
    while max_rounds is None or depth < max_rounds:
        depth += 1
        step = (
            frontier.join(edges, frontier["address"] == edges["src"])
            .select(F.col("dst").alias("address"))
            .distinct()
            .join(reached.select("address"), "address", "left_anti")
            .select("address", F.lit(depth).alias("hops"))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    return reached

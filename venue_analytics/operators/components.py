"""Connected components of a graph given as an edge table.

Alternating *large-star* and *small-star* steps: each step moves a node's
neighbours onto its smallest neighbour, which halves path lengths, so a chain
of n nodes needs a number of rounds that grows with log n.  Every step is a
grouped minimum (combined before the shuffle) and an equi-join that adaptive
execution may split on hub nodes; edges never become node pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.session import staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
    return smallest.select("u", F.col("m").alias("v")).union(moved).distinct()


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``component`` is the smallest node reachable.  Null ends and self-loops
    are ignored; nodes without edges are not returned.  Each round is staged
    in the shared checkpoint folder; rounds stop when no edge changes.
    """
    a, b = F.col(left), F.col(right)
    current = staged(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                     .distinct(), "edges")
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state or seen[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = seen
        current = staged(_small_star(_large_star(current)), "edges")

"""Shortest paths and strongly connected components of a directed ``(source, target)`` edge table.

These run on graphs that have already been contracted, such as the year graph. Such graphs are
small but deep, so the search uses path doubling instead of advancing one edge at a time: a depth of
``d`` takes ``log2 d`` joins, at the cost of one row per reachable pair of nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.session import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all-pairs shortest paths of at least one edge as ``(source, target, hops)``."""
    paths = materialize(edges.select("source", "target", F.lit(1).alias("hops")))
    max_hops = 1
    # Any shortest path longer than max_hops starts with a known path of exactly max_hops edges.
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        extended = (
            frontier.drop("hops")
            .toDF("source", "via")
            .join(paths.toDF("via", "target", "hops"), "via")
        )
        candidates = paths.union(
            extended.select("source", "target", F.col("hops") + max_hops)
        )
        paths = materialize(
            candidates.groupBy("source", "target").agg(F.min("hops").alias("hops"))
        )
        max_hops = 2 * max_hops
    return paths


def distances(edges: DataFrame, start: int) -> DataFrame:
    """Return ``(node, hops)`` with the shortest path length from ``start`` to each reachable node."""
    return (
        shortest_paths(edges)
        .filter(F.col("source") == start)
        .select(F.col("target").alias("node"), "hops")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every node on a cycle. The label is the smallest node in its component."""
    reachable = shortest_paths(edges).select("source", "target")
    mutually_reachable = reachable.join(
        reachable.toDF("target", "source"), ["source", "target"], "left_semi"
    )
    return mutually_reachable.groupBy(F.col("source").alias("node")).agg(
        F.min("target").alias("label")
    )

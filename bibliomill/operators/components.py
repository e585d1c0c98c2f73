"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.operators.joins import salted_join
from bibliomill.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)``, mapping each non-root node to the smallest node in its component.

    ``edges`` is undirected and has two columns of the same type. In each iteration, a node takes its
    smallest neighbour as its parent, that link jumps to the grandparent, and every other link moves to
    the parents of its endpoints (Liu and Tarjan, 2019). The link count never grows, path lengths halve,
    and a node's neighbours never need to be gathered in a single task.
    """
    node_cols = edges.columns
    high, low, parent, low_parent = map(F.col, ("high", "low", "parent", "above"))
    links = materialize(
        edges.select(F.greatest(*node_cols), F.least(*node_cols))
        .toDF("high", "low")
        .filter(high != low)
    )
    changed_links = links
    while not changed_links.isEmpty():
        parents = materialize(links.groupBy("high").agg(F.min(low).alias("parent")))
        with_parents = salted_join(
            salted_join(links, parents, ["high"]),
            parents.toDF("low", "above"),
            ["low"],
            "left",
        )
        src = F.when(low == parent, high).otherwise(parent)
        dst = F.coalesce(low_parent, low)
        links = materialize(
            with_parents.filter(src != dst)
            .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
            .agg(F.bool_or((low != parent) | low_parent.isNotNull()).alias("moved"))
        )
        changed_links = links.filter("moved")
    return links.select(high.alias("node"), low.alias("root"))

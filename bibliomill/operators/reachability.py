"""Connected components and reachability in the author influence network.

An edge to one author in a year implies edges to all other authors in that year, so paths can be
traversed by year. Each operator contracts the author graph to a year graph, runs on that, and joins
the result back to the authors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibliomill.errors import UnknownTargetError
from bibliomill.operators.components import component_roots
from bibliomill.operators.graphs import distances, strongly_connected_components
from bibliomill.operators.influence import (
    WINDOW_YEARS,
    active_years,
    author_careers,
    years_after,
)
from bibliomill.operators.joins import broadcast_if_small, lookup_join
from bibliomill.session import materialize

# Sentinel node ID that cannot collide with a year, since years are 32-bit.
_ORIGIN = 1 << 40


def find_connected_authors(
    activity: DataFrame, window: int = WINDOW_YEARS
) -> DataFrame:
    """Return each author's weakly connected component: its minimum author name, size, and first and last year."""
    authors = materialize(active_years(activity))
    author_years = authors.select("author", F.explode("years").alias("year"))

    # Two years within the window are linked unless both have the same sole author. An edge
    # connects all authors of both years. Sharing a year that has no edges does not connect authors.
    min_author = F.min("author")
    max_author = F.max("author")
    years = author_years.groupBy("year").agg(
        F.when(min_author == max_author, min_author).alias("only_author")
    )
    year_edges = materialize(
        years.toDF("source", "earlier_author")
        .withColumn("target", F.explode(years_after(F.col("source"), window)))
        .join(years.toDF("target", "later_author"), "target")
        .filter(
            F.coalesce(F.col("earlier_author") != F.col("later_author"), F.lit(True))
        )
        .select("source", "target")
    )
    linked_years = year_edges.select(
        F.explode(F.array("source", "target")).alias("year")
    )
    linked_author_years = author_years.join(
        broadcast_if_small(linked_years), "year", "left_semi"
    )
    previous_year = F.lag("year").over(Window.partitionBy("author").orderBy("year"))
    same_author_edges = linked_author_years.select(
        previous_year.alias("source"), F.col("year").alias("target")
    ).dropna()

    roots = component_roots(year_edges.union(same_author_edges).distinct())
    labels = roots.union(roots.select("root", "root")).distinct().toDF("year", "label")
    members = (
        author_years.join(broadcast_if_small(labels), "year", "left")
        .withColumn("year", F.col("year").cast("int"))
        .groupBy("author")
        .agg(
            F.min("label").alias("label"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return _add_component_stats(
        members,
        "component",
        first_year=F.min("first_year"),
        last_year=F.max("last_year"),
    )


def find_strongly_connected_authors(
    activity: DataFrame, window: int = WINDOW_YEARS
) -> DataFrame:
    """Return each author's strongly connected component (``circle``): its minimum author name and size."""
    authors = author_careers(activity, window)
    labels = broadcast_if_small(
        strongly_connected_components(_build_year_graph(authors, window))
    )

    # An author is on a cycle if a year they reach leads back to one of their own years.
    author_years = authors.select("author", F.explode("career").alias("year"))
    nodes = author_years.withColumn(
        "node",
        F.explode(F.array_append(years_after(F.col("year"), window), F.col("year"))),
    )
    is_own_year = F.col("node") == F.col("year")
    members = (
        nodes.join(labels, "node", "left")
        .groupBy("author", "label")
        .agg((F.bool_or(is_own_year) & F.bool_or(~is_own_year)).alias("on_cycle"))
        .groupBy("author")
        .agg(F.min(F.when(F.col("on_cycle"), F.col("label"))).alias("label"))
    )
    return _add_component_stats(members, "circle")


def hops_from(
    activity: DataFrame, origin: str | None = None, window: int = WINDOW_YEARS
) -> DataFrame:
    """Return ``(author, hops)`` with the shortest path length from ``origin``, or null if unreachable.

    ``origin`` defaults to the author with the most active years.
    """
    authors = author_careers(activity, window)
    candidates = (
        authors if origin is None else authors.filter(F.col("author") == origin)
    )
    origin_row = (
        candidates.orderBy(F.desc("active_years"), "author").select("author").first()
    )
    if origin_row is None and origin is not None:
        raise UnknownTargetError(f"No author named {origin!r} has a dated work.")
    is_origin = F.col("author") == (origin_row.author if origin_row else None)

    successor_year = F.explode(
        F.flatten(F.transform("career", lambda year: years_after(year, window)))
    )
    origin_edges = authors.filter(is_origin).select(F.lit(_ORIGIN), successor_year)
    year_distances = distances(
        _build_year_graph(authors, window).union(origin_edges), _ORIGIN
    )
    return (
        authors.select("author", F.explode("career").alias("node"))
        .join(broadcast_if_small(year_distances), "node", "left")
        .groupBy("author")
        .agg(F.when(is_origin, 0).otherwise(F.min("hops")).alias("hops"))
    )


def _build_year_graph(authors: DataFrame, window: int) -> DataFrame:
    """Build edges from each year to every year whose authors follow one of its authors.

    Only distinct careers are expanded, and a career has about one entry per ``window`` years.
    """
    career_year_pairs = (
        authors.select("career")
        .distinct()
        .select("career", F.explode("career").alias("source"))
        .select("source", F.explode("career").alias("year"))
        .distinct()
    )
    return career_year_pairs.select(
        "source", F.explode(years_after(F.col("year"), window)).alias("target")
    ).distinct()


def _add_component_stats(
    members: DataFrame, component_col: str, **aggregates: Column
) -> DataFrame:
    """Add each component's minimum author name, size and ``aggregates`` to its members. Null labels are singletons."""
    size_col = f"{component_col}_size"
    members = materialize(
        members.withColumns(
            {component_col: F.col("author"), size_col: F.lit(1).cast("bigint")}
        )
    )
    aggregates = {
        component_col: F.min(component_col),
        size_col: F.sum(size_col),
        **aggregates,
    }
    stats_struct = F.struct(*(value.alias(key) for key, value in aggregates.items()))
    component_stats = members.groupBy("label").agg(stats_struct.alias("group"))
    joined = lookup_join(members, materialize(component_stats), ["label"], "left")
    return joined.select(
        "author",
        *(F.coalesce(F.col("group")[key], key).alias(key) for key in aggregates),
    )

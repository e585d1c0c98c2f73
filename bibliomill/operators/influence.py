"""Build and analyze the author influence network.

The input is *activity*: distinct ``(author, year)`` rows. There is an edge from one row to
another if their authors differ and the second year is 1 to ``window`` years after the first.

The edge count is quadratic in the number of authors, so only :func:`influence_edges` enumerates edges.
The other analyses work on years and careers, whose cardinality is limited by the range of years.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.operators.joins import TILE_ROWS, broadcast_if_small, tiled_join
from bibliomill.operators.matching import best_matches, summed_entries, unit_vectors
from bibliomill.session import materialize

WINDOW_YEARS = 5


def author_activity(
    works: DataFrame,
    author_col: str = "author",
    year_col: str = "release_year",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return distinct ``(*by, author, year)`` rows for works that have both an author and a year."""
    author_years = works.select(
        *by, F.col(author_col).alias("author"), F.col(year_col).alias("year")
    )
    # Filter on an aggregate to prevent predicate pushdown below the shuffle, which would parse headers twice.
    is_complete = F.bool_or((F.col("author") != "") & F.col("year").isNotNull())
    return (
        author_years.groupBy(*author_years.columns)
        .agg(is_complete.alias("complete"))
        .filter("complete")
        .drop("complete")
    )


def years_after(year: Column, window: int | Column) -> Column:
    """Return an array of the ``window`` years after ``year``, used to match followers."""
    return F.sequence(
        year.cast("bigint") + 1, year.cast("bigint") + _validate_window(window)
    )


def years_before(year: Column, window: int | Column) -> Column:
    """Return an array of the ``window`` years before ``year``, used to match influencers."""
    return F.sequence(
        year.cast("bigint") - _validate_window(window), year.cast("bigint") - 1
    )


def influence_edges(
    activity: DataFrame, window: int = WINDOW_YEARS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all ``(influencer, follower, year_a, year_b)`` edges, using a tiled equi-join for skewed years."""
    activity = materialize(activity)
    influencers = activity.select(
        F.col("author").alias("influencer"),
        F.col("year").alias("year_a"),
        F.explode(years_after(F.col("year"), window)).alias("year_b"),
    )
    followers = activity.select(
        F.col("author").alias("follower"), F.col("year").cast("bigint").alias("year_b")
    )
    edges = tiled_join(influencers, followers, ["year_b"], tile_rows).filter(
        F.col("influencer") != F.col("follower")
    )
    return edges.select("influencer", "follower", "year_a", F.col("year_b").cast("int"))


def active_years(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, author, years)``. Years are sorted and distinct, so the array does not grow per book."""
    years = F.sort_array(F.collect_list(F.col("year").cast("bigint")))
    return activity.groupBy(*by, "author").agg(years.alias("years"))


def author_careers(
    activity: DataFrame, window: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, author, active_years, career)``, materialized for reuse.

    A *career* is a compressed list of years that links to exactly the same authors as the full list.
    Years at most ``window`` apart are merged into an interval, whose endpoints alone determine its links.
    Each interval is reduced to every ``window``-th year from its start, plus its end. Authors with
    the same intervals therefore share a career and can be processed together.
    """
    years = F.col("years")
    step = F.lit(_validate_window(window)).cast("bigint")

    def is_boundary(earlier: Column, later: Column) -> Column:
        return F.coalesce(later - earlier > step, F.lit(True))

    starts = F.filter(
        years, lambda year, index: is_boundary(F.get(years, index - 1), year)
    )
    ends = F.filter(
        years, lambda year, index: is_boundary(year, F.get(years, index + 1))
    )
    intervals = F.zip_with(
        starts,
        ends,
        lambda start, end: F.array_union(F.sequence(start, end, step), F.array(end)),
    )
    year_count = F.size(years).cast("bigint")
    return materialize(
        active_years(activity, by).select(
            *by,
            "author",
            year_count.alias("active_years"),
            F.flatten(intervals).alias("career")
        )
    )


def count_self_loops(years: Column, window: int | Column) -> Column:
    """Count the pairs in one author's ascending ``years`` that would be edges if self-loops were allowed."""

    def count_successors(year: Column, index: Column) -> Column:
        return F.size(
            F.filter(
                F.slice(years, index + 2, window), lambda later: later - year <= window
            )
        )

    return F.aggregate(
        F.transform(years, count_successors),
        F.lit(0).cast("bigint"),
        lambda acc, count: acc + count,
    )


def network_size(activity: DataFrame, window: int = WINDOW_YEARS) -> DataFrame:
    """Return one row with the counts of authors, author-year pairs, edges and isolated authors.

    Edges are never enumerated: an author's degree is the number of author-year pairs within
    ``window`` years before or after each of their active years, excluding their own.
    """
    year = F.col("year")
    nearby_year = F.explode(
        F.concat(years_before(year, window), years_after(year, window))
    )
    nearby_counts = materialize(
        activity.select(nearby_year.alias("year"))
        .groupBy("year")
        .agg(F.count("*").alias("nearby"))
    )
    self_loops = count_self_loops(
        F.sort_array(F.collect_list(year.cast("bigint"))), window
    )
    degrees = (
        activity.join(broadcast_if_small(nearby_counts), "year", "left")
        .groupBy("author")
        .agg(
            F.count("*").alias("pairs"),
            (F.sum(F.coalesce("nearby", F.lit(0))) - 2 * self_loops).alias("edge_ends"),
        )
    )
    return degrees.agg(
        F.count("*").alias("authors"),
        F.sum("pairs").alias("author_year_count"),
        F.expr("sum(edge_ends) div 2").alias("edges"),
        F.count_if(F.col("edge_ends") == 0).alias("isolated_authors"),
    ).fillna(0)


def most_similar_influencers(
    book_vectors: DataFrame, window: int = WINDOW_YEARS, k: int = 3
) -> DataFrame:
    """Return each follower's top ``k`` influencers by cosine similarity of their summed book vectors.

    ``book_vectors`` must include ``author`` and ``release_year`` columns.
    """
    author_vectors = unit_vectors(
        summed_entries(book_vectors.filter(F.col("author") != ""), "author"), "author"
    )
    authors = materialize(
        author_vectors.hint("merge").join(
            active_years(author_activity(book_vectors)), "author"
        )
    )
    authors = authors.withColumns({"name": F.col("author"), "family": F.col("author")})
    lookback_years = F.array_distinct(
        F.flatten(F.transform("years", lambda year: years_before(year, window)))
    )
    matches = best_matches(
        authors.withColumn("keys", lookback_years),
        authors.withColumn("keys", F.col("years")),
        k,
    )
    return matches.toDF("follower", "position", "influencer", "similarity")


def _validate_window(window: int | Column) -> int | Column:
    if not isinstance(window, Column):
        require_positive(window=window)
    return window

"""Queries on the author influence network, built from book headers or the catalog of printed works."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.jobs.influence import InfluenceNetwork, build_network_report
from bibliomill.operators import centrality, degrees, influence, reachability, tfidf
from bibliomill.operators.catalog import header_columns
from bibliomill.operators.influence import WINDOW_YEARS
from bibliomill.operators.ranking import top_rows
from bibliomill.plans import inputs

SWEPT_WINDOWS = (1, 2, 3, 5, 10)


def author_influence_job(
    spark: SparkSession, data_dir: str, window: int = WINDOW_YEARS
) -> DataFrame:
    """Return the library's five most influential and five most influenced authors."""
    return InfluenceNetwork(spark, inputs.books_path(data_dir), window).rankings()


def influence_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the books, authors, edges and isolated authors in the uploads' network, even if it has no edges."""
    return build_network_report(spark, f"{inputs.stage_uploads(spark, data_dir)}/*.txt")


def author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which each author released a book."""
    return inputs.book_activity(spark, data_dir)


def author_year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ``(author, year)`` pairs."""
    return author_years(spark, data_dir).agg(F.count("*").alias("author_year_count"))


def influence_edges(
    spark: SparkSession, data_dir: str, window: int = WINDOW_YEARS
) -> DataFrame:
    """Return an edge for each pair of different authors' active years that are 1 to ``window`` years apart."""
    return influence.influence_edges(author_years(spark, data_dir), window)


def author_degrees(
    spark: SparkSession, data_dir: str, window: int = WINDOW_YEARS
) -> DataFrame:
    """Return each author's out-degree and in-degree, counting distinct authors."""
    return degrees.author_degrees(author_years(spark, data_dir), window).drop("mutual")


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct followers per author, omitting authors with none."""
    counts = author_degrees(spark, data_dir).filter(F.col("out_degree") > 0)
    return counts.select("author", "out_degree").toDF("influencer", "out_degree_count")


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct influencers per author, omitting authors with none."""
    counts = author_degrees(spark, data_dir).filter(F.col("in_degree") > 0)
    return counts.select("author", "in_degree").toDF("follower", "in_degree_count")


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors by out-degree."""
    return top_rows(
        out_degree(spark, data_dir),
        [F.desc("out_degree_count"), "influencer"],
        degrees.TOP_AUTHORS,
    )


def top_influenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors by in-degree."""
    return top_rows(
        in_degree(spark, data_dir),
        [F.desc("in_degree_count"), "follower"],
        degrees.TOP_AUTHORS,
    )


def influence_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by out-degree and in-degree within each declared language."""
    by = ["language"]
    activity = influence.author_activity(inputs.catalog(spark, data_dir), by=by).filter(
        F.col("language") != ""
    )
    return degrees.degree_rankings(degrees.author_degrees(activity, by=by), by=by)


def text_weighted_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top three influencers by TF-IDF cosine similarity."""
    books = inputs.books(spark, data_dir).select(
        *header_columns(["author", "release_year"]), "text"
    )
    return influence.most_similar_influencers(tfidf.vectorize(books).rows)


def influence_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of the printed works' network for each window length."""
    return degrees.sweep_windows(inputs.work_activity(spark, data_dir), SWEPT_WINDOWS)


def mutual_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's reciprocal, follower-only and influencer-only neighbors."""
    return degrees.author_degrees(inputs.work_activity(spark, data_dir)).select(
        "author",
        "mutual",
        (F.col("out_degree") - F.col("mutual")).alias("only_followers"),
        (F.col("in_degree") - F.col("mutual")).alias("only_influencers"),
    )


def approx_author_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's degrees using cardinality sketches."""
    return degrees.estimate_degrees(inputs.work_activity(spark, data_dir))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each author's direct and indirect influence with PageRank."""
    return centrality.pagerank(inputs.work_activity(spark, data_dir))


def author_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each author."""
    return centrality.hubs_and_authorities(inputs.work_activity(spark, data_dir))


def influence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's weakly connected components."""
    return reachability.find_connected_authors(inputs.work_activity(spark, data_dir))


def influence_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's strongly connected components."""
    return reachability.find_strongly_connected_authors(
        inputs.work_activity(spark, data_dir)
    )


def influence_hops(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Compute the shortest-path distance in hops from ``origin`` to each author."""
    return reachability.hops_from(inputs.work_activity(spark, data_dir), origin)

"""Rank a library's authors by degree in the influence network, and report network statistics."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.operators.catalog import has_field, parse_catalog
from bibliomill.operators.degrees import TOP_AUTHORS, author_degrees, degree_rankings
from bibliomill.operators.influence import WINDOW_YEARS, network_size
from bibliomill.session import materialize
from bibliomill.sources.folders import MIN_PARTITIONS, ReadOptions, read_books


class InfluenceNetwork:
    """An author network built in one scan of ``input_path``. Books missing an author or year are excluded."""

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        window: int = WINDOW_YEARS,
        **read_options: Unpack[ReadOptions]
    ):
        catalog_df = parse_catalog(read_books(spark, input_path, **read_options))
        self._window = window
        self._tallies = materialize(
            catalog_df.groupBy("author", "release_year").agg(
                F.count("*").alias("books"),
                (has_field("author") & has_field("release_year")).alias("usable"),
            )
        )
        self._activity = self._tallies.filter("usable").select(
            "author", F.col("release_year").alias("year")
        )

    def rankings(self, k: int = TOP_AUTHORS) -> DataFrame:
        """Return the ``k`` most influential and ``k`` most influenced authors.

        Every row includes ``author_year_count``, the number of distinct (author, year) pairs.
        """
        rankings_df = degree_rankings(author_degrees(self._activity, self._window), k)
        return rankings_df.withColumn(
            "author_year_count", F.lit(self._activity.count()).cast("bigint")
        )

    def report(self) -> DataFrame:
        """Return one row with total and usable book counts and :func:`network_size`, even with no books or edges."""
        counts_by_usable = dict(self._tallies.groupBy("usable").sum("books").collect())
        counts = {
            "books": sum(counts_by_usable.values()),
            "usable_books": counts_by_usable.get(True, 0),
        }
        count_columns = (
            F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
        )
        return network_size(self._activity, self._window).select(*count_columns, "*")


def build_network_report(
    spark: SparkSession,
    input_path: str,
    window: int = WINDOW_YEARS,
    min_partitions: int = MIN_PARTITIONS,
) -> DataFrame:
    """Report network size and coverage for the books at ``input_path``, e.g. ``books/*.txt``."""
    return InfluenceNetwork(
        spark, input_path, window, min_partitions=min_partitions
    ).report()

"""Streaming jobs that process ``book_updates`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bibliomill.functions import headers
from bibliomill.functions.times import utc_date
from bibliomill.functions.vectors import dot, meets_threshold
from bibliomill.jobs.maintained import SNAPSHOT_BATCH
from bibliomill.jobs.running_totals import (
    BOOKS_BY_YEAR_AND_LANGUAGE,
    AdditiveMeasure,
    RunningTotals,
)
from bibliomill.operators import tfidf
from bibliomill.operators.catalog import parse_catalog
from bibliomill.operators.changes import valid_puts
from bibliomill.operators.influence import WINDOW_YEARS, author_activity, years_after
from bibliomill.operators.joins import build_key_filter
from bibliomill.operators.similarity import DEFAULT_TARGET, resolve_target_path
from bibliomill.session import Materializer, materialize
from bibliomill.sources.store import Store, Table
from bibliomill.streaming.base import AppendingJob, MergingJob, StreamJob, batch_name

ALERT_THRESHOLD = 0.2


class LibraryTotals(StreamJob):
    """Maintain running totals for the library, by default the book count per year and language.

    The job starts from ``snapshot`` and applies inserts, updates and deletes. Invalid changes
    are available from ``totals.quarantined()``.
    """

    source = "book_updates"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snapshot: DataFrame,
        measure: AdditiveMeasure = BOOKS_BY_YEAR_AND_LANGUAGE,
    ):
        super().__init__(spark, folder)
        self.totals = RunningTotals(f"{folder}/result", snapshot, measure)
        self.totals.start()

    def result(self) -> DataFrame:
        return self.totals.current()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda df, batch_id: self.totals.apply(batch_name(batch_id), df)
        )


class DateSuccess(MergingJob):
    """Track the percentage of incoming books with a parseable release date, in 7-day windows sliding daily."""

    source = "book_updates"
    table = Table(
        "weeks",
        "window_start date, puts bigint, dated bigint",
        lambda df: df.groupBy("window_start").agg(
            F.max("puts").alias("puts"), F.max("dated").alias("dated")
        ),
    )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumn("date_success_pct", F.col("dated") * 100 / F.col("puts"))
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return (
            valid_puts(stream)
            .select(
                "update_id",
                "modified_at",
                headers.release_year("text").alias("release_year"),
            )
            .dropDuplicates(["update_id"])
            .groupBy(F.window("modified_at", "7 days", "1 day"))
            .agg(F.count("*").alias("puts"), F.count("release_year").alias("dated"))
            .select(utc_date("window.start").alias("window_start"), "puts", "dated")
        )


class SimilarityAlerts(AppendingJob):
    """Emit one alert for each incoming book whose similarity to the target meets ``threshold``.

    The TF-IDF model and the target are built from ``books``, persisted on the first run and never updated.
    """

    source = "book_updates"
    schema = "update_id bigint, file_path string, similarity double"

    _VOCABULARY = Table("vocabulary", tfidf.VOCABULARY_SCHEMA)
    _TARGET = Table("target", "file_path string, terms array<string>")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        books: DataFrame,
        target: str = DEFAULT_TARGET,
        threshold: float = ALERT_THRESHOLD,
    ):
        super().__init__(spark, folder)
        store = Store(spark, f"{folder}/model")
        if not store.has(SNAPSHOT_BATCH):
            documents = tfidf.tokenize_books(books)
            target_row = documents.filter(
                F.col("file_path") == resolve_target_path(books, target)
            )
            store.commit(
                SNAPSHOT_BATCH,
                {
                    self._VOCABULARY: tfidf.fit_vocabulary(documents),
                    self._TARGET: target_row,
                },
            )
        self._model = tfidf.TfidfModel(store.read(self._VOCABULARY))
        self._target = self._model.dense(
            self._model.vectors(store.read(self._TARGET)).first()
        )
        self._threshold = threshold

    def _rows(self, stream: DataFrame) -> DataFrame:
        vectors = self._model.vectors(tfidf.tokenize_books(valid_puts(stream)))
        # Filter inside an array to score each book once; a row filter would recompute the score.
        matches = F.filter(
            F.array(dot(self._target)),
            lambda similarity: meets_threshold(similarity, self._threshold),
        )
        alerts = vectors.select(
            "update_id", "file_path", F.explode(matches).alias("similarity")
        )
        return alerts.dropDuplicates(["update_id"])


def _keep_earliest_arrivals(pairs: DataFrame) -> DataFrame:
    keys = [name for name in pairs.columns if name != "first_received_at"]
    return (
        pairs.groupBy(*keys)
        .agg(F.min("first_received_at").alias("first_received_at"))
        .select(*pairs.columns)
    )


class NewAuthorYears(MergingJob):
    """Track ``(author, year)`` pairs not in the library, with the number of library authors influencing each."""

    source = "book_updates"
    table = Table(
        "new_pairs",
        "author string, year int, first_received_at timestamp, influencers bigint",
        _keep_earliest_arrivals,
    )

    _AUTHORS = Table(
        "authors", "author string, year int, is_active boolean, is_reached boolean"
    )
    _YEARS = Table("years", "year int, authors bigint")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        books: DataFrame,
        window: int = WINDOW_YEARS,
    ):
        super().__init__(spark, folder)
        self._library = Store(spark, f"{folder}/library")
        if not self._library.has(SNAPSHOT_BATCH):
            self._store_library(author_activity(parse_catalog(books)), window)

    def _store_library(self, activity: DataFrame, window: int) -> None:
        """Store each library author's active years and influence windows, and the influencer count per year."""
        active_year, year = F.col("active"), F.col("year")
        author_years = materialize(
            activity.withColumnRenamed("year", "active")
            .withColumn(
                "year",
                F.explode(
                    F.array_append(
                        years_after(active_year, window).cast("array<int>"), active_year
                    )
                ),
            )
            .groupBy("author", "year")
            .agg(
                F.bool_or(year == active_year).alias("is_active"),
                F.bool_or(year != active_year).alias("is_reached"),
            )
        )
        influencers_per_year = author_years.groupBy("year").agg(
            F.count_if("is_reached").alias("authors")
        )
        self._library.commit(
            SNAPSHOT_BATCH,
            {self._AUTHORS: author_years, self._YEARS: influencers_per_year},
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return valid_puts(stream).select(
            headers.author("text").alias("author"),
            headers.release_year("text").alias("year"),
            F.col("received_at").alias("first_received_at"),
        )

    def _summarize(self, batch_df: DataFrame, cache: Materializer) -> DataFrame:
        pairs = cache(_keep_earliest_arrivals(batch_df)).filter(
            (F.col("author") != "") & F.col("year").isNotNull()
        )
        known_author_years = build_key_filter(pairs, "author")(
            self._library.read(self._AUTHORS)
        )
        other_author_count = F.col("authors") - F.col("is_reached").cast("int")
        return (
            pairs.join(known_author_years, ["author", "year"], "left")
            .join(self._library.read(self._YEARS), "year", "left")
            .fillna({"is_active": False, "is_reached": False, "authors": 0})
            .filter("NOT is_active")
            .select(
                "author",
                "year",
                "first_received_at",
                other_author_count.alias("influencers"),
            )
        )

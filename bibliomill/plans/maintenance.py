"""Queries that incrementally update stored results from the change feed, applying batches in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.jobs import running_totals
from bibliomill.jobs.current_catalog import CatalogHistory, CurrentCatalog
from bibliomill.jobs.similarity import ModelStore
from bibliomill.operators.degrees import degree_changes
from bibliomill.operators.influence import author_activity
from bibliomill.operators.tfidf import compare_vocabularies, select_vocabulary
from bibliomill.plans import inputs
from bibliomill.sources.tables import read_table
from bibliomill.streaming.replay import replay_batches


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after merging inserts, updates and deletes from the change feed."""
    catalog = CurrentCatalog(
        inputs.new_output_path(spark), read_table(spark, data_dir, "book_files")
    )
    return replay_batches(catalog, inputs.updates(spark, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each book's header fields with its validity interval (SCD Type 2)."""
    history = CatalogHistory(
        inputs.new_output_path(spark), read_table(spark, data_dir, "book_files")
    )
    return replay_batches(history, inputs.updates(spark, data_dir))


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current word counts and their deltas, without recounting unchanged books."""
    totals = _init_running_totals(spark, data_dir, running_totals.WORD_COUNTS)
    replay_batches(totals, inputs.updates(spark, data_dir))
    return totals.current(with_change=True)


def vocabulary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a new version of the TF-IDF model and report which terms were added, dropped or kept."""
    statistics = _init_running_totals(spark, data_dir, running_totals.TERM_STATISTICS)
    model_store = ModelStore(spark, inputs.new_output_path(spark))
    model_store.save("old", select_vocabulary(statistics.current()))
    statistics.apply("feed", inputs.updates(spark, data_dir))
    model_store.save("new", select_vocabulary(statistics.current()))
    return compare_vocabularies(
        model_store.vocabulary("old"), model_store.vocabulary("new")
    )


def author_degrees_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's degrees and their deltas after applying the change feed."""
    book_counts = _init_running_totals(
        spark, data_dir, running_totals.BOOKS_BY_AUTHOR_AND_YEAR
    )
    book_counts.apply("feed", inputs.updates(spark, data_dir))
    return degree_changes(
        author_activity(book_counts.at_start()), author_activity(book_counts.current())
    )


def _init_running_totals(
    spark: SparkSession, data_dir: str, measure: running_totals.AdditiveMeasure
) -> running_totals.RunningTotals:
    totals = running_totals.RunningTotals(
        inputs.new_output_path(spark), inputs.books(spark, data_dir), measure
    )
    totals.start()
    return totals

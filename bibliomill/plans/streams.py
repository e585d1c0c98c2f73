"""Streaming jobs, each run by replaying a full table in batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.plans import inputs
from bibliomill.sources.tables import read_table
from bibliomill.streaming.lines import DailyTopWords, RunningWordCount
from bibliomill.streaming.replay import replay_lines, replay_updates, replay_uploads
from bibliomill.streaming.updates import (
    DateSuccess,
    LibraryTotals,
    NewAuthorYears,
    SimilarityAlerts,
)
from bibliomill.streaming.uploads import UploadCatalog


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over a stream of lines."""
    return replay_lines(
        RunningWordCount(spark, inputs.new_output_path(spark)),
        inputs.lines(spark, data_dir),
    )


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms per day from a stream with late and duplicate lines."""
    return replay_lines(
        DailyTopWords(spark, inputs.new_output_path(spark)),
        read_table(spark, data_dir, "text_lines"),
    )


def stream_folder_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract header fields from each book that arrives in a monitored upload folder."""
    return replay_uploads(
        UploadCatalog(spark, inputs.new_output_path(spark)),
        read_table(spark, data_dir, "upload_files"),
    )


def stream_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain book counts by year and language across inserts, updates and deletes."""
    job = LibraryTotals(
        spark, inputs.new_output_path(spark), read_table(spark, data_dir, "book_files")
    )
    return replay_updates(job, inputs.updates(spark, data_dir))


def stream_date_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date parse rate of incoming books over seven-day sliding windows."""
    return replay_updates(
        DateSuccess(spark, inputs.new_output_path(spark)),
        inputs.updates(spark, data_dir),
    )


def stream_similarity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming book whose similarity to the target meets the threshold."""
    job = SimilarityAlerts(
        spark, inputs.new_output_path(spark), inputs.books(spark, data_dir)
    )
    return replay_updates(job, inputs.updates(spark, data_dir))


def stream_author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new (author, year) pairs in the change feed and count each pair's influencers in the library."""
    job = NewAuthorYears(
        spark, inputs.new_output_path(spark), read_table(spark, data_dir, "book_files")
    )
    return replay_updates(job, inputs.updates(spark, data_dir))

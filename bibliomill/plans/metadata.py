"""Queries for book header metadata and catalog reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.jobs.catalog import metadata_report, validate_books, write_catalog
from bibliomill.operators import catalog, sketches
from bibliomill.plans import inputs
from bibliomill.sources.tables import read_table


def file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's file name from its path."""
    return inputs.catalog(spark, data_dir).select("file_path", "file_name")


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's title."""
    return inputs.catalog(spark, data_dir).select("file_path", "title")


def extract_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's author, with bracketed notes removed."""
    return inputs.catalog(spark, data_dir).select("file_path", "author")


def extract_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's raw release date string."""
    return inputs.catalog(spark, data_dir).select("file_path", "release_date_str")


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's release year, or null if the date is missing or invalid."""
    return inputs.catalog(spark, data_dir).select("file_path", "release_year")


def extract_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's declared language."""
    return inputs.catalog(spark, data_dir).select("file_path", "language")


def extract_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's declared character encoding."""
    return inputs.catalog(spark, data_dir).select("file_path", "encoding")


def book_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every book's header fields to a catalog table and return it."""
    return write_catalog(
        spark, inputs.books_path(data_dir), inputs.new_output_path(spark)
    )


def filter_valid_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalog to books with a title, author, release year and language."""
    return catalog.filter_by_required_fields(inputs.catalog(spark, data_dir))


def metadata_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept books with all required fields and quarantine the rest, listing their missing fields."""
    validated = validate_books(
        spark, inputs.books_path(data_dir), inputs.new_output_path(spark)
    )
    return validated.select("file_path", "accepted", "missing_fields")


def metadata_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus summary with its year and language breakdowns, and return the summary."""
    return metadata_report(
        spark, inputs.books_path(data_dir), inputs.new_output_path(spark)
    ).summary


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corpus size, date parse rate, peak year, dominant language and mean title length."""
    return catalog.corpus_summary(
        catalog.aggregate_catalog(inputs.catalog(spark, data_dir))
    )


def total_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all books, including those without a header."""
    return read_table(spark, data_dir, "book_files").agg(
        F.count("*").alias("total_books")
    )


def date_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of books with a parsed release year."""
    return catalog.date_success(inputs.catalog(spark, data_dir))


def avg_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of non-empty titles."""
    return catalog.mean_title_length(inputs.catalog(spark, data_dir))


def peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent release year and its book count."""
    return catalog.most_frequent_value(
        inputs.catalog(spark, data_dir), "release_year"
    ).toDF("peak_year", "peak_year_books")


def dominant_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent language and its book count."""
    top_language = catalog.most_frequent_value(
        inputs.catalog(spark, data_dir), "language"
    )
    return top_language.toDF("dominant_language", "dominant_language_books")


def books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by release year."""
    return catalog.books_per_year(inputs.catalog(spark, data_dir))


def earliest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest release years with their book counts."""
    return metadata_report(spark, inputs.books_path(data_dir)).earliest_years


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank declared languages by book count."""
    return catalog.language_distribution(inputs.catalog(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent languages with their book counts."""
    return metadata_report(spark, inputs.books_path(data_dir)).top_languages


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate catalog metrics over a cube of release year, language and encoding."""
    return catalog.catalog_cube(inputs.catalog(spark, data_dir))


def release_date_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books without a parsed release year, along with the failure reason."""
    return catalog.find_date_parse_failures(read_table(spark, data_dir, "book_files"))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's book count, active years, main language and vocabulary size."""
    return catalog.author_profiles(inputs.books(spark, data_dir))


def approx_book_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of book length per language."""
    return sketches.length_quantiles(inputs.books(spark, data_dir))

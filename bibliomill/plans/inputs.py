"""Input readers and path helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.functions.paths import is_hidden
from bibliomill.operators.catalog import parse_catalog
from bibliomill.operators.influence import author_activity
from bibliomill.session import create_scratch_folder
from bibliomill.sources.folders import write_files
from bibliomill.sources.tables import read_table, read_text_table, table_path


def books_path(data_dir: str) -> str:
    """Return the path of the ``book_files`` table."""
    return table_path(data_dir, "book_files")


def lines_path(data_dir: str) -> str:
    """Return the path of the ``text_lines`` table."""
    return table_path(data_dir, "text_lines")


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books for full-text processing."""
    return read_text_table(spark, data_dir, "book_files")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line corpus."""
    return read_text_table(spark, data_dir, "text_lines")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed."""
    return read_table(spark, data_dir, "book_updates")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books and parse their header fields."""
    return parse_catalog(read_table(spark, data_dir, "book_files"))


def book_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors and release years from the book headers."""
    return author_activity(catalog(spark, data_dir))


def work_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors and years from the catalog of printed works."""
    return author_activity(
        read_table(spark, data_dir, "author_works"), year_col="work_year"
    )


def uploaded_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(file_name, content)`` for non-hidden uploads matching ``*.txt``."""
    name = F.col("file_name")
    return read_text_table(spark, data_dir, "upload_files").filter(
        name.endswith(".txt") & ~is_hidden(name)
    )


def stage_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write the uploads table as individual files in a scratch directory and return its path."""
    staging_dir = create_scratch_folder(spark)
    write_files(read_table(spark, data_dir, "upload_files"), staging_dir)
    return staging_dir


def new_output_path(spark: SparkSession) -> str:
    """Return a scratch output path that does not exist yet."""
    return f"{create_scratch_folder(spark)}/output"

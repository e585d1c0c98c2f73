"""Queries that read and write plain files."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.operators import catalog
from bibliomill.operators.word_count import count_words
from bibliomill.plans import inputs
from bibliomill.sources import folders
from bibliomill.sources.count_files import read_count_lines, write_counts
from bibliomill.sources.folders import MIN_PARTITIONS

SPLIT_BYTES = 32 * 1024 * 1024


def read_book_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per uploaded ``*.txt`` file, regardless of unusual names or invalid bytes."""
    return folders.read_whole_files(spark, inputs.stage_uploads(spark, data_dir)).drop(
        "file_path"
    )


def scan_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per uploaded file of any extension, using a minimum number of partitions."""
    return folders.read_whole_files(
        spark, inputs.stage_uploads(spark, data_dir), "*", MIN_PARTITIONS
    ).drop("file_path")


def read_line_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each line of the uploaded files with its file name, using an explicit split size."""
    return folders.read_line_files(
        spark, inputs.stage_uploads(spark, data_dir), SPLIT_BYTES
    ).drop("file_path")


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the uploaded files using Spark's default split size."""
    return folders.read_line_files(spark, inputs.stage_uploads(spark, data_dir)).select(
        "line"
    )


def scan_split_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line corpus with a limit on bytes per partition."""
    return folders.read_lines(spark, inputs.lines_path(data_dir), SPLIT_BYTES)


def sink_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the books' raw token counts as ``word<TAB>count`` lines and read them back."""
    output_path = inputs.new_output_path(spark)
    write_counts(
        count_words(inputs.books(spark, data_dir), "text", strip_punctuation=False),
        output_path,
    )
    return read_count_lines(spark, [output_path]).select("line")


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploaded books by declared versus detected encoding."""
    return catalog.encoding_audit(inputs.uploaded_books(spark, data_dir))

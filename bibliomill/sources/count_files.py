"""Read and write word counts as folders of unquoted ``word<TAB>count`` lines, globally sorted by word."""

from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.functions.paths import is_compressed, parent_folder, path_from_uri
from bibliomill.functions.text import decode_utf8
from bibliomill.operators.joins import broadcast_if_small
from bibliomill.session import materialize
from bibliomill.sources.filesystem import require_new_folder

LINES_PER_FILE = 1_000_000

_COUNT_LINE_PATTERN = r"\A[^ \t\n\r\f]+\t[0-9]+\z"


def write_counts(
    counts: DataFrame,
    folder: str,
    subfolder_by: str | None = None,
    mark_success: bool = True,
) -> None:
    """Write ``(word, count)`` rows to a new folder, optionally partitioned by the ``subfolder_by`` column."""
    require_new_folder(counts.sparkSession, folder)
    partition_cols = [subfolder_by] if subfolder_by else []
    lines = counts.orderBy(*partition_cols, "word").select(
        *partition_cols, F.concat_ws("\t", "word", "count")
    )
    options = {
        "maxRecordsPerFile": LINES_PER_FILE,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": mark_success,
    }
    lines.write.options(**options).partitionBy(*partition_cols).text(folder)


def read_count_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``paths`` recursively and return ``(folder, line, word, count)`` for each line.

    ``word`` and ``count`` are null for lines that don't match ``word<TAB>count``. Lines end at LF or
    CRLF. Files of any size are read in splits, and a leading byte-order mark (BOM) is preserved.
    """
    scan = spark.read.schema("value string").text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    )
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    lines = _restore_byte_order_marks(scan).withColumn("value", decode_utf8(value))
    lines = lines.select(
        parent_folder(path_from_uri("uri")).alias("folder"), line.alias("line")
    )

    count = F.when(
        F.col("line").rlike(_COUNT_LINE_PATTERN),
        F.substring_index("line", "\t", -1).try_cast("bigint"),
    )
    word = F.when(F.col("count").isNotNull(), F.substring_index("line", "\t", 1))
    return lines.withColumn("count", count).select(
        "folder", "line", word.alias("word"), "count"
    )


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(word, count)`` rows from a folder written by :func:`write_counts`."""
    return read_count_lines(spark, [folder]).select("word", "count")


def _restore_byte_order_marks(scan: DataFrame) -> DataFrame:
    """Return ``(uri, value)`` for each line, restoring the BOM that Spark strips from the start of a file.

    An uncompressed file had a BOM if its size exceeds the total size of its lines by the BOM's
    length, allowing for a missing trailing newline.
    """
    uri = F.col("_metadata.file_path").alias("uri")
    size = F.col("_metadata.file_size")
    line_order = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    lines = scan.select(uri, "value")
    by_file = scan.select(uri, size, "value", line_order.alias("place")).groupBy("uri")
    missing_bytes = F.max("file_size") - F.sum(F.octet_length("value") + 1)
    has_bom = (
        missing_bytes.isin(len(BOM_UTF8) - 1, len(BOM_UTF8)) & ~is_compressed("uri")
    ).alias("is_marked")
    if by_file.agg(has_bom).filter("is_marked").isEmpty():
        return lines
    first_lines = materialize(
        by_file.agg(F.min_by("value", "place").alias("value"), has_bom).filter(
            "is_marked"
        )
    )
    first_lines = first_lines.drop("is_marked")
    lookup = broadcast_if_small(first_lines)
    first_line_duplicates = lines.join(lookup, lines.columns, "left_semi").exceptAll(
        first_lines
    )
    restored_lines = first_lines.withColumn(
        "value", F.concat(F.lit(BOM_UTF8.decode()), "value")
    )
    return (
        lines.join(lookup, lines.columns, "left_anti")
        .union(first_line_duplicates)
        .union(restored_lines)
    )

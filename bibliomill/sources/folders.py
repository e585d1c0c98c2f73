"""Read folders of text files by line or as whole files, and write DataFrame rows as files.

Files whose names start with ``_`` or ``.`` are skipped. Content is decoded as UTF-8 regardless of
the declared encoding, and malformed bytes are replaced with U+FFFD.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import TypedDict

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bibliomill.errors import require_positive
from bibliomill.functions.paths import (
    file_name,
    is_compressed,
    is_hidden,
    path_from_uri,
)
from bibliomill.functions.text import decode_utf8, drop_byte_order_mark, split_lines
from bibliomill.session import (
    scoped_session,
    create_small_dataframe,
    estimate_num_tasks,
)
from bibliomill.sources.filesystem import Location
from bibliomill.sources.tables import SCHEMAS, repartition_small_scan

BOOK_PATTERN = "*.txt"
INPUT_FORMATS = ("files", "table")
MIN_PARTITIONS = 20
FILES_PER_BATCH = 1000
LINE_SCHEMA = "file_path string, file_name string, line string"
WHOLE_FILE_SCHEMA = "file_path string, file_name string, text string"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SMALL_FILES_PER_SPLIT = 128
_SMALL_FILE_BYTES = 1024 * 1024
_PACKED_FILES_PER_TASK = 1000
_LISTED_FILES_PER_TASK = 5000
# On local disk Hadoop looks for a checksum file beside each input, and fails if the name has a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class ReadOptions(TypedDict, total=False):
    """Options that book jobs forward to :func:`read_books`."""

    min_partitions: int | None
    input_format: str | None


def read_line_files(
    spark: SparkSession,
    path: str,
    max_split_bytes: int | None = None,
    decompress: bool = False,
) -> DataFrame:
    """Read a file or folder as one row per line, with schema :data:`LINE_SCHEMA`.

    Lines end at CRLF, LF or CR, and a leading byte-order mark is dropped. ``max_split_bytes`` caps
    the input per task, for this read only. Suffixes such as ``.gz`` are ignored unless ``decompress`` is set.

    Small files are read whole and then split into lines, as Spark's line reader is slow to open a file.
    They are packed into tasks of up to ``max_split_bytes``, or the session's split size by default.
    """
    is_small = F.col("_metadata.file_size") <= min(
        _SMALL_FILE_BYTES, max_split_bytes or _SMALL_FILE_BYTES
    )
    read_whole = F.when(is_compressed("_metadata.file_name"), not decompress).otherwise(
        is_small
    )

    def scan(session: SparkSession) -> DataFrame:
        binary_df = (
            session.read.options(**_RAW_LOCAL_FS_OPTIONS)
            .format("binaryFile")
            .load(path)
            .filter(read_whole)
        )
        text_df = (
            session.read.options(**_RAW_LOCAL_FS_OPTIONS).text(path).filter(~read_whole)
        )
        lines = split_lines(decode_utf8(drop_byte_order_mark(F.col("content"))))
        exploded_df = (
            _with_file_names(binary_df, F.col("content"))
            .withColumn("line", F.explode(lines))
            .drop("content")
        )
        return exploded_df.union(
            _with_file_names(text_df, decode_utf8(F.col("value")).alias("line"))
        )

    return _scan_with_settings(
        spark,
        _split_settings(max_split_bytes) or _file_packing_settings(spark),
        LINE_SCHEMA,
        scan,
    )


def read_whole_files(
    spark: SparkSession,
    folder: str,
    pattern: str = BOOK_PATTERN,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read each file in ``folder`` matching ``pattern`` as one row, with schema :data:`WHOLE_FILE_SCHEMA`.

    Byte-order marks and line endings are preserved. ``min_partitions`` requests at least that many tasks.
    """

    def scan(session: SparkSession) -> DataFrame:
        files = (
            session.read.format("binaryFile")
            .options(pathGlobFilter=pattern, **_RAW_LOCAL_FS_OPTIONS)
            .load(folder)
        )
        return _decode_text_files(files).unionByName(_list_empty_files(files))

    return _scan_with_settings(
        spark, _parallelism_settings(min_partitions), WHOLE_FILE_SCHEMA, scan
    )


def read_whole_file_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = BOOK_PATTERN,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream whole files from ``folder`` and its subfolders, with schema :data:`WHOLE_FILE_SCHEMA`.

    Files must be added atomically, for example by renaming. Empty files produce no rows.

    Spark relists the whole batch for each file name that contains a bracket. The recursive lookup
    removes those duplicates before anything is read, and the batch size bounds the listing cost.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    options = {
        "pathGlobFilter": pattern,
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": max_files_per_batch,
    }
    return _decode_text_files(
        reader.options(**options, **_RAW_LOCAL_FS_OPTIONS).load(folder)
    )


def read_lines(
    spark: SparkSession,
    path: str,
    max_split_bytes: int | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Read the ``line`` column of a Parquet table, or the lines of plain or compressed text files.

    See :func:`read_books` for ``input_format``.
    """
    if _is_parquet_table(spark, path, input_format):
        return repartition_small_scan(
            _read_columns(spark, path, "line string", _split_settings(max_split_bytes))
        )
    return repartition_small_scan(
        read_line_files(spark, path, max_split_bytes, decompress=True).select("line")
    )


def read_books(
    spark: SparkSession,
    location: str,
    min_partitions: int | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Read ``(file_path, text)`` from a Parquet table, a folder of books or a glob like ``books/*.txt``.

    ``min_partitions`` requests at least that many tasks. ``input_format`` is one of
    :data:`INPUT_FORMATS`. If omitted, it is inferred from the file extensions, and a mix of Parquet
    and other files raises ``ValueError``. A table missing a required column also raises ``ValueError``.
    """
    if _is_parquet_table(spark, location, input_format):
        return _read_columns(
            spark,
            location,
            SCHEMAS["book_files"],
            _parallelism_settings(min_partitions),
        )
    folder, _, basename = location.rpartition("/")
    if any(wildcard in basename for wildcard in "*?[{"):
        return read_whole_files(spark, folder or ".", basename, min_partitions).drop(
            "file_name"
        )
    return read_whole_files(spark, location, min_partitions=min_partitions).drop(
        "file_name"
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each ``(file_name, content)`` row as a file in ``folder`` and return the file count.

    Executors write to a hidden temporary file and rename it, so readers never see a partial file.
    An existing file is accepted only if its content matches, which makes task retries idempotent.
    """
    target = Location(files.sparkSession, folder)
    target.make_folder()
    uri = target.arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["content"].to_pylist()
            ):
                _write_file(filesystem, root, name, content)
            yield pa.record_batch({"written": pa.array([batch.num_rows], pa.int64())})

    file_counts = files.select("file_name", "content").mapInArrow(
        write_partition, "written bigint"
    )
    return file_counts.agg(F.sum("written")).first()[0] or 0


def _write_file(
    filesystem: arrow_fs.FileSystem, folder: str, name: str, content: bytes
) -> None:
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"Not a file name: {name!r}")
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    path = f"{folder}/{name}"
    if filesystem.get_file_info(path).is_file:
        with filesystem.open_input_file(path) as existing:
            if existing.readall() != content:
                raise FileExistsError(path)
        return
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def _is_parquet_table(spark: SparkSession, path: str, input_format: str | None) -> bool:
    if input_format is not None:
        if input_format not in INPUT_FORMATS:
            raise ValueError(
                f"Unknown input format {input_format!r}; choose from {', '.join(INPUT_FORMATS)}."
            )
        return input_format == "table"
    if path.endswith((".parquet", ".txt")):
        return path.endswith(".parquet")

    def count_files(pattern: str) -> int:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, **_RAW_LOCAL_FS_OPTIONS
        )
        return len(reader.load(path, pathGlobFilter=pattern)._jdf.inputFiles())

    num_parquet_files = count_files("*.parquet")
    if num_parquet_files and num_parquet_files < count_files("*"):
        raise ValueError(
            f"{path} holds both Parquet and other files; say which input format is meant."
        )
    return num_parquet_files > 0


def _read_columns(
    spark: SparkSession, path: str, schema: str, settings: Mapping[str, int]
) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table, validating their names and types."""

    def scan(session: SparkSession) -> DataFrame:
        table = session.read.parquet(path)
        actual_types = {field.name.lower(): field.dataType for field in table.schema}
        for field in StructType.fromDDL(schema):
            if actual_types.get(field.name) != field.dataType:
                raise ValueError(
                    f"The table {path} has no {field.dataType.simpleString()} column {field.name!r}."
                )
        return table

    return _scan_with_settings(spark, settings, schema, scan)


def _parallelism_settings(min_partitions: int | None) -> dict[str, int]:
    if min_partitions is None:
        return {}
    require_positive(min_partitions=min_partitions)
    # Spark uses the estimated file open cost as a lower bound on the split size.
    return {
        "spark.sql.files.minPartitionNum": min_partitions,
        "spark.sql.files.openCostInBytes": 64 * 1024,
    }


def _split_settings(max_split_bytes: int | None) -> dict[str, int]:
    if max_split_bytes is None:
        return {}
    require_positive(max_split_bytes=max_split_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": max_split_bytes,
        "spark.sql.files.openCostInBytes": max(
            1, max_split_bytes // _SMALL_FILES_PER_SPLIT
        ),
    }


def _file_packing_settings(spark: SparkSession) -> dict[str, int]:
    # Spark's default 4 MB open cost packs so few tiny files per task that setup overhead dominates.
    conf = spark._jsparkSession.sessionState().conf()
    open_cost = max(1, conf.filesMaxPartitionBytes() // _PACKED_FILES_PER_TASK)
    return {
        "spark.sql.files.openCostInBytes": min(open_cost, conf.filesOpenCostInBytes())
    }


def _scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, int],
    schema: str,
    scan: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Run ``scan`` with ``settings`` applied and return a DataFrame bound to the caller's session.

    A file scan keeps the settings of the session that created it, while a union belongs to the
    session of its left side, which here is an empty DataFrame.
    """
    empty_df = create_small_dataframe(spark, [], schema)
    session = scoped_session(spark, settings) if settings else spark
    return empty_df.union(scan(session).select(*empty_df.columns))


def _with_file_names(
    df: DataFrame, content: Column, uri: str = "_metadata.file_path"
) -> DataFrame:
    path = path_from_uri(uri)
    visible_df = df.filter(~is_hidden(file_name(uri)))
    return visible_df.select(
        path.alias("file_path"),
        path_from_uri(file_name(uri)).alias("file_name"),
        content,
    )


def _decode_text_files(files: DataFrame) -> DataFrame:
    return _with_file_names(
        files.filter(F.col("length") > 0), decode_utf8(F.col("content")).alias("text")
    )


def _list_empty_files(files: DataFrame) -> DataFrame:
    """Return a row for each empty file, which Spark lists but never reads.

    The file listing is parallelized directly from the JVM and anti-joined with the non-empty files.
    This works on any file system that Spark can read.
    """
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    uris = files._jdf.inputFiles()
    num_tasks = estimate_num_tasks(spark, len(uris), _LISTED_FILES_PER_TASK)
    java_uris = jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        jvm.scala.Predef.genericWrapArray(uris)
    )
    uri_rdd = spark._jsc.parallelize(java_uris, num_tasks)
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    uri_df = DataFrame(uri_dataset.toDF(), spark).toDF("uri")
    candidates = _with_file_names(uri_df, F.lit("").alias("text"), "uri")
    return candidates.join(
        _decode_text_files(files).select("file_path"), "file_path", "left_anti"
    )

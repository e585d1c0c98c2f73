"""Read and write a library's Parquet tables, stored in one folder as ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bibliomill.session import available_cores, run_concurrently
from bibliomill.sources.filesystem import require_new_folder

SCHEMAS = {
    "book_files": "file_path string, text string",
    "text_lines": "file_path string, line_no bigint, line string, written_at timestamp",
    "upload_files": "file_name string, content binary",
    "book_updates": (
        "update_id bigint, file_path string, change_kind string,"
        " modified_at timestamp, received_at timestamp, text string"
    ),
    "author_works": "work_id bigint, author string, work_year int",
    "book_shelves": "file_path string, shelf string",
    "similarity_requests": "request_id bigint, target_name string, requested_at timestamp",
    "search_requests": "search_id bigint, query_text string, requested_at timestamp",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition small scans so text processing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than available cores. Larger scans are not shuffled."""
    num_cores = available_cores(scan.sparkSession)
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads it back."""
    require_new_folder(df.sparkSession, folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write tables concurrently with :func:`write_table`, each to ``<root>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda name: write_table(tables[name], f"{root}/{name}"), tables
            ),
        )
    )

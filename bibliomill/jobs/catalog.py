"""Parse, validate and summarize the book headers in a library."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.operators import catalog
from bibliomill.operators.ranking import top_rows
from bibliomill.session import materialize
from bibliomill.sources.folders import ReadOptions, read_books
from bibliomill.sources.tables import write_table, write_tables

MAX_REPORT_ROWS = 20


@dataclass(frozen=True)
class MetadataReport:
    """A one-row corpus summary, plus book counts for the earliest years and most common languages."""

    summary: DataFrame
    earliest_years: DataFrame
    top_languages: DataFrame


def metadata_report(
    spark: SparkSession,
    input_path: str,
    output_folder: str | None = None,
    **read_options: Unpack[ReadOptions],
) -> MetadataReport:
    """Build the report in one scan of ``input_path``, writing its tables to ``output_folder`` if given."""
    aggregates_df = materialize(
        catalog.aggregate_catalog(
            catalog.parse_catalog(read_books(spark, input_path, **read_options))
        )
    )
    tables = {
        "summary": catalog.corpus_summary(aggregates_df),
        "earliest_years": top_rows(
            catalog.count_books_by(aggregates_df, "release_year"),
            ["release_year"],
            MAX_REPORT_ROWS,
        ),
        "top_languages": top_rows(
            catalog.count_books_by(aggregates_df, "language"),
            [F.desc("books"), "language"],
            MAX_REPORT_ROWS,
        ),
    }
    return MetadataReport(
        **(tables if output_folder is None else write_tables(tables, output_folder))
    )


def write_catalog(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    **read_options: Unpack[ReadOptions],
) -> DataFrame:
    """Write the header fields of the books at ``input_path`` to a new table."""
    return write_table(
        catalog.parse_catalog(read_books(spark, input_path, **read_options)),
        output_folder,
    )


def validate_books(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    required: Sequence[str] = catalog.REQUIRED_FIELDS,
    **read_options: Unpack[ReadOptions],
) -> DataFrame:
    """Write books with all required fields to ``accepted`` and the rest to ``quarantined``; return their union."""
    validated_df = materialize(
        catalog.validate_required_fields(
            catalog.parse_catalog(read_books(spark, input_path, **read_options)),
            required,
        )
    )
    tables = {
        "accepted": validated_df.filter("accepted"),
        "quarantined": validated_df.filter("NOT accepted"),
    }
    accepted_df, quarantined_df = write_tables(tables, output_folder).values()
    return accepted_df.union(quarantined_df)

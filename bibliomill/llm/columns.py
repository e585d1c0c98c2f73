"""Join keys for texts and documents, and helpers that attach results without affecting other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.operators.joins import salted_join


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_key(text: Column | str) -> Column:
    """Build a compact ``struct<digest, bytes>`` key to shuffle instead of the full text."""
    text = text_or_empty(text)
    return F.struct(
        F.xxhash64(text).alias("digest"), F.octet_length(text).alias("bytes")
    )


def document_key(doc_id: str, text: str) -> Column:
    """Build a ``struct<unnamed, id, digest>`` key that distinguishes documents even with duplicate or null ids.

    The key sorts by id, nulls last, and then by text hash.
    """
    return F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("digest"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_annotations(
    df: DataFrame,
    key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    join_func: Callable[
        [DataFrame, DataFrame, list[str], str], DataFrame
    ] = salted_join,
) -> DataFrame:
    """Left-join ``annotations`` to ``df`` and add or replace the columns returned by ``build_columns``.

    ``annotations`` must be unique on its ``key`` column. ``build_columns`` receives the matching row
    as a struct, or null if there is none. The default ``join_func`` is a shuffle join that salts hot keys.
    """
    key_name = unique_column_name(df, "key")
    struct_name = unique_column_name(df, "found")
    lookup = annotations.select(
        F.col("key").alias(key_name),
        F.struct(*annotations.drop("key").columns).alias(struct_name),
    )
    joined = join_func(df.withColumn(key_name, key), lookup, [key_name], "left")
    return joined.withColumns(dict(build_columns(F.col(struct_name)))).drop(
        key_name, struct_name
    )

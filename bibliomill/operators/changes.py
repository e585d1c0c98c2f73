"""Process a library's change feed: validate updates, select the latest versions and build version history.

A *state* is one version of one path: ``file_path``, ``modified_at``, ``update_id``, ``deleted``
and any additional columns. Snapshot states have a null timestamp and ID, so they sort first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.operators.ranking import SlicedWindow
from bibliomill.session import materialize

STATE_SCHEMA = (
    "file_path string, modified_at timestamp, update_id bigint, deleted boolean"
)
STATE_COLUMNS = ("file_path", "modified_at", "update_id", "deleted")
VERSION_ORDER_COLUMNS = ("modified_at", "update_id")


def rejection_reason() -> Column:
    """Return the reason an update is rejected, or null if it is valid."""
    return (
        F.when(F.col("file_path").isNull(), "no_path")
        .when(F.col("modified_at").isNull(), "no_time")
        .when(F.col("change_kind").isin("put", "delete"), None)
        .otherwise("unknown_kind")
    )


def valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a path, a timestamp and a ``change_kind`` of ``put`` or ``delete``."""
    return updates.dropna(subset=["file_path", "modified_at"]).filter(
        F.col("change_kind").isin("put", "delete")
    )


def valid_puts(updates: DataFrame) -> DataFrame:
    """Return the valid ``put`` (upsert) updates."""
    return valid_updates(updates).filter(F.col("change_kind") == "put")


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates, deduplicated, with their rejection ``reason``."""
    return (
        updates.withColumn("reason", rejection_reason())
        .dropna(subset=["reason"])
        .distinct()
    )


def snapshot_to_states(books: DataFrame) -> DataFrame:
    """Convert ``(file_path, text)`` snapshot rows to states."""
    return books.select(
        "file_path",
        F.lit(None).cast("timestamp").alias("modified_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("deleted"),
        "text",
    )


def updates_to_states(updates: DataFrame) -> DataFrame:
    """Convert valid updates to states. Deletes are kept as tombstones so an older put cannot undo them."""
    is_delete = F.col("change_kind") == "delete"
    text = F.when(~is_delete, F.col("text"))
    return valid_updates(updates).select(
        "file_path",
        *VERSION_ORDER_COLUMNS,
        is_delete.alias("deleted"),
        text.alias("text"),
    )


def newest(
    rows: DataFrame,
    keys: Sequence[str] = ("file_path",),
    age: Sequence[str] = VERSION_ORDER_COLUMNS,
) -> DataFrame:
    """Return the latest row per key, ordered by ``age``. Map-side aggregation avoids skew from hot keys."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*age)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*rows.columns)


def build_version_history(states: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one validity interval per run of a path's states with equal ``fields``.

    Duplicate states count once. A tombstone closes the current interval and produces no row. The
    states of a frequently updated path are spread over as many tasks as needed.
    """
    path_window = SlicedWindow(states.distinct(), ["file_path"], VERSION_ORDER_COLUMNS)
    not_deleted = ~F.col("deleted")
    tracked_values = F.struct(
        "deleted", *(F.when(not_deleted, F.col(field)).alias(field) for field in fields)
    )
    with_previous = path_window.previous(path_window.rows, "before", tracked_values)
    changes = materialize(
        with_previous.filter(~tracked_values.eqNullSafe(F.col("before"))).drop("before")
    )

    versioned = path_window.running_sums(
        changes, {"version_no": not_deleted.cast("int")}
    )
    with_next = path_window.following(versioned, "next", F.struct("modified_at"))
    return with_next.filter(not_deleted).select(
        "file_path",
        F.col("version_no").cast("int"),
        *fields,
        F.col("modified_at").alias("valid_from"),
        F.col("next.modified_at").alias("valid_to"),
    )

"""Incrementally maintain the catalog and its version history from the change feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.jobs.maintained import IncrementalTable
from bibliomill.operators import changes
from bibliomill.operators.catalog import HEADER_FIELDS, HEADER_SCHEMA, header_columns
from bibliomill.operators.joins import build_key_filter
from bibliomill.session import Materializer, materialize
from bibliomill.sources.store import Table

CATALOG_TABLE = Table(
    "catalog", f"{changes.STATE_SCHEMA}, {HEADER_SCHEMA}", changes.newest
)

_STATES_TABLE = Table("states", CATALOG_TABLE.schema, lambda df: df.distinct())
_HISTORY_TABLE = Table(
    "history",
    f"file_path string, version_no int, {HEADER_SCHEMA}, valid_from timestamp, valid_to timestamp, revision int",
    partial(changes.newest, keys=["file_path", "version_no"], age=["revision"]),
)


def parse_state_headers(states_df: DataFrame) -> DataFrame:
    """Replace each state's text with its parsed header fields to avoid shuffling the full text."""
    return states_df.select(*changes.STATE_COLUMNS, *header_columns())


class CurrentCatalog(IncrementalTable):
    """The latest header fields of every book currently in the library.

    Each batch appends one row per changed path without reading existing data.
    """

    def current(self) -> DataFrame:
        """Return the current books with their latest ``update_id``, which is null for books never updated."""
        return (
            self._store.read(CATALOG_TABLE)
            .filter("NOT deleted")
            .select("file_path", *HEADER_FIELDS, "update_id")
        )

    def compact(self) -> None:
        """Compact all committed batches into one table to speed up frequent reads."""
        self._store.compact(CATALOG_TABLE)

    def _first_rows(self) -> dict[Table, DataFrame]:
        return {CATALOG_TABLE: parse_state_headers(self._snapshot)}

    def _further_rows(
        self, states_df: DataFrame, cache: Materializer
    ) -> dict[Table, DataFrame]:
        return {CATALOG_TABLE: changes.newest(parse_state_headers(states_df))}


class CatalogHistory(IncrementalTable):
    """Every version of each book's header fields, with its validity interval (SCD Type 2).

    Each batch recomputes the intervals of the affected paths. A new state can split an interval
    but never merges two, so a path's new rows supersede all of its previous rows.
    """

    def current(self) -> DataFrame:
        """Return all versions. ``valid_from`` is null for snapshot versions; ``valid_to`` is null for current ones."""
        return self._store.read(_HISTORY_TABLE).drop("revision")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the catalog as of ``timestamp``, e.g. to reproduce a past report."""
        has_started = F.coalesce(F.col("valid_from") <= timestamp, F.lit(True))
        has_ended = F.coalesce(F.col("valid_to") <= timestamp, F.lit(False))
        return (
            self.current()
            .filter(has_started & ~has_ended)
            .select("file_path", *HEADER_FIELDS)
        )

    def _first_rows(self) -> dict[Table, DataFrame]:
        states_df = materialize(parse_state_headers(self._snapshot))
        null_timestamp = F.lit(None).cast("timestamp")
        initial_versions_df = states_df.select(
            "file_path", F.lit(1).alias("version_no"), *HEADER_FIELDS
        ).withColumns({"valid_from": null_timestamp, "valid_to": null_timestamp})
        return {
            _STATES_TABLE: states_df,
            _HISTORY_TABLE: self._revised(initial_versions_df),
        }

    def _further_rows(
        self, states_df: DataFrame, cache: Materializer
    ) -> dict[Table, DataFrame]:
        incoming_df = cache(parse_state_headers(states_df).distinct())
        existing_df = build_key_filter(incoming_df, "file_path")(
            self._store.read_unmerged(_STATES_TABLE)
        )
        return {
            _STATES_TABLE: incoming_df,
            _HISTORY_TABLE: self._revised(
                changes.build_version_history(
                    existing_df.union(incoming_df), HEADER_FIELDS
                )
            ),
        }

    def _revised(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.withColumn("revision", F.lit(self._store.batch_count()))

"""Tables initialized from a library snapshot and updated incrementally from its change feed."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from bibliomill.operators import changes
from bibliomill.session import Materializer, caching
from bibliomill.sources.store import Store, Table
from bibliomill.sources.tables import SCHEMAS

SNAPSHOT_BATCH = "snapshot"

_QUARANTINE_TABLE = Table(
    "quarantine", f"{SCHEMAS['book_updates']}, reason string", lambda df: df.distinct()
)


class IncrementalTable(ABC):
    """A table stored under ``folder``, built from a ``(file_path, text)`` snapshot and subsequent updates.

    Updates arrive in named batches, in any order. Applying a batch is idempotent, a late-arriving older
    update never overwrites a newer one, and an interrupted batch leaves the last committed state readable.
    """

    def __init__(self, folder: str, snapshot_df: DataFrame):
        self._store = Store(snapshot_df.sparkSession, folder)
        self._snapshot = changes.snapshot_to_states(snapshot_df)

    def start(self) -> None:
        """Run the initial load from the snapshot, unless it is already committed."""
        if not self._store.has(SNAPSHOT_BATCH):
            self._store.commit(SNAPSHOT_BATCH, self._first_rows())

    def apply(self, batch_id: str, updates_df: DataFrame) -> None:
        """Merge a batch's valid updates and quarantine the invalid ones."""
        self._store.require(SNAPSHOT_BATCH)
        if not self._store.has(batch_id):
            with caching() as cache:
                dfs_by_table = self._further_rows(
                    changes.updates_to_states(updates_df), cache
                )
                self._store.commit(
                    batch_id,
                    {
                        **dfs_by_table,
                        _QUARANTINE_TABLE: changes.rejected_updates(updates_df),
                    },
                )

    def quarantined(self) -> DataFrame:
        """Return the rejected updates, each with its ``reason``."""
        return self._store.read(_QUARANTINE_TABLE)

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the table with all committed batches applied."""

    @abstractmethod
    def _first_rows(self) -> dict[Table, DataFrame]:
        """Return the rows to write to each table for the initial snapshot load."""

    @abstractmethod
    def _further_rows(
        self, states_df: DataFrame, cache: Materializer
    ) -> dict[Table, DataFrame]:
        """Return the rows to append for one batch of states. ``cache`` persists a DataFrame until the batch commits."""

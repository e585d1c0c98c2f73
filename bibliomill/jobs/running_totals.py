"""Corpus-wide aggregates, maintained incrementally at a cost proportional to the changed books.

For each path that a batch updates, the old state's contribution is retracted and the new state's
is added. The result matches a full recompute, regardless of batching, ordering or duplicates in the feed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.jobs.current_catalog import CATALOG_TABLE, parse_state_headers
from bibliomill.jobs.maintained import SNAPSHOT_BATCH, IncrementalTable
from bibliomill.operators import changes, tfidf
from bibliomill.operators.joins import build_key_filter
from bibliomill.operators.word_count import COUNT_SCHEMA, count_words, sum_counts
from bibliomill.session import Materializer, materialize
from bibliomill.sources.store import Table

_CHANGED_TEXTS_TABLE = Table(
    "changed_texts", f"{changes.STATE_SCHEMA}, text string", changes.newest
)
_SNAPSHOT_TEXTS_TABLE = Table(
    "snapshot_texts", _CHANGED_TEXTS_TABLE.schema, rows_per_file=256
)
_SNAPSHOT_FILES_TABLE = Table("snapshot_files", "file_path string, file string")


@dataclass(frozen=True)
class AdditiveMeasure:
    """An additive aggregate over books, in which all columns except the ``keys`` are sums.

    ``add_up`` aggregates states with a ``sign`` of 1 (addition) or -1 (retraction). The states have a
    ``text`` column if ``needs_text`` is set, and header fields otherwise. Rows whose ``presence``
    column drops to 0 are treated as deleted.
    """

    table: Table
    add_up: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    presence: str
    needs_text: bool


def _build_book_count_measure(name: str, **key_types: str) -> AdditiveMeasure:
    def sum_book_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_types).agg(F.sum("books").alias("books"))

    def aggregate_states(states: DataFrame) -> DataFrame:
        return sum_book_counts(states.withColumnRenamed("sign", "books"))

    schema = ", ".join(
        f"{field} {data_type}"
        for field, data_type in {**key_types, "books": "bigint"}.items()
    )
    return AdditiveMeasure(
        Table(name, schema, sum_book_counts),
        aggregate_states,
        keys=tuple(key_types),
        presence="books",
        needs_text=False,
    )


WORD_COUNTS = AdditiveMeasure(
    Table("word_counts", COUNT_SCHEMA, sum_counts),
    # Unchanged words in an updated book net to zero, so drop them to avoid storing and rereading them.
    lambda states: count_words(states, "text", weight=F.col("sign")).filter(
        F.col("count") != 0
    ),
    keys=("word",),
    presence="count",
    needs_text=True,
)
TERM_STATISTICS = AdditiveMeasure(
    Table(
        "term_statistics",
        "term string, corpus_freq bigint, doc_freq bigint",
        tfidf.sum_statistics,
    ),
    lambda states: tfidf.term_statistics(
        tfidf.tokenize_books(states), weight=F.col("sign")
    ),
    keys=("term",),
    presence="doc_freq",
    needs_text=True,
)
BOOKS_BY_AUTHOR_AND_YEAR = _build_book_count_measure(
    "author_years", author="string", release_year="int"
)
BOOKS_BY_YEAR_AND_LANGUAGE = _build_book_count_measure(
    "year_languages", release_year="int", language="string"
)


class RunningTotals(IncrementalTable):
    """An incrementally maintained :class:`AdditiveMeasure` over the current corpus.

    Header measures store the narrow catalog. Text measures store the snapshot once, in small files
    with a path-to-file index, and then only changed texts. Regardless of its size, a batch reads
    previous texts only from the files that contain its paths.
    """

    def __init__(self, folder: str, snapshot: DataFrame, measure: AdditiveMeasure):
        super().__init__(folder, snapshot)
        self._measure = measure
        self._ledger = _CHANGED_TEXTS_TABLE if measure.needs_text else CATALOG_TABLE

    def current(self, with_change: bool = False) -> DataFrame:
        """Return the current totals. ``with_change`` adds ``change``, the delta in ``presence`` since the snapshot."""
        totals = (
            self._with_change()
            if with_change
            else self._store.read(self._measure.table)
        )
        return totals.filter(F.col(self._measure.presence) > 0)

    def at_start(self) -> DataFrame:
        """Return the totals as of the initial snapshot."""
        return self._store.read(self._measure.table, as_of=SNAPSHOT_BATCH)

    def _with_change(self) -> DataFrame:
        """Compute totals and deltas in one aggregation; a join would read and shuffle the snapshot totals twice."""
        measure, baseline = self._measure, self.at_start()
        deltas = self._store.read_since(measure.table, SNAPSHOT_BATCH).withColumn(
            "change", F.col(measure.presence)
        )
        combined = baseline.withColumns(
            {"sign": F.lit(1), "change": F.lit(0)}
        ).unionByName(deltas)
        sum_cols = [
            name for name in (*baseline.columns, "change") if name not in measure.keys
        ]
        return combined.groupBy(*measure.keys).agg(
            *(F.sum(F.col(name) * F.col("sign")).alias(name) for name in sum_cols)
        )

    def _first_rows(self) -> dict[Table, DataFrame]:
        states, rows_by_table = self._snapshot, {}
        if self._measure.needs_text:
            self._store.commit(
                _SNAPSHOT_TEXTS_TABLE.name, {_SNAPSHOT_TEXTS_TABLE: states}
            )
            states = self._store.read(_SNAPSHOT_TEXTS_TABLE)
            rows_by_table[_SNAPSHOT_FILES_TABLE] = self._store.directory(
                _SNAPSHOT_TEXTS_TABLE, "file_path"
            )
        else:
            states = rows_by_table[CATALOG_TABLE] = materialize(
                parse_state_headers(states)
            )
        return {
            **rows_by_table,
            self._measure.table: self._measure.add_up(
                states.withColumn("sign", F.lit(1))
            ),
        }

    def _further_rows(
        self, states: DataFrame, materializer: Materializer
    ) -> dict[Table, DataFrame]:
        changelog = materializer(
            self._moves(
                materializer(
                    changes.newest(
                        states
                        if self._measure.needs_text
                        else parse_state_headers(states)
                    )
                )
            )
        )
        return {
            self._ledger: changelog.filter(F.col("sign") > 0).drop("sign"),
            self._measure.table: self._measure.add_up(changelog.filter("NOT deleted")),
        }

    def held_states(self, paths: DataFrame) -> DataFrame:
        """Return all stored states for the ``file_path`` values in ``paths``, which must already be materialized."""
        store = self._store
        filter_by_path = build_key_filter(paths, "file_path")
        if not self._measure.needs_text:
            return filter_by_path(store.read_unmerged(self._ledger))
        # Changed and snapshot texts share a schema, so one index lookup and one scan cover both.
        file_index = store.directory(_CHANGED_TEXTS_TABLE, "file_path").union(
            store.read(_SNAPSHOT_FILES_TABLE)
        )
        return filter_by_path(
            store.read_files(_CHANGED_TEXTS_TABLE, filter_by_path(file_index))
        )

    def _moves(self, incoming: DataFrame) -> DataFrame:
        """Return the batch's changelog: newly current states (``sign`` 1) and the states they supersede (-1)."""
        stored = self.held_states(incoming)
        state = F.struct(*incoming.columns)
        version = F.struct(*changes.VERSION_ORDER_COLUMNS)
        combined = incoming.withColumn("is_held", F.lit(False)).unionByName(
            stored.withColumn("is_held", F.lit(True))
        )
        latest_states = combined.groupBy("file_path").agg(
            F.max_by(state, version).alias("new"),
            F.max_by(state, F.when(F.col("is_held"), version)).alias("old"),
        )
        changed = latest_states.filter("NOT new.update_id <=> old.update_id")
        return (
            changed.selectExpr("stack(2, new, 1, old, -1) AS (state, sign)")
            .dropna()
            .select("state.*", "sign")
        )

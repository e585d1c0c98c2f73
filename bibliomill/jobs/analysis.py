"""Run all four analyses on a library as a single resumable job."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from bibliomill.errors import OutputExistsError
from bibliomill.operators import tfidf
from bibliomill.operators.catalog import CATALOG_SCHEMA, parse_catalog
from bibliomill.operators.degrees import author_degrees
from bibliomill.operators.influence import WINDOW_YEARS, author_activity
from bibliomill.operators.similarity import (
    DEFAULT_TARGET,
    resolve_target_path,
    most_similar_in_postings,
)
from bibliomill.operators.word_count import COUNT_SCHEMA, count_words
from bibliomill.sources.folders import ReadOptions, read_books
from bibliomill.sources.store import CommitLog, Store, Table
from bibliomill.sources.tables import repartition_small_scan

_POSTINGS_SCHEMA = (
    "file_path string, term string, tf bigint, tfidf double, weight double"
)
_RANKING_SCHEMA = "position int, file_path string, file_name string, similarity double"
_DEGREES_SCHEMA = "author string, out_degree bigint, in_degree bigint"

# Maps each output, in execution order, to its schema and control total expression.
_OUTPUT_SPECS = {
    "word_counts": (COUNT_SCHEMA, "sum(count)"),
    "book_metadata": (CATALOG_SCHEMA, "count(release_year)"),
    "vocabulary_idf": (tfidf.VOCABULARY_SCHEMA, "sum(corpus_freq)"),
    "tfidf_vectors": (_POSTINGS_SCHEMA, "sum(tf)"),
    "similar_books_job": (_RANKING_SCHEMA, "count_if(similarity > 0)"),
    "author_degrees": (_DEGREES_SCHEMA, "sum(out_degree)"),
}
OUTPUT_NAMES = tuple(_OUTPUT_SPECS)


class CorpusAnalysis:
    """A job that writes six output tables under one folder, committing each as soon as it completes.

    Downstream outputs read the committed upstream tables, so a resumed run skips completed work.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_folder: str,
        target: str = DEFAULT_TARGET,
        window: int = WINDOW_YEARS,
        **read_options: Unpack[ReadOptions],
    ):
        self._books = repartition_small_scan(
            read_books(spark, input_path, **read_options)
        )
        self._target_path = resolve_target_path(self._books, target)
        self._window = window
        self._store = Store(spark, output_folder)
        settings = {"input": input_path, "target": target, "window": window}
        _validate_resume_settings(CommitLog(spark, f"{output_folder}/_run"), settings)

    def run(self, outputs: Sequence[str] = OUTPUT_NAMES) -> None:
        """Compute ``outputs`` and their dependencies, skipping any that are already committed."""
        for name in outputs:
            self.table(name)

    def finished(self) -> list[str]:
        """Return the names of the committed outputs."""
        return [name for name in OUTPUT_NAMES if self._store.has(name)]

    def table(self, name: str) -> DataFrame:
        """Read an output table, computing and committing it first if needed."""
        table = Table(name, _OUTPUT_SPECS[name][0])
        if not self._store.has(name):
            self._store.commit(name, replace={table: self._recipes()[name]()})
        return self._store.read(table)

    def control_totals(self) -> DataFrame:
        """Return ``(output, row_count, total)`` for each output table."""
        total_dfs = (
            self.table(name).selectExpr(
                f"'{name}' AS output",
                "count(*) AS row_count",
                f"nvl({total_expr}, 0) AS total",
            )
            for name, (_, total_expr) in _OUTPUT_SPECS.items()
        )
        return reduce(DataFrame.union, total_dfs)

    def _recipes(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "word_counts": lambda: count_words(self._books, "text"),
            "book_metadata": lambda: parse_catalog(self._books),
            "vocabulary_idf": lambda: tfidf.fit_vocabulary(
                tfidf.tokenize_books(self._books)
            ),
            "tfidf_vectors": self._postings,
            "similar_books_job": self._similar_books,
            "author_degrees": self._degrees,
        }

    def _postings(self) -> DataFrame:
        model = tfidf.TfidfModel(self.table("vocabulary_idf"))
        return tfidf.postings(
            tfidf.BookVectors(model, model.vectors(tfidf.tokenize_books(self._books)))
        )

    def _similar_books(self) -> DataFrame:
        return most_similar_in_postings(
            self.table("book_metadata"), self.table("tfidf_vectors"), self._target_path
        )

    def _degrees(self) -> DataFrame:
        return author_degrees(
            author_activity(self.table("book_metadata")), self._window
        ).drop("mutual")


def _validate_resume_settings(commit_log: CommitLog, settings: dict) -> None:
    """Keep a resumed run from mixing its tables with those of other settings."""
    saved_settings = commit_log.note()
    if saved_settings is None:
        commit_log.record("settings", settings, after=0)
    elif saved_settings != settings:
        raise OutputExistsError(
            f"The output folder belongs to a run with other settings: {saved_settings}"
        )

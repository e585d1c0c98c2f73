"""Find the books most similar to a target, and persist TF-IDF models for later jobs."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from bibliomill.errors import OutputExistsError, UnfinishedOutputError
from bibliomill.operators import tfidf
from bibliomill.operators.similarity import (
    DEFAULT_TARGET,
    TOP_BOOKS,
    resolve_target_path,
    most_similar,
)
from bibliomill.session import materialize
from bibliomill.sources.folders import ReadOptions, read_books
from bibliomill.sources.store import Store, Table
from bibliomill.sources.tables import repartition_small_scan

_VOCABULARY = Table("vocabulary", tfidf.VOCABULARY_SCHEMA)


def similar_books(
    spark: SparkSession,
    input_path: str,
    target: str = DEFAULT_TARGET,
    k: int = TOP_BOOKS,
    vocab_size: int = tfidf.VOCABULARY_SIZE,
    min_df: int = tfidf.MIN_DOC_FREQ,
    **read_options: Unpack[ReadOptions],
) -> DataFrame:
    """Fit TF-IDF on the books at ``input_path`` and return the ``k`` most similar to the book named ``target``."""
    books = read_books(spark, input_path, **read_options)
    target_path = resolve_target_path(books, target)
    with tfidf.fitted(repartition_small_scan(books), vocab_size, min_df) as (
        model,
        documents,
    ):
        return materialize(
            most_similar(
                tfidf.BookVectors(model, model.vectors(documents)), target_path, k
            )
        )


class ModelStore:
    """A store of named TF-IDF model versions. Saves are atomic, so a partially written version is never visible."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._store = Store(spark, folder)

    def fit(
        self,
        version: str,
        books: DataFrame,
        vocab_size: int = tfidf.VOCABULARY_SIZE,
        min_df: int = tfidf.MIN_DOC_FREQ,
    ) -> None:
        """Fit a model on ``books`` and save it."""
        self.save(
            version,
            tfidf.fit_vocabulary(tfidf.tokenize_books(books), vocab_size, min_df),
        )

    def save(self, version: str, vocabulary: DataFrame) -> None:
        """Commit a vocabulary table as the latest version."""
        if self._store.has(version):
            raise OutputExistsError(
                f"{self._folder} holds a model version {version!r} already."
            )
        self._store.commit(version, replace={_VOCABULARY: vocabulary})

    def vocabulary(self, version: str | None = None) -> DataFrame:
        """Return the vocabulary table for ``version``, defaulting to the latest."""
        if self._store.batch_count() == 0:
            raise UnfinishedOutputError(f"{self._folder} holds no model.")
        return self._store.read(_VOCABULARY, as_of=version)

    def load(self, version: str | None = None) -> tfidf.TfidfModel:
        """Load the fitted model for ``version``, defaulting to the latest."""
        return tfidf.TfidfModel(self.vocabulary(version))

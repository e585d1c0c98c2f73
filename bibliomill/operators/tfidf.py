"""TF-IDF with a deterministic vocabulary.

A *documents* DataFrame has a ``terms`` array column. Fitting shuffles one row per task and term.
Transforming needs no shuffle, since each row is vectorized independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.functions import headers, text
from bibliomill.functions.vectors import top_k_entries, score_key
from bibliomill.operators.ranking import top_per_group
from bibliomill.session import cached, materialize

VOCABULARY_SIZE = 10_000
MIN_DOC_FREQ = 2
MAX_VOCABULARY_SIZE = 2_000_000
VOCABULARY_SCHEMA = (
    "term string, term_index int, corpus_freq bigint, doc_freq bigint, idf double"
)

# Sentinel added once to every document, so its doc_freq is the document count. It is never a real term.
ALL_DOCUMENTS_SENTINEL = ""


def tokenize_books(books: DataFrame) -> DataFrame:
    """Replace each book's ``text`` with the ``terms`` of its body."""
    return books.withColumn("terms", text.body_terms("text")).drop("text")


def term_statistics(
    documents: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return ``(*by, term, corpus_freq, doc_freq)``, including a row for :data:`ALL_DOCUMENTS_SENTINEL`.

    The statistics are additive, so a ``weight`` of -1 retracts a document.
    """
    # List each document's terms twice: with duplicates for corpus_freq, then deduplicated for doc_freq.
    combined_terms = F.concat(
        "terms", F.array_distinct("terms"), F.array(F.lit(ALL_DOCUMENTS_SENTINEL))
    )
    exploded = documents.select(
        *by,
        (F.lit(1) if weight is None else weight).alias("weight"),
        F.size("terms").alias("length"),
        F.posexplode(combined_terms).alias("place", "term"),
    )
    is_occurrence = F.col("place") < F.col("length")
    return exploded.groupBy(*by, "term").agg(
        F.sum(F.when(is_occurrence, F.col("weight")).otherwise(0)).alias("corpus_freq"),
        F.sum(F.when(is_occurrence, 0).otherwise(F.col("weight"))).alias("doc_freq"),
    )


def sum_statistics(statistics: DataFrame) -> DataFrame:
    """Sum :func:`term_statistics` results across groups or batches."""
    return statistics.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("corpus_freq", "doc_freq"))
    )


def select_vocabulary(
    statistics: DataFrame,
    vocab_size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOC_FREQ,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``vocab_size`` most frequent terms found in at least ``min_df`` documents, with their IDF.

    Ties are broken alphabetically, so the result does not depend on input partitioning.
    """
    require_positive(vocab_size=vocab_size, min_df=min_df)
    is_term = F.col("term") != ALL_DOCUMENTS_SENTINEL
    eligible = statistics.filter(F.col("doc_freq") >= min_df)
    ranked = top_per_group(
        eligible, by, [is_term, F.desc("corpus_freq"), "term"], vocab_size + 1
    )
    num_documents = F.max("doc_freq").over(Window.partitionBy(*by))
    return ranked.select(
        *by,
        "term",
        (F.col("position") - 2).alias("term_index"),
        "corpus_freq",
        "doc_freq",
        F.log((num_documents + 1) / (F.col("doc_freq") + 1)).alias("idf"),
    ).filter(is_term)


def fit_vocabulary(
    documents: DataFrame,
    vocab_size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOC_FREQ,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit a vocabulary table with :data:`VOCABULARY_SCHEMA`, or one vocabulary per group if ``by`` is given."""
    return select_vocabulary(term_statistics(documents, by), vocab_size, min_df, by)


def compare_vocabularies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each term ``kept``, ``added`` or ``dropped``, with its index and IDF in both vocabularies."""

    def prefix_columns(vocabulary: DataFrame, prefix: str) -> DataFrame:
        return vocabulary.select("term", "term_index", "idf").toDF(
            "term", f"{prefix}_index", f"{prefix}_idf"
        )

    status = (
        F.when(F.col("old_index").isNull(), "added")
        .when(F.col("new_index").isNull(), "dropped")
        .otherwise("kept")
    )
    joined = prefix_columns(old, "old").join(prefix_columns(new, "new"), "term", "full")
    return joined.select(
        "term", status.alias("status"), "old_index", "old_idf", "new_index", "new_idf"
    )


class TfidfModel:
    """TF-IDF model loaded from a vocabulary table. Its size is capped because it is serialized with every task."""

    def __init__(self, vocabulary: DataFrame):
        table = (
            vocabulary.select("term_index", "term", "idf")
            .limit(MAX_VOCABULARY_SIZE + 1)
            .toArrow()
        )
        if table.num_rows > MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"A model holds at most {MAX_VOCABULARY_SIZE:,} terms; lower vocab_size."
            )
        self._spark = vocabulary.sparkSession
        self._table = table.sort_by("term_index")
        self.terms: list[str] = self._table["term"].to_pylist()
        self.idf: np.ndarray = self._table["idf"].to_numpy()

    def __len__(self) -> int:
        return len(self.terms)

    def features(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with two MLlib vectors: raw ``counts`` and L2-normalized ``features``."""
        scale = Vectors.dense(self.idf if len(self) else [0.0])
        counted = self._counter().transform(documents)
        weighted = ElementwiseProduct(
            scalingVec=scale, inputCol="counts", outputCol="tfidf"
        ).transform(counted)
        return (
            Normalizer(inputCol="tfidf", outputCol="features")
            .transform(weighted)
            .drop("terms", "tfidf")
        )

    def vectors(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with parallel arrays of ``term_ids``, ``counts`` and L2-normalized ``weights``."""
        return features_to_arrays(self.features(documents))

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add ``term`` and ``idf`` by joining the vocabulary on ``term_id``."""
        return df.join(self._lookup(), "term_id")

    def with_term_ids(self, df: DataFrame) -> DataFrame:
        """Add ``term_id`` and ``idf`` by joining on ``term``, dropping out-of-vocabulary rows."""
        return df.join(self._lookup(), "term")

    def dense(self, vector: Row) -> np.ndarray:
        """Convert a row of :meth:`vectors` to a dense array with one weight per vocabulary term."""
        weights = np.zeros(len(self))
        weights[vector.term_ids] = vector.weights
        return weights

    def _lookup(self) -> DataFrame:
        return F.broadcast(
            self._spark.createDataFrame(
                self._table.rename_columns(["term_id", "term", "idf"])
            )
        )

    def _counter(self) -> CountVectorizerModel:
        # Pass all terms in a single JVM call; CountVectorizerModel.from_vocabulary makes one call per term.
        jvm = self._spark._jvm
        java_terms = jvm.java.util.regex.Pattern.compile(" ").split(
            " ".join(self.terms)
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return vectorizer.setInputCol("terms").setOutputCol("counts")


def features_to_arrays(features: DataFrame) -> DataFrame:
    """Convert the output of :meth:`TfidfModel.features` to the array format of :meth:`TfidfModel.vectors`."""
    counts = F.unwrap_udt("counts")
    return features.withColumns(
        {
            "term_ids": counts["indices"],
            "counts": counts["values"].cast("array<int>"),
            "weights": F.unwrap_udt("features")["values"],
        }
    ).drop("features")


@dataclass(frozen=True)
class BookVectors:
    """A model and one vector row per book. A book without vocabulary terms has empty arrays."""

    model: TfidfModel
    rows: DataFrame


@contextmanager
def fitted(
    books: DataFrame, vocab_size: int = VOCABULARY_SIZE, min_df: int = MIN_DOC_FREQ
) -> Iterator[tuple[TfidfModel, DataFrame]]:
    """Yield a model fitted on ``books`` and the tokenized documents, which stay cached until the context exits."""
    with cached(tokenize_books(books)) as documents:
        yield TfidfModel(fit_vocabulary(documents, vocab_size, min_df)), documents


def vectorize(
    books: DataFrame, vocab_size: int = VOCABULARY_SIZE, min_df: int = MIN_DOC_FREQ
) -> BookVectors:
    """Fit a model on ``books`` and materialize their vectors for reuse. Other columns are preserved."""
    with fitted(books, vocab_size, min_df) as (model, documents):
        return BookVectors(model, materialize(model.vectors(documents)))


def vectorize_once(
    books: DataFrame, vocab_size: int = VOCABULARY_SIZE, min_df: int = MIN_DOC_FREQ
) -> BookVectors:
    """Like :func:`vectorize`, but without caching or materializing, for vectors that are read only once."""
    documents = tokenize_books(books)
    model = TfidfModel(fit_vocabulary(documents, vocab_size, min_df))
    return BookVectors(model, model.vectors(documents))


def has_weight() -> Column:
    """Return a predicate that is true for vector rows with at least one positive weight."""
    return F.coalesce(F.array_max("weights") > 0, F.lit(False))


def postings(vectors: BookVectors, key_col: str = "file_path") -> DataFrame:
    """Return ``(key_col, term, tf, tfidf, weight)`` for each vocabulary term in each book."""
    entry = F.inline(F.arrays_zip("term_ids", "counts", "weights")).alias(
        "term_id", "tf", "weight"
    )
    return vectors.model.with_terms(vectors.rows.select(key_col, entry)).select(
        key_col,
        "term",
        F.col("tf").cast("bigint"),
        (F.col("tf") * F.col("idf")).alias("tfidf"),
        "weight",
    )


def extract_keywords(vectors: BookVectors, k: int = 10) -> DataFrame:
    """Return each book's top ``k`` terms by weight. Only the top ``k`` entries and their ties are exploded."""
    candidates = vectors.rows.select(
        "file_path", F.inline(top_k_entries(k)).alias("term_id", "weight")
    )
    ranked = top_per_group(
        vectors.model.with_terms(candidates),
        ["file_path"],
        [score_key("weight").desc(), "term"],
        k,
    )
    return ranked.select("file_path", "position", "term", "weight")


def term_trends(
    books: DataFrame, vocab_size: int = VOCABULARY_SIZE, min_df: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return each vocabulary term's frequency per release year, along with the previous year's rate."""
    documents = tokenize_books(
        books.select(headers.release_year("text").alias("release_year"), "text")
    )
    yearly_stats = materialize(term_statistics(documents, ["release_year"]))
    vocabulary = select_vocabulary(
        sum_statistics(yearly_stats), vocab_size, min_df
    ).select("term")

    def lag_year(value: Column, *partition_cols: str) -> Column:
        return F.max(value).over(
            Window.partitionBy(*partition_cols)
            .orderBy("release_year")
            .rangeBetween(-1, -1)
        )

    # Years have four digits, which bounds both windows and the broadcast at 10,000 rows.
    yearly_totals = (
        yearly_stats.groupBy("release_year")
        .agg(F.sum("corpus_freq").alias("year_terms"))
        .filter(F.col("year_terms") > 0)
        .withColumn("terms_before", lag_year(F.col("year_terms")))
    )
    per_million = F.col("corpus_freq") * 1e6 / F.col("year_terms")
    previous_rate = F.when(
        F.col("terms_before").isNotNull(),
        F.coalesce(lag_year(per_million, "term"), F.lit(0.0)),
    )
    return (
        yearly_stats.join(vocabulary, "term")
        .join(F.broadcast(yearly_totals), "release_year")
        .select(
            "term",
            "release_year",
            F.col("corpus_freq").alias("occurrences"),
            F.col("doc_freq").alias("books"),
            per_million.alias("per_million"),
            previous_rate.alias("previous_per_million"),
        )
    )

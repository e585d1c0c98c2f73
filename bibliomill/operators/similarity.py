"""Cosine similarity between every book and one target book.

The target is a single vector, so it is serialized with the tasks and scoring is a plain projection.
Targets are identified by file name. If several books share that name, the first in path order is the
target, and all of them are excluded from the results.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import UnknownTargetError, require_positive
from bibliomill.functions.paths import file_name
from bibliomill.functions.vectors import (
    dot,
    double_array,
    entries,
    norm,
    divide_or_zero,
    score_key,
)
from bibliomill.operators.catalog import parse_catalog
from bibliomill.operators.ranking import top_per_group, top_rows
from bibliomill.operators.tfidf import BookVectors
from bibliomill.session import materialize, create_small_dataframe

DEFAULT_TARGET = "10.txt"
TOP_BOOKS = 5

_CONTRIBUTION_DECIMALS = 9


def resolve_target_path(books: DataFrame, name: str) -> str:
    """Return the path of the target book. Only paths are read, so an unknown name fails fast."""
    path = (
        books.filter(file_name("file_path") == name).agg(F.min("file_path")).first()[0]
    )
    if path is None:
        raise UnknownTargetError(
            f"No book is named {name!r}. Give a file name without its folder."
        )
    return path


def target_weights(vectors: BookVectors, target_path: str) -> np.ndarray:
    """Return the target's dense vector, with one weight per vocabulary term."""
    (target,) = (
        vectors.rows.filter(F.col("file_path") == target_path)
        .select("term_ids", "weights")
        .collect()
    )
    return vectors.model.dense(target)


def similarity_order(tiebreaker: str = "file_path") -> list[Column | str]:
    """Return the sort order for all similarity rankings: rounded score descending, then ``tiebreaker``."""
    return [score_key("similarity").desc(), tiebreaker]


def score_books(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``file_name`` and each vector's ``similarity`` to the unit-length dense vector ``weights``."""
    return df.withColumns(
        {"file_name": file_name("file_path"), "similarity": dot(weights)}
    )


def exclude_target_books(df: DataFrame, target_path: str) -> DataFrame:
    """Filter out the target and any books with the same file name."""
    return df.filter(file_name("file_path") != file_name(F.lit(target_path)))


def target_scores(vectors: BookVectors, target_path: str) -> DataFrame:
    """Return ``(file_path, file_name, similarity)`` for every other book, scoring 0 if no terms are shared."""
    scored = score_books(
        exclude_target_books(vectors.rows, target_path),
        target_weights(vectors, target_path),
    )
    return scored.select("file_path", "file_name", "similarity")


def most_similar(
    vectors: BookVectors, target_path: str, k: int = TOP_BOOKS
) -> DataFrame:
    """Return the top ``k`` rows of :func:`target_scores`, with their ``position``."""
    return top_rows(target_scores(vectors, target_path), similarity_order(), k)


def most_similar_in_postings(
    books: DataFrame, postings: DataFrame, target_path: str, k: int = TOP_BOOKS
) -> DataFrame:
    """Compute :func:`most_similar` from stored ``(file_path, term, weight)`` postings; ``books`` lists all paths."""
    # A book has at most one row per vocabulary term, which bounds the broadcast size.
    target = postings.filter(F.col("file_path") == target_path).select(
        "term", F.col("weight").alias("target_weight")
    )
    products = postings.join(F.broadcast(target), "term").select(
        "file_path", F.col("weight") * F.col("target_weight")
    )
    scores = (
        exclude_target_books(
            books.select("file_path", F.lit(0.0).alias("product")).union(products),
            target_path,
        )
        .groupBy("file_path")
        .agg(
            file_name("file_path").alias("file_name"),
            F.sum("product").alias("similarity"),
        )
    )
    return top_rows(scores, similarity_order(), k)


def explain_similar(
    books: DataFrame,
    vectors: BookVectors,
    target_path: str,
    k: int = TOP_BOOKS,
    terms_per_book: int = 10,
) -> DataFrame:
    """Return the most similar books with title, author and the shared terms that contribute most to each score."""
    target = target_weights(vectors, target_path)
    top_books = materialize(
        top_rows(
            score_books(exclude_target_books(vectors.rows, target_path), target),
            similarity_order(),
            k,
        )
    )
    top_paths = [row.file_path for row in top_books.select("file_path").collect()]
    metadata = parse_catalog(books.filter(F.col("file_path").isin(top_paths)))

    shared_terms = (
        top_books.select("position", "file_path", "similarity", entries())
        .withColumn(
            "contribution", F.col("weight") * double_array(target)[F.col("term_id")]
        )
        .filter(F.col("contribution") > 0)
    )
    order = [score_key("contribution", _CONTRIBUTION_DECIMALS).desc(), "term"]
    top_terms = top_per_group(
        vectors.model.with_terms(shared_terms),
        ["position"],
        order,
        terms_per_book,
        "term_position",
    )
    return top_terms.join(F.broadcast(metadata), "file_path").select(
        "position",
        "file_path",
        "title",
        "author",
        "similarity",
        "term_position",
        "term",
        "contribution",
    )


def sweep_vocabulary(
    vectors: BookVectors,
    target_path: str,
    vocab_sizes: Sequence[int],
    k: int = TOP_BOOKS,
) -> DataFrame:
    """Compute :func:`most_similar` for each vocabulary size, using ``vectors`` fitted with the largest size.

    A smaller vocabulary is a prefix of a larger one and has the same IDF values, so each cosine
    similarity only needs the entries whose term ID is below the vocabulary size.
    """
    target = target_weights(vectors, target_path)

    def score_at_size(vocab_size: int) -> Column:
        num_terms = F.size(F.filter("term_ids", lambda term_id: term_id < vocab_size))
        term_ids = F.slice("term_ids", 1, num_terms)
        weights = F.slice("weights", 1, num_terms)
        norm_product = norm(weights) * float(np.linalg.norm(target[:vocab_size]))
        similarity = divide_or_zero(
            dot(target[:vocab_size], term_ids, weights), norm_product
        )
        return F.struct(
            F.lit(vocab_size).alias("vocab_size"), similarity.alias("similarity")
        )

    similarity_by_size = F.inline(
        F.array(*map(score_at_size, sorted(set(vocab_sizes))))
    )
    scores = exclude_target_books(vectors.rows, target_path).select(
        "file_path", similarity_by_size
    )
    ranked = top_per_group(scores, ["vocab_size"], similarity_order(), k)
    return ranked.select("vocab_size", "position", "file_path", "similarity")


def expand_collection(
    vectors: BookVectors, target_path: str, steps: int = 5, k: int = TOP_BOOKS
) -> DataFrame:
    """Grow a collection from the target, adding the ``k`` books most similar to its centroid at each step.

    Each step scans the vectors once and collects only the top ``k`` rows to the driver.
    """
    require_positive(steps=steps)
    vector_sum = target_weights(vectors, target_path)
    remaining = exclude_target_books(vectors.rows, target_path)
    results = []
    for step in range(1, steps + 1):
        unit_centroid = vector_sum / (np.linalg.norm(vector_sum) or 1.0)
        top_books = top_rows(
            score_books(remaining, unit_centroid), similarity_order(), k
        ).collect()
        results += [
            (step, book.position, book.file_path, book.similarity) for book in top_books
        ]
        vector_sum = vector_sum + sum(map(vectors.model.dense, top_books))
        remaining = remaining.filter(
            ~F.col("file_path").isin([book.file_path for book in top_books])
        )
    return create_small_dataframe(
        remaining.sparkSession,
        results,
        "round_no int, position int, file_path string, similarity double",
    )

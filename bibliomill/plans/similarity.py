"""Book similarity and search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.jobs.similarity import similar_books
from bibliomill.operators import (
    evaluation,
    neighbours,
    pairs,
    search,
    similarity,
    tfidf,
)
from bibliomill.operators.similarity import DEFAULT_TARGET
from bibliomill.plans import inputs
from bibliomill.sources.tables import read_table

SWEPT_VOCABULARY_SIZES = (1_000, 10_000, 100_000)


def similar_books_job(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the top five books by TF-IDF cosine similarity to the target."""
    return similar_books(spark, inputs.books_path(data_dir), target)


def top_similar(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the file names and scores of the five books most similar to the target."""
    return similar_books_job(spark, data_dir, target).drop("file_path")


def target_vector(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the target book's normalized TF-IDF weights, one row per term."""
    target_path = _target_path(spark, data_dir, target)
    documents = tfidf.tokenize_books(inputs.books(spark, data_dir))
    model = tfidf.TfidfModel(tfidf.fit_vocabulary(documents))
    vector = model.vectors(documents.filter(F.col("file_path") == target_path))
    return tfidf.postings(tfidf.BookVectors(model, vector)).select("term", "weight")


def cosine_similarity(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Compute each book's cosine similarity to the target, including the target itself."""
    target_path = _target_path(spark, data_dir, target)
    vectors = _vectors(spark, data_dir)
    scored = similarity.score_books(
        vectors.rows, similarity.target_weights(vectors, target_path)
    )
    return scored.select("file_path", "file_name", "similarity")


def target_similarity_scores(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Compute the cosine similarity between the target and all other books."""
    target_path = _target_path(spark, data_dir, target)
    return similarity.target_scores(_vectors(spark, data_dir), target_path)


def exclude_target(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return file names and scores, excluding books with the target's file name."""
    return target_similarity_scores(spark, data_dir, target).drop("file_path")


def similar_books_explained(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the five most similar books with their title, author and top contributing terms."""
    target_path = _target_path(spark, data_dir, target)
    return similarity.explain_similar(
        read_table(spark, data_dir, "book_files"),
        _vectors(spark, data_dir),
        target_path,
    )


def similarity_vocabulary_sweep(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the five most similar books for each vocabulary size in the sweep."""
    target_path = _target_path(spark, data_dir, target)
    vectors = tfidf.vectorize(
        inputs.books(spark, data_dir), max(SWEPT_VOCABULARY_SIZES)
    )
    return similarity.sweep_vocabulary(vectors, target_path, SWEPT_VOCABULARY_SIZES)


def similar_books_expansion(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Expand a collection from the target by iteratively adding the books most similar to its centroid."""
    target_path = _target_path(spark, data_dir, target)
    return similarity.expand_collection(_vectors(spark, data_dir), target_path)


def similar_books_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar books per request, flagging targets that are not found."""
    return search.find_similar_books_batch(
        read_table(spark, data_dir, "similarity_requests"), _vectors(spark, data_dir)
    )


def similarity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each requested book's ranking, treating books that share a shelf with it as relevant."""
    requests, shelves = (
        read_table(spark, data_dir, name)
        for name in ("similarity_requests", "book_shelves")
    )
    return evaluation.evaluate_rankings(requests, _vectors(spark, data_dir), shelves)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten books for each free-text query."""
    return search.keyword_search(
        read_table(spark, data_dir, "search_requests"), _vectors(spark, data_dir)
    )


def similar_book_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all book pairs with a cosine similarity of at least 0.5, such as volumes in a series."""
    return pairs.similar_pairs(_vectors(spark, data_dir))


def approx_similar_books_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours for each book."""
    return neighbours.nearest_books(_vectors(spark, data_dir))


def _vectors(spark: SparkSession, data_dir: str) -> tfidf.BookVectors:
    return tfidf.vectorize(inputs.books(spark, data_dir))


def _target_path(spark: SparkSession, data_dir: str, target: str) -> str:
    return similarity.resolve_target_path(
        read_table(spark, data_dir, "book_files"), target
    )

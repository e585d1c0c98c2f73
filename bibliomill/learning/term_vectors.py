"""Term embeddings learned from co-occurrence counts, and nearest-neighbour search over them.

Co-occurrence counts within a context window are converted to positive pointwise mutual information
(PPMI), and that matrix is reduced by truncated SVD (Levy, Goldberg and Dagan, 2015). Unlike skip-gram
training, every step is a sum, so quality doesn't degrade as the number of partitions grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.functions.vectors import SCORE_DECIMALS, double_array
from bibliomill.learning.latent import compute_singular_vectors, project
from bibliomill.operators.matching import unit_vectors
from bibliomill.operators.ranking import top_per_group
from bibliomill.operators.similarity import similarity_order
from bibliomill.operators.sparse import batches_by_cost, best_columns, flatten
from bibliomill.operators.tfidf import TfidfModel, fitted
from bibliomill.session import materialize

_CONTEXT_SMOOTHING = 0.75


def fit_term_vectors(
    books: DataFrame, dimensions: int = 32, window_size: int = 2, passes: int = 3
) -> DataFrame:
    """Return ``(term, coordinates)`` embeddings for vocabulary terms that co-occur with another within ``window_size``."""
    with fitted(books) as (model, documents):
        counts = materialize(count_cooccurrences(documents, model, window_size))
    context_vectors = materialize(_build_context_vectors(counts, len(model)))
    components = compute_singular_vectors(
        context_vectors, len(model), dimensions, passes
    )
    return model.with_terms(project(context_vectors, "term_id", components)).select(
        "term", "coordinates"
    )


def count_cooccurrences(
    documents: DataFrame, model: TfidfModel, window_size: int
) -> DataFrame:
    """Return symmetric ``(centre_id, term_id, count)`` rows for vocabulary terms at most ``window_size`` positions apart."""
    require_positive(reach=window_size)
    shifted_terms = [
        F.slice("terms", offset + 1, F.size("terms"))
        for offset in range(window_size + 1)
    ]
    context_cols = [f"after_{offset}" for offset in range(1, window_size + 1)]
    windows = model.with_term_ids(
        documents.select(
            F.inline(F.arrays_zip(*shifted_terms)).alias("term", *context_cols)
        )
    )
    pairs = windows.select(
        F.col("term_id").alias("other_id"),
        F.explode(F.array(*context_cols)).alias("term"),
    )
    pair_counts = (
        model.with_term_ids(pairs)
        .filter(F.col("term_id") != F.col("other_id"))
        .groupBy(
            F.least("term_id", "other_id").alias("low"),
            F.greatest("term_id", "other_id").alias("high"),
        )
        .count()
    )
    return pair_counts.selectExpr(
        "stack(2, low, high, high, low) AS (centre_id, term_id)", "count"
    )


def _build_context_vectors(counts: DataFrame, vocab_size: int) -> DataFrame:
    totals = np.zeros(vocab_size)
    marginals = counts.groupBy("term_id").agg(F.sum("count").alias("total")).toArrow()
    totals[marginals["term_id"].to_numpy()] = marginals["total"].to_numpy()
    smoothed = totals**_CONTEXT_SMOOTHING
    context_probability = double_array(smoothed / (smoothed.sum() or 1))[
        F.col("term_id")
    ]
    expected_count = double_array(totals)[F.col("centre_id")] * context_probability
    ppmi = counts.withColumn("weight", F.log(F.col("count") / expected_count)).filter(
        F.col("weight") > 0
    )
    return unit_vectors(ppmi, "centre_id").withColumnRenamed("centre_id", "term_id")


def find_nearest_terms(term_vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(term, position, related_term, similarity)`` for each term's ``k`` nearest neighbours by cosine similarity.

    ``term_vectors`` has one short row per vocabulary term, so it is small enough to broadcast.
    """
    spark = term_vectors.sparkSession
    term_vectors = materialize(term_vectors)
    broadcast_vectors = spark.sparkContext.broadcast(
        term_vectors.toArrow().sort_by("term")
    )

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = broadcast_vectors.value["term"].combine_chunks()
        for batch in batches:
            queries = _normalize_rows(batch)
            candidates = _normalize_rows(broadcast_vectors.value)
            for query_indices in batches_by_cost(
                np.full(len(queries), len(candidates))
            ):
                scores = queries[query_indices] @ candidates.T
                row, column = best_columns(scores, k + 1, SCORE_DECIMALS)
                term_columns = {
                    "term": batch["term"].take(query_indices[row]),
                    "related_term": terms.take(column),
                }
                yield pa.record_batch(
                    {**term_columns, "similarity": scores[row, column]}
                )

    neighbours = term_vectors.mapInArrow(
        find_neighbours, "term string, related_term string, similarity double"
    )
    ranked = top_per_group(
        neighbours.filter(F.col("term") != F.col("related_term")),
        ["term"],
        similarity_order("related_term"),
        k,
    )
    return ranked.select("term", "position", "related_term", "similarity")


def _normalize_rows(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    matrix = flatten(rows["coordinates"])[1].reshape(rows.num_rows, -1)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )

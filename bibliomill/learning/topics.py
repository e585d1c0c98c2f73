"""Topic modelling of book term counts with latent Dirichlet allocation (LDA).

Implements online variational Bayes (Hoffman, Blei and Bach, 2010). Hyperparameters and random sampling
match MLlib's ``LDA``, so the same seed gives the same topics. MLlib infers one book at a time; here
inference is vectorized, and books sampled repeatedly in a step are deduplicated. Books are never
shuffled, and only a matrix of vocabulary terms by topics is ever collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.learning import dirichlet
from bibliomill.operators.sparse import SparseRows
from bibliomill.operators.tfidf import fitted
from bibliomill.session import materialize, create_small_dataframe

NUM_TOPICS = 12

_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# MLlib initializes the final topic distributions from this seed, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485
_TOPIC_SCHEMA = "topic_id int, leading_terms array<string>"
_TOPIC_DISTRIBUTION_SCHEMA = "file_path string, topic_id int, share double"


@dataclass(frozen=True)
class TopicModelResult:
    """``topics`` holds each topic's top terms, and ``mixes`` holds each book's topic distribution, which sums to 1."""

    topics: DataFrame
    mixes: DataFrame


def fit_topics(
    books: DataFrame,
    k: int = NUM_TOPICS,
    leading_terms: int = 10,
    steps: int = 20,
    seed: int = 0,
) -> TopicModelResult:
    """Fit ``k`` topics in ``steps`` passes over the corpus. Books without vocabulary terms get no topic distribution."""
    if k < 2 or steps < 0:
        raise ValueError(
            f"k must be at least 2 and steps at least 0, got {k} and {steps}"
        )
    spark = books.sparkSession
    with fitted(books) as (model, documents):
        counts = model.vectors(documents).select(
            "file_path", "term_ids", F.col("counts").alias("weights")
        )
        corpus = materialize(counts.withColumn("book", F.monotonically_increasing_id()))
    corpus = corpus.filter(F.size("term_ids") > 0)
    if corpus.isEmpty():
        return TopicModelResult(
            create_small_dataframe(spark, [], _TOPIC_SCHEMA),
            create_small_dataframe(spark, [], _TOPIC_DISTRIBUTION_SCHEMA),
        )

    topic_term_matrix, prior = _fit_lda(corpus, k, len(model), steps, seed)
    top_term_ids = np.argsort(
        -topic_term_matrix / topic_term_matrix.sum(1, keepdims=True), kind="stable"
    )[:, :leading_terms]
    topics = [
        (topic_id, [model.terms[index] for index in indices])
        for topic_id, indices in enumerate(top_term_ids)
    ]
    return TopicModelResult(
        create_small_dataframe(spark, topics, _TOPIC_SCHEMA),
        _infer_topic_distributions(corpus, topic_term_matrix, prior),
    )


def _fit_lda(
    corpus: DataFrame, k: int, vocab_size: int, steps: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit LDA and return the topic-term matrix and the document-topic prior.

    Each step samples with replacement a mini-batch about the size of the corpus.
    """
    seed_rng = corpus.sparkSession._jvm.java.util.Random(seed)
    topic_term_matrix = dirichlet.sample_initial_gamma(
        seed_rng.nextLong(), k * vocab_size
    ).reshape(k, vocab_size)
    prior = np.full(k, 1 / k)
    num_updates = 0
    current_seed = seed_rng.nextLong()
    for _ in range(steps):
        mini_batch = corpus.sample(
            withReplacement=True, fraction=1.0, seed=current_seed
        )
        current_seed = seed_rng.nextLong()
        term_topic_counts, log_theta_sum, num_books = _compute_sufficient_stats(
            mini_batch, topic_term_matrix, prior, current_seed
        )
        # After an empty mini-batch, this step's second seed is reused as the next step's sampling seed.
        if not num_books:
            continue
        num_updates = num_updates + 1
        current_seed = seed_rng.nextLong()
        learning_rate = (_LEARNING_OFFSET + num_updates) ** -_LEARNING_DECAY
        topic_term_matrix = (1 - learning_rate) * topic_term_matrix + learning_rate * (
            term_topic_counts.T + 1 / k
        )
        updated_prior = prior + learning_rate * dirichlet.compute_prior_update(
            prior, log_theta_sum / num_books
        )
        prior = updated_prior if (updated_prior > 0).all() else prior
    return topic_term_matrix, prior


def _compute_term_topic_weights(topic_term_matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        np.exp(dirichlet.dirichlet_expectation(topic_term_matrix)).T
    )


def _compute_sufficient_stats(
    mini_batch: DataFrame, topic_term_matrix: np.ndarray, prior: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the mini-batch's expected term-topic counts, summed expected log topic proportions and book count.

    The last two are packed as extra rows after the term rows. Per-partition sums are aggregated by row index.
    """
    broadcast_weights = mini_batch.sparkSession.sparkContext.broadcast(
        _compute_term_topic_weights(topic_term_matrix)
    )
    topic_cols = [f"topic_{topic_id}" for topic_id in range(len(prior))]
    shape = (topic_term_matrix.shape[1] + 2, len(prior))

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        initial_gamma = dirichlet.sample_initial_gamma(
            seed + TaskContext.get().partitionId(), len(prior)
        )
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["book"].to_numpy(), return_index=True, return_counts=True
            )
            books = SparseRows.from_arrow(batch.take(first_indices))
            log_theta = dirichlet.dirichlet_expectation(
                dirichlet.infer_topic_concentrations(
                    books, broadcast_weights.value, prior, initial_gamma
                )
            )
            sums[:-2] += dirichlet.compute_topic_term_counts(
                books, broadcast_weights.value, log_theta, sample_counts
            )
            sums[-2] += sample_counts @ log_theta
            sums[-1] += batch.num_rows
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], names=["place", *topic_cols]
        )

    schema = ", ".join(["place bigint", *(f"{name} double" for name in topic_cols)])
    aggregated_stats = (
        mini_batch.drop("file_path")
        .mapInArrow(compute_partition_stats, schema)
        .groupBy("place")
        .sum(*topic_cols)
        .toArrow()
    )
    broadcast_weights.destroy()
    row_indices, *columns = (column.to_numpy() for column in aggregated_stats.columns)
    totals = np.zeros(shape)
    totals[row_indices] = np.column_stack(columns)
    return totals[:-2], totals[-2], int(totals[-1, 0])


def _infer_topic_distributions(
    corpus: DataFrame, topic_term_matrix: np.ndarray, prior: np.ndarray
) -> DataFrame:
    broadcast_weights = corpus.sparkSession.sparkContext.broadcast(
        _compute_term_topic_weights(topic_term_matrix)
    )
    initial_gamma = dirichlet.sample_initial_gamma(_INFERENCE_SEED, len(prior))

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gamma = dirichlet.infer_topic_concentrations(
                SparseRows.from_arrow(batch),
                broadcast_weights.value,
                prior,
                initial_gamma,
            )
            row_indices, topic_ids = np.indices(gamma.shape, np.int32).reshape(2, -1)
            proportions = (gamma / gamma.sum(1, keepdims=True)).ravel()
            yield pa.record_batch(
                {
                    "file_path": batch["file_path"].take(row_indices),
                    "topic_id": topic_ids,
                    "share": proportions,
                }
            )

    return corpus.drop("book").mapInArrow(infer_partition, _TOPIC_DISTRIBUTION_SCHEMA)

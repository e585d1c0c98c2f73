"""Shared training utilities for the supervised models: bounded sampling of labelled texts and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.llm.columns import text_or_empty


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` labelled documents as ``(draw, text, label)``.

    Ids are sampled from ``labels`` by hash and broadcast, so only the sampled texts are shuffled.
    ``draw`` is a pseudorandom sort key. Null ids and labels are dropped. Duplicate ids resolve to
    the highest label and the text with the lowest hash.
    """
    require_positive(max_rows=max_rows)
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("boolean").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .select(F.xxhash64("id").alias("draw"), "text", "label")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    constrain: Callable[[], object] = lambda: None,
) -> None:
    """Optimize ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, compute_gradients()
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        constrain()

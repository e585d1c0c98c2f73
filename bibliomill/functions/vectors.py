"""Sparse vectors stored as two parallel array columns: ascending ``term_ids`` and their ``weights``.

A vector has at most one entry per vocabulary term, so it always fits in a single row.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibliomill.functions.binding import evaluate_once

SCORE_DECIMALS = 6


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from one JSON string to avoid a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def norm(weights: Column | str) -> Column:
    """Return the L2 (Euclidean) norm."""
    return F.sqrt(
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 when the denominator is 0, e.g. for cosine similarity with a zero vector."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def l2_normalize(weights: Column | str) -> Column:
    """Scale the weights to unit L2 norm, leaving a zero vector unchanged."""
    return evaluate_once(
        norm(weights),
        lambda l2_norm: F.transform(
            weights, lambda weight: divide_or_zero(weight, l2_norm)
        ),
    )


def top_k_entries(k: int) -> Column:
    """Return a vector's top ``k`` positive entries by weight, including ties at the cutoff after rounding.

    The result is an array of ``struct<term_ids, weights>``.
    """

    def filter_by_cutoff(cutoff: Column) -> Column:
        pairs = F.arrays_zip("term_ids", "weights").cast(
            "array<struct<term_ids: int, weights: double>>"
        )
        return F.filter(
            pairs,
            lambda pair: (pair["weights"] > 0) & (score_key(pair["weights"]) >= cutoff),
        )

    return evaluate_once(
        score_key(F.array_min(F.slice(F.sort_array("weights", asc=False), 1, k))),
        filter_by_cutoff,
    )


def dot(
    dense: Iterable[float],
    term_ids: Column | str = "term_ids",
    weights: Column | str = "weights",
) -> Column:
    """Compute the dot product of each row's sparse vector with a dense vector indexed by term ID."""
    dense_array = double_array(dense)
    return array_sum(
        F.zip_with(
            term_ids, weights, lambda term_id, weight: weight * dense_array[term_id]
        )
    )


def entries() -> Column:
    """Explode a vector into one ``(term_id, weight)`` row per entry."""
    return F.inline(F.arrays_zip("term_ids", "weights")).alias("term_id", "weight")


def score_key(score: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Return an integer sort key: the score scaled by ``10**decimals`` and rounded half up.

    Rankings use this key so that floating-point error from summation order can't break ties.
    """
    score = F.col(score) if isinstance(score, str) else score
    return F.floor(score * 10**decimals + 0.5)


def meets_threshold(score: Column | str, threshold: float) -> Column:
    """Check whether a score, rounded as in :func:`score_key`, is at least ``threshold``."""
    return score_key(score) >= round(threshold * 10**SCORE_DECIMALS)

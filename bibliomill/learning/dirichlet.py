"""NumPy routines for LDA variational inference on a bounded batch of books within one task."""

import math
from collections.abc import Iterator

import numpy as np

from bibliomill.operators.sparse import SparseRows

CELLS_PER_BATCH = 1 << 18

_TOLERANCE = 1e-3
_UNCONVERGED_FRACTION = 0.6
_EPSILON = 1e-100
_INIT_GAMMA_SHAPE = 100
_DIGAMMA_COEFFICIENTS = (
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


def dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Compute ``E[log(theta)]`` for ``theta ~ Dirichlet(concentrations)`` along the last axis."""
    digammas = _digamma(
        np.concatenate([concentrations, concentrations.sum(-1, keepdims=True)], -1)
    )
    return digammas[..., :-1] - digammas[..., -1:]


def compute_prior_update(prior: np.ndarray, mean_log_theta: np.ndarray) -> np.ndarray:
    """Compute the Newton step from ``prior`` towards the prior whose :func:`dirichlet_expectation` is ``mean_log_theta``."""
    gradient = mean_log_theta - dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    shift = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    return (shift - gradient) / hessian_diag


def sample_initial_gamma(seed: int, size: int) -> np.ndarray:
    """Draw gamma samples close to 1 (Marsaglia and Tsang, 2000), matching MLlib's for the same seed."""
    uniform = _generate_uniform_samples(seed)
    shifted_shape = _INIT_GAMMA_SHAPE - 1 / 3
    samples = []
    while len(samples) < size:
        angle = 2 * math.pi * next(uniform)
        radius = math.sqrt(-2 * math.log(next(uniform)))
        for normal in (radius * math.cos(angle), radius * math.sin(angle)):
            cube = (1 + normal / math.sqrt(9 * shifted_shape)) ** 3
            if math.log(next(uniform)) < normal**2 / 2 + shifted_shape * (
                1 - cube + math.log(cube)
            ):
                samples.append(shifted_shape * cube / _INIT_GAMMA_SHAPE)
    return np.array(samples[:size])


def batch_by_length(lengths: np.ndarray, num_topics: int) -> Iterator[np.ndarray]:
    """Yield indices of similar-length rows, in batches of about :data:`CELLS_PER_BATCH` cells after padding."""
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        batch_indices, remaining = np.split(
            remaining, [max(1, CELLS_PER_BATCH // (lengths[remaining[0]] * num_topics))]
        )
        yield batch_indices


def infer_topic_concentrations(
    books: SparseRows,
    term_topic_weights: np.ndarray,
    prior: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray:
    """Infer each book's topic concentrations (gamma), iterating from ``initial_gamma`` until that book converges.

    ``books`` holds term counts, and ``term_topic_weights`` has one row per term. Unconverged books
    are rebatched together after each round, so that a few stragglers don't hold up a whole batch.
    """
    gamma = np.tile(initial_gamma, (len(books), 1))
    unconverged = np.ones(len(books), bool)
    while len(remaining := np.flatnonzero(unconverged)):
        for indices in map(
            remaining.take, batch_by_length(books.lengths[remaining], len(prior))
        ):
            gamma[indices], unconverged[indices] = _update_concentrations(
                books.take(indices), term_topic_weights, prior, gamma[indices]
            )
    return gamma


def compute_topic_term_counts(
    books: SparseRows,
    term_topic_weights: np.ndarray,
    log_theta: np.ndarray,
    sample_counts: np.ndarray,
) -> np.ndarray:
    """Compute expected term-by-topic counts from each book's :func:`dirichlet_expectation`, weighted by ``sample_counts``."""
    topic_weights = np.exp(log_theta)
    term_ids = books.term_ids.astype(np.intp)
    normalizers = sum(
        weights.repeat(books.lengths) * column.take(term_ids)
        for weights, column in zip(topic_weights.T, term_topic_weights.T)
    )
    ratios = SparseRows(
        books.lengths, term_ids, books.weights / (normalizers + _EPSILON)
    )
    return (
        ratios.transposed_times(
            topic_weights * sample_counts[:, None], len(term_topic_weights)
        )
        * term_topic_weights
    )


def _update_concentrations(
    batch: SparseRows,
    term_topic_weights: np.ndarray,
    prior: np.ndarray,
    gamma: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Update ``gamma`` in place until enough of the batch converges, and return it with a mask of unconverged books."""
    valid_mask = np.arange(batch.lengths.max()) < batch.lengths[:, None]
    counts = np.zeros(valid_mask.shape)
    term_ids = np.zeros(valid_mask.shape, np.intp)
    counts[valid_mask], term_ids[valid_mask] = batch.weights, batch.term_ids
    batch_term_weights = np.ascontiguousarray(
        term_topic_weights.take(term_ids, axis=0).transpose(0, 2, 1)
    )

    unconverged = np.ones(len(batch), bool)
    while np.count_nonzero(unconverged) > _UNCONVERGED_FRACTION * len(batch):
        topic_weights = np.exp(dirichlet_expectation(gamma))
        ratios = counts / (
            (topic_weights[:, None] @ batch_term_weights)[:, 0] + _EPSILON
        )
        updated_gamma = (
            topic_weights * (batch_term_weights @ ratios[..., None])[..., 0] + prior
        )
        change = np.abs(updated_gamma - gamma).sum(1)
        np.copyto(gamma, updated_gamma, where=unconverged[:, None])
        unconverged &= change > _TOLERANCE * len(prior)
    return gamma, unconverged


def _generate_uniform_samples(seed: int) -> Iterator[float]:
    rng = np.random.RandomState(divmod(seed % 2**64, 2**32))
    while True:
        high, low = (rng.randint(2**32, size=(256, 2), dtype=np.uint32) >> 6).T
        yield from (high / 2**26 + low / 2**52).tolist()


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma as the asymptotic series at ``values + 6`` minus six recurrence terms, combined in pairs."""
    shifted = values + 6
    product = values * (values + 5)
    inverse_square = 1 / (shifted * shifted)
    series = 0.0
    for coefficient in _DIGAMMA_COEFFICIENTS:
        series = (series + coefficient) * inverse_square
    # Match MLlib's digamma, which is too low by up to 3e-9. Otherwise topic proportions differ in the seventh digit.
    series -= (1 / 60) / np.square(
        np.square(np.maximum(values, values - np.floor(values) + 49))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        + series
        - (2 * values + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    )


def _trigamma(values: np.ndarray) -> np.ndarray:
    shifted = values + 50
    series = (
        1 / shifted
        + 1 / (2 * shifted**2)
        + 1 / (6 * shifted**3)
        - 1 / (30 * shifted**5)
    )
    return series + sum(1 / (values + offset) ** 2 for offset in range(50))

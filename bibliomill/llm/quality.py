"""Text quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it completely. Each chunk passes through a
convolution, max pooling and a hidden layer. The hidden activations are then max- and mean-pooled
across chunks and combined into one probability. Individual filters detect noise such as stray
symbols or all-caps text, while a chunk that activates few filters indicates repetition.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.llm.batches import map_texts, lengths_to_offsets, to_utf8_bytes
from bibliomill.llm.training import optimize_adam, sample_labelled_documents, sigmoid
from bibliomill.session import cached

MAX_LABELLED_ROWS = 4_000
MAX_LABELLED_BYTES = 32 << 20
CHUNK_BYTES = 96
CHUNK_STRIDE = 88
FILTER_WIDTH = 3
NUM_FILTERS = 32
NUM_HIDDEN_UNITS = 16
NUM_TRAINING_STEPS = 400

_CHUNKS_PER_BATCH = 32
_TEXTS_PER_CLASS = 8


class QualityModel(NamedTuple):
    """Network weights. ``filters`` is indexed by kernel position, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``quality_score``, the predicted probability of label 1.

    Texts are never truncated. Texts shorter than a chunk are zero-padded, so null and empty texts are
    scored as one all-zero chunk. Scoring needs no shuffle: duplicate rows get the same score, and an
    empty input gives an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks, offsets = _stack_chunks(
            [_split_into_chunks(text_bytes) for text_bytes in to_utf8_bytes(texts)]
        )
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [_convolve(model.filters, batch).max(axis=0) for batch in batches]
        )
        return pa.array(_forward_from_pooled(model, pooled.astype(float), offsets)[-1])

    return docs.withColumn("quality_score", map_texts(text, score_batch, "double"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_labelled_bytes: int = MAX_LABELLED_BYTES,
    steps: int = NUM_TRAINING_STEPS,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train the network on the full texts returned by :func:`sample_labelled_documents`.

    The sample is collected to the driver. It holds at most ``max_labelled_rows`` documents, skipping
    any that would push its size over ``max_labelled_bytes``. Training batches are class-balanced, and
    the output bias is then corrected for the class prior. If either class is missing, every text gets
    the smoothed prior of label 1, which is 0.5 when there are no labels.
    """
    require_positive(max_labelled_bytes=max_labelled_bytes, steps=steps)
    with cached(
        sample_labelled_documents(docs, labels, label, max_labelled_rows, doc_id, text)
    ) as sample:
        skipped_keys, remaining_bytes = [], max_labelled_bytes
        for sample_key, size in sorted(
            sample.select("draw", F.octet_length("text")).collect()
        ):
            if size > remaining_bytes:
                skipped_keys.append(sample_key)
            else:
                remaining_bytes -= size
        examples = (
            sample.filter(~F.col("draw").isin(skipped_keys)).toArrow().sort_by("draw")
        )
    negatives, positives = [], []
    for text_bytes, is_positive in zip(
        to_utf8_bytes(examples["text"]), examples["label"].to_pylist()
    ):
        (positives if is_positive else negatives).append(_split_into_chunks(text_bytes))

    rng = np.random.default_rng(seed)
    model = QualityModel(
        filters=rng.normal(0, 0.3, (FILTER_WIDTH, 256, NUM_FILTERS)).astype(np.float32),
        hidden=rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, NUM_HIDDEN_UNITS)),
        hidden_bias=np.zeros(NUM_HIDDEN_UNITS),
        output=np.zeros(2 * NUM_HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    if positives and negatives:
        # Center the pooled responses so each hidden unit is initially active for about half of the chunks.
        pooled_mean = (
            _convolve(
                model.filters, np.stack([chunks[0] for chunks in positives[:256]])
            )
            .max(axis=0)
            .mean(axis=0)
        )
        model.filters[0] -= pooled_mean
        targets = np.repeat([0.0, 1.0], _TEXTS_PER_CLASS)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = [
                class_texts[index]
                for class_texts in (negatives, positives)
                for index in rng.integers(len(class_texts), size=_TEXTS_PER_CLASS)
            ]
            return _compute_gradients(model, *_stack_chunks(batch), targets)

        optimize_adam(model, compute_batch_gradients, steps, rate=0.02)
    model.output_bias[0] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return model


def _split_into_chunks(text_bytes: bytes) -> np.ndarray:
    """Split a text into overlapping byte chunks, one per row. The last is aligned to the end of the text."""
    windows = sliding_window_view(
        np.frombuffer(text_bytes.ljust(CHUNK_BYTES, b"\0"), np.uint8), CHUNK_BYTES
    )
    return np.concatenate([windows[:-1:CHUNK_STRIDE], windows[-1:]])


def _stack_chunks(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated chunks of all texts and the row offsets that delimit each text."""
    return np.concatenate(texts), lengths_to_offsets([len(chunks) for chunks in texts])


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Compute responses by position, chunk and filter. Multiplying by one-hot bytes reduces to a table lookup."""
    bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
    num_positions = CHUNK_BYTES - len(filters) + 1
    responses = filters[0].take(bytes_by_position[:num_positions], axis=0)
    for shift in range(1, len(filters)):
        responses += filters[shift].take(
            bytes_by_position[shift : shift + num_positions], axis=0
        )
    return responses


def _forward_from_pooled(
    model: QualityModel, pooled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute per-chunk activations, per-text features and per-text probabilities from pooled filter responses."""
    activations = np.maximum(pooled @ model.hidden + model.hidden_bias, 0)
    means = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
    text_features = np.hstack([np.maximum.reduceat(activations, offsets[:-1]), means])
    return (
        activations,
        text_features,
        sigmoid(text_features @ model.output + model.output_bias),
    )


def _compute_gradients(
    model: QualityModel, chunks: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradient of the mean cross-entropy loss with respect to each model parameter."""
    width, _, num_filters = model.filters.shape
    pooled = np.empty((len(chunks), num_filters))
    max_positions = np.empty((len(chunks), num_filters), np.intp)
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
        responses = _convolve(model.filters, chunks[batch_slice])
        pooled[batch_slice], max_positions[batch_slice] = responses.max(
            axis=0
        ), responses.argmax(axis=0)
    activations, text_features, probabilities = _forward_from_pooled(
        model, pooled, offsets
    )

    grad_logits = (probabilities - targets) / len(targets)
    chunk_counts = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(targets)), chunk_counts)
    grad_max, grad_mean = np.split(np.outer(grad_logits, model.output), 2, axis=1)
    is_max = activations == text_features[text_indices, : activations.shape[1]]
    grad_max = grad_max / np.add.reduceat(is_max, offsets[:-1])
    grad_hidden = (activations > 0) * (
        is_max * grad_max[text_indices]
        + (grad_mean / chunk_counts[:, None])[text_indices]
    )
    grad_pooled = grad_hidden @ model.hidden.T

    grad_filters = np.empty(model.filters.shape)
    for shift in range(width):
        flat_indices = np.take_along_axis(chunks, max_positions + shift, axis=1).astype(
            np.intp
        ) * num_filters + np.arange(num_filters)
        grad_filters[shift] = np.bincount(
            flat_indices.ravel(), grad_pooled.ravel(), 256 * num_filters
        ).reshape(256, num_filters)
    return [
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ text_features,
        grad_logits.sum(keepdims=True),
    ]

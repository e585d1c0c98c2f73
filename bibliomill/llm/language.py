"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.llm.batches import (
    Characters,
    decode_texts,
    map_texts,
    to_struct_array,
    iter_text_blocks,
)
from bibliomill.llm.columns import with_struct_fields

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
HASH_BITS = 16
MAX_LANGUAGES = 256

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageIdModel(NamedTuple):
    """Language labels in byte order, their log priors, and a language-by-bucket matrix of ``log P(bucket | language)``."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    hash_bits: int


def fit_language_id_model(
    docs: DataFrame,
    longest_ngram: int = MAX_NGRAM_LENGTH,
    hash_bits: int = HASH_BITS,
    smoothing: float = 0.1,
    max_languages: int = MAX_LANGUAGES,
    text: str = "text",
    lang: str = "lang",
) -> LanguageIdModel:
    """Fit the model on labelled documents that contain at least one letter. Rows are not deduplicated.

    N-gram counts are pre-aggregated, so each task's shuffle output and the model hold at most ``max_languages``
    times ``2 ** hash_bits`` of them for any corpus size. Raises ``ValueError`` if ``max_languages`` is exceeded.
    """
    require_positive(
        longest_ngram=longest_ngram, hash_bits=hash_bits, smoothing=smoothing
    )
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")
    )
    labels = sorted(
        label
        for (label,) in labelled.select("lang")
        .dropna()
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(labels) > max_languages:
        raise ValueError(f"Column {lang} holds more than {max_languages} languages.")
    label_to_index = {label: index for index, label in enumerate(labels)}
    num_buckets = 1 << hash_bits

    # The document count is stored in one extra bucket.
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals_by_label = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for block in iter_text_blocks(batches):
            offsets, buckets, counts = _build_ngram_count_matrix(
                block["text"], longest_ngram, hash_bits
            )
            for label, start, end in zip(
                block["lang"].to_pylist(), offsets, offsets[1:]
            ):
                totals_by_label[label][buckets[start:end]] += counts[start:end]
                totals_by_label[label][num_buckets] += end > start
        for label, totals in totals_by_label.items():
            nonzero = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "number": np.full(len(nonzero), label_to_index[label]),
                    "bucket": nonzero,
                    "count": totals[nonzero],
                }
            )

    partial_counts = labelled.dropna().mapInArrow(
        count_ngrams, "number bigint, bucket bigint, count bigint"
    )
    label_indices, bucket_indices, total_counts = map(
        np.asarray,
        partial_counts.groupBy("number", "bucket").sum("count").toArrow().columns,
    )
    count_matrix = np.zeros((len(labels), num_buckets + 1))
    count_matrix[label_indices, bucket_indices] = total_counts
    observed_indices = np.flatnonzero(count_matrix[:, num_buckets])
    doc_counts = count_matrix[observed_indices, num_buckets]
    smoothed_counts = count_matrix[observed_indices, :num_buckets] + smoothing
    return LanguageIdModel(
        tuple(labels[index] for index in observed_indices),
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        longest_ngram,
        hash_bits,
    )


def identify_language(
    docs: DataFrame, model: LanguageIdModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, its posterior probability ``lang_score``, and ``lang_fit``.

    The posterior is normalized over the trained languages, so it can be 1 for an unseen language.
    Use ``lang_fit`` to detect this: it is the mean log-likelihood ratio per n-gram between the predicted
    language and uniform noise, and is negative if noise explains the text better.

    Scoring is case-insensitive and uses all letters and no other characters. Null texts and texts without
    letters get ``und`` and zero scores, as does every text if the model has no languages. Ties go to
    the first language in byte order. No shuffle is needed, duplicate rows get the same scores, and empty
    input produces empty output.
    """
    if not model.languages:
        return docs.withColumns(
            {
                "lang_pred": F.lit(UNDETERMINED),
                "lang_score": F.lit(0.0),
                "lang_fit": F.lit(0.0),
            }
        )
    languages, log_priors, log_likelihoods, longest_ngram, hash_bits = model
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(log_likelihoods)
    uniform_log_prob = -hash_bits * np.log(2)

    def predict(texts: pa.Array) -> pa.Array:
        offsets, buckets, counts = _build_ngram_count_matrix(
            texts, longest_ngram, hash_bits
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        log_probs = np.column_stack(
            [
                np.add.reduceat(row[buckets] * counts, offsets[non_empty])
                for row in broadcast_weights.value
            ]
        )
        log_joint = log_probs + log_priors
        predictions, (scores, fit_scores) = np.full(
            len(texts), len(languages)
        ), np.zeros((2, len(texts)))
        predictions[non_empty] = log_joint.argmax(axis=1)
        scores[non_empty] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
        fit_scores[non_empty] = (
            log_probs[np.arange(len(non_empty)), predictions[non_empty]]
            / np.add.reduceat(counts, offsets[non_empty])
            - uniform_log_prob
        )
        return to_struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(predictions),
            lang_score=scores,
            lang_fit=fit_scores,
        )

    return with_struct_fields(
        docs,
        map_texts(
            text, predict, "lang_pred string, lang_score double, lang_fit double"
        ),
    )


def _build_ngram_count_matrix(
    texts: pa.Array, longest_ngram: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a text-by-bucket matrix of n-gram counts in CSR format: ``(offsets, buckets, counts)``."""
    codes, starts = Characters.folded(
        decode_texts(texts), lambda char: char.lower()[0] if char.isalpha() else " "
    )
    lengths = np.diff(starts)
    sentinel = len(texts) << hash_bits
    row_keys = (np.arange(len(texts) + 1) << hash_bits).astype(
        np.uint32 if sentinel < 1 << 32 else np.uint64
    )
    char_row_keys = np.repeat(row_keys[:-1], lengths)
    char_row_keys[starts[:-1][lengths == 1]] = sentinel
    cell_keys = np.empty((longest_ngram, len(codes)), row_keys.dtype)
    hashes = np.zeros_like(codes)
    for shift in range(longest_ngram):
        hashes = (hashes + np.roll(codes, -shift)) * _HASH_MULTIPLIER
        np.bitwise_or(char_row_keys, hashes >> (32 - hash_bits), out=cell_keys[shift])
        # Mask positions where a longer n-gram would cross into the next text.
        char_row_keys[np.maximum(starts[1:] - 1 - shift, starts[:-1])] = sentinel
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    offsets = np.searchsorted(cell_keys, row_keys)
    return (
        offsets,
        (cell_keys[: offsets[-1]] & (1 << hash_bits) - 1).astype(np.intp),
        counts[: offsets[-1]],
    )

"""Language-model scores from a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end token, which also
serves as the context of the first word. The root is a unigram model. A longer context becomes a
state only if its next-token distribution diverges from that of its suffix, and each token is
scored by the longest state that matches the preceding tokens.

The tree is a table with one row per hashed n-gram, and grows with the corpus. A row's weight is the
n-gram's log-probability delta relative to the state one word shorter. The deltas telescope to the
longest state's prediction, so scoring reduces to a join followed by a sum.

The fraction of n-grams that are frequent grows with the corpus. Counting and scoring therefore run in
multiple passes, each releasing its shuffle files, to keep disk usage proportional to the corpus size.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bibliomill.errors import require_positive
from bibliomill.llm.batches import (
    lengths_to_offsets,
    to_struct_array,
    iter_text_blocks,
    slice_texts_by_size,
    to_utf8_bytes,
)
from bibliomill.llm.columns import join_annotations, text_key, text_or_empty
from bibliomill.operators.joins import salted_join
from bibliomill.session import materialize

MAX_DEPTH = 3
MIN_COUNT = 8
DISCOUNT = 0.75
HOT_KEY_FRACTION = 1e-6

_END_TOKEN = -1
_PAIRS_PER_TOKEN_PER_PASS = 0.5
_LOW_BYTE_MASKS = np.array([*((1 << 8 * count) - 1 for count in range(8)), -1])
_COUNTING_BLOCK_BYTES = 1 << 22
_FILTER_BITS_PER_KEY = 32
_MAX_FILTER_BITS = 1 << 28
_PARTIAL_SCORE_SCHEMA = "sums struct<tokens: bigint, known: bigint, base: double, gain: double>, rare array<bigint>"


class SuffixTree(NamedTuple):
    """A fitted suffix tree, with its training token count and vocabulary size.

    ``entries`` has columns ``(key, order, count, weight)``. It holds every unigram (order 1) and the
    higher-order n-grams that are states or have an explicit probability in a state.
    """

    entries: DataFrame
    train_tokens: int
    vocabulary_size: int
    depth: int


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_count: int = MIN_COUNT,
    text: str = "text",
) -> SuffixTree:
    """Fit a suffix tree on all of ``docs``, one context length at a time, up to ``max_depth`` words.

    A token's root probability is ``(count + 0.5) / (N + 0.5 * (V + 1))``. A context stores discounted
    probabilities for tokens that follow it at least ``min_count`` times, and backs off to its suffix for
    the rest. It is retained if its count times its Kullback-Leibler divergence from the suffix exceeds
    one nat per stored token plus ``ln N``. Contexts are tested even if their suffix was pruned.

    Null texts are treated as empty, duplicate rows are all counted, and empty input gives a root-only tree.
    """
    require_positive(min_count=min_count)
    texts = docs.select(text_or_empty(text).alias("text"))
    count = F.col("count")
    token_counts = texts.mapInArrow(_count_tokens, "key bigint, count bigint")
    vocabulary = _materialize_and_release_shuffles(
        token_counts.groupBy("key").agg(F.sum(count).alias("count"))
    )
    train_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum(count), F.lit(0)), F.count("*")
    ).first()

    def to_entries(df: DataFrame, order: int, *columns: Column | str) -> DataFrame:
        return df.select(F.lit(order), *columns).toDF("order", "key", "count", "weight")

    entry_dfs = [to_entries(vocabulary, 1, "key", count, F.lit(0.0))]
    depth = 0
    lower_order = vocabulary.where(count >= min_count).withColumn(
        "share", (count + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
    )
    while depth < max_depth and (
        occurrences := lower_order.agg(F.sum(count)).first()[0]
    ):
        depth += 1
        num_passes = math.ceil(occurrences / train_tokens / _PAIRS_PER_TOKEN_PER_PASS)
        ngrams = _add_ngram_probabilities(
            _find_frequent_ngrams(texts, lower_order, depth, min_count, num_passes),
            lower_order,
        )
        states = _materialize_and_release_shuffles(
            _prune_contexts(ngrams, train_tokens)
        )
        with_backoff = salted_join(
            ngrams, states.select("context", "backoff"), ["context"], "left"
        )
        ngram_prob, suffix_prob, backoff = map(F.col, ("own", "inherited", "backoff"))
        lower_order = _materialize_and_release_shuffles(
            with_backoff.select(
                "key",
                count,
                F.when(backoff.isNull(), suffix_prob)
                .otherwise(ngram_prob)
                .alias("share"),
                (F.log10(ngram_prob / suffix_prob) - backoff).alias("weight"),
            )
        )
        entry_dfs.append(to_entries(states, depth, "context", "total", backoff))
        entry_dfs.append(
            to_entries(lower_order.dropna(), depth + 1, "key", count, "weight")
        )
    entries_by_key = reduce(DataFrame.union, entry_dfs).groupBy("key")
    merged = entries_by_key.agg(
        F.min("order").alias("order"),
        F.max(count).alias("count"),
        F.sum("weight").alias("weight"),
    )
    return SuffixTree(
        _materialize_and_release_shuffles(merged), train_tokens, vocab_size, depth
    )


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    hot_key_fraction: float = HOT_KEY_FRACTION,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``lm_score``, replacing columns of those names.

    The scores are the log10 probability of the whole text under the unigram model and under the full tree.
    A token is known if it is in the training vocabulary. A null or empty text is scored as one end token.
    Duplicate rows are preserved and get the same scores, and empty input gives empty output.

    Entries whose count is at least ``hot_key_fraction`` of the training tokens are broadcast and summed
    map-side; there are at most ``1 / hot_key_fraction`` per n-gram order. Only the remaining keys go
    through a shuffle join, which avoids skew. The threshold does not affect the scores.
    """
    require_positive(hot_share=hot_key_fraction)
    texts = docs.select(text_key(text).alias("key"), F.col(text).alias("text"))
    num_passes = tree.depth + 1
    partial_cols = F.col("key").alias("text"), _compute_partial_score(
        "text", tree, hot_key_fraction
    ).alias("partial")
    partial_dfs = (
        texts.where(F.pmod("key.bytes", F.lit(num_passes)) == pass_id).select(
            *partial_cols
        )
        for pass_id in range(num_passes)
    )
    scores = reduce(DataFrame.union, (_finalize_scores(df, tree) for df in partial_dfs))
    return join_annotations(
        docs,
        text_key(text),
        scores,
        lambda matched: {name: matched[name] for name in scores.columns[1:]},
    )


def _finalize_scores(partial_scores: DataFrame, tree: SuffixTree) -> DataFrame:
    """Complete partial scores by joining their rare keys to the tree, returning one row per text ``key``."""
    rare_keys = partial_scores.select(
        "text.*",
        "partial.sums",
        F.posexplode_outer("partial.rare").alias("place", "key"),
    )
    sums = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("sums"))
    # A text without rare keys gets a non-matching join key, so its partial sums still pass through the join.
    lookups = rare_keys.select(
        "digest", "bytes", sums.alias("sums"), F.coalesce("key", "digest").alias("key")
    )
    is_unigram = F.col("order") == 1

    def sum_per_copy(field: str, lookup_value: Column) -> Column:
        return F.sum(
            F.zeroifnull(F.col("sums")[field]) + F.zeroifnull(lookup_value)
        ) / F.count("sums")

    oov_log_prob = -math.log10(2 * tree.train_tokens + tree.vocabulary_size + 1)
    base_score = (
        sum_per_copy("base", F.when(is_unigram, F.log10(2 * F.col("count") + 1)))
        + F.max("sums.tokens") * oov_log_prob
    )
    scores = (
        lookups.join(tree.entries.hint("shuffle_hash"), "key", "left")
        .groupBy("digest", "bytes")
        .agg(
            F.max("sums.tokens").alias("n_tokens"),
            sum_per_copy("known", is_unigram.cast("int"))
            .cast("bigint")
            .alias("n_known"),
            base_score.alias("base_score"),
            (base_score + sum_per_copy("gain", F.col("weight"))).alias("lm_score"),
        )
    )
    return _materialize_and_release_shuffles(
        scores.select(F.struct("digest", "bytes").alias("key"), *scores.columns[2:])
    )


def _find_frequent_ngrams(
    texts: DataFrame,
    lower_order: DataFrame,
    depth: int,
    min_count: int,
    num_passes: int,
) -> DataFrame:
    """Return ``(context, suffix, count)`` for the frequent n-grams of ``depth + 1`` tokens.

    An n-gram is identified by its leading and trailing (n - 1)-grams. It can only be frequent if both
    are, so a Bloom filter built from ``lower_order`` drops most other n-grams before the shuffle.
    """
    bloom_filter = _build_bloom_filter(lower_order)

    def run_counting_pass(pass_id: int) -> DataFrame:
        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, _COUNTING_BLOCK_BYTES):
                candidates = [
                    find_candidates(block["text"][chunk])
                    for chunk in slice_texts_by_size(block["text"])
                ]
                contexts, suffixes, keys = np.hstack(candidates)
                sort_order = np.argsort(keys)
                group_starts = np.flatnonzero(
                    np.diff(keys[sort_order], prepend=keys[sort_order[:1]] - 1)
                )
                counts = np.diff(group_starts, append=len(sort_order))
                indices = sort_order[group_starts]
                yield pa.record_batch(
                    {
                        "context": contexts[indices],
                        "suffix": suffixes[indices],
                        "count": counts,
                    }
                )

        def find_candidates(block: pa.Array) -> np.ndarray:
            keys, row_ids = _hash_tokens(block)
            for _ in range(depth - 1):
                keys = _hash_ngram(keys[:-1], keys[1:])
            in_filter = _might_contain(bloom_filter.value, keys)
            ngram_keys = _hash_ngram(keys[:-1], keys[1:])
            indices = np.flatnonzero(
                in_filter[:-1] & in_filter[1:] & (row_ids[:-depth] == row_ids[depth:])
            )
            indices = indices[ngram_keys[indices] % num_passes == pass_id]
            return np.stack([keys[indices], keys[indices + 1], ngram_keys[indices]])

        # Counts are pre-aggregated per block and most pairs are unique, so a partial aggregate would only spill.
        block_counts = texts.mapInArrow(
            count_pairs, "context bigint, suffix bigint, count bigint"
        )
        ngrams = (
            block_counts.repartition("context", "suffix")
            .groupBy("context", "suffix")
            .agg(F.sum("count").alias("count"))
        )
        return _materialize_and_release_shuffles(
            ngrams.where(F.col("count") >= min_count)
        )

    return reduce(DataFrame.union, map(run_counting_pass, range(num_passes)))


def _add_ngram_probabilities(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add each n-gram's ``key``, context count (``total``), probability (``own``) and suffix probability (``inherited``)."""

    def compute_key(context: pa.Array, suffix: pa.Array) -> pa.Array:
        return pa.array(_hash_ngram(context.to_numpy(), suffix.to_numpy()))

    contexts = lower_order.select(
        F.col("key").alias("context"), F.col("count").alias("total")
    )
    suffixes = lower_order.select(
        F.col("key").alias("suffix"), F.col("share").alias("inherited")
    )
    joined = salted_join(
        _materialize_and_release_shuffles(salted_join(ngrams, contexts, ["context"])),
        suffixes,
        ["suffix"],
    )
    key = F.arrow_udf(compute_key, "bigint")("context", "suffix")
    ngram_prob = (F.col("count") - DISCOUNT) / F.col("total")
    return _materialize_and_release_shuffles(
        joined.withColumns({"key": key, "own": ngram_prob}).drop("suffix")
    )


def _prune_contexts(ngrams: DataFrame, train_tokens: int) -> DataFrame:
    """Return ``(context, total, backoff)`` for the contexts that pass the divergence test.

    ``backoff`` is the log10 factor applied to the suffix probability of any token not stored for the context.
    """
    total = F.col("total")

    def compute_kl_term(count: Column, expected_prob: Column) -> Column:
        return F.when(
            count > 0, count * F.log(count / (total * expected_prob))
        ).otherwise(0.0)

    residual_count = total - F.sum("count")
    residual_prob = F.greatest(1 - F.sum("inherited"), F.lit(1e-15))
    gain = F.sum(compute_kl_term(F.col("count"), F.col("inherited"))) + compute_kl_term(
        residual_count, residual_prob
    )
    backoff_mass = (residual_count + DISCOUNT * F.count("*")) / total
    context_stats = ngrams.groupBy("context", "total").agg(
        (gain > F.count("*") + math.log(train_tokens)).alias("diverges"),
        F.log10(backoff_mass / residual_prob).alias("backoff"),
    )
    return context_stats.where("diverges").drop("diverges")


def _compute_partial_score(
    text: str, tree: SuffixTree, hot_key_fraction: float
) -> Column:
    """Return a struct of each text's partial sums over the hot entries and the rare keys left to look up."""
    entries = tree.entries
    unigram_count = F.when(F.col("order") == 1, F.col("count")).otherwise(0)
    hot_entries = entries.where(F.col("count") >= hot_key_fraction * tree.train_tokens)
    hot_table = hot_entries.select(
        "key", F.log10(2 * unigram_count + 1).alias("base"), "weight"
    ).toArrow()
    hot_broadcast = entries.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in hot_table.columns]
    )
    bloom_filter = _build_bloom_filter(entries.where(F.col("order") > 1))
    depth = tree.depth

    def score_block(hot_index: pd.Index, texts: pa.Array) -> pa.Array:
        keys, row_ids = _hash_tokens(texts)
        indices = np.flatnonzero(row_ids[:-1] == row_ids[1:]) + 1
        lookup_keys = [keys[indices]]
        lookup_rows = [row_ids[indices]]
        for context_len in range(1, depth + 1):
            keys = _hash_ngram(keys[:-1], keys[1:])
            indices = np.flatnonzero(
                _might_contain(bloom_filter.value, keys)
                & (row_ids[:-context_len] == row_ids[context_len:])
            )
            lookup_keys.append(keys[indices])
            lookup_rows.append(row_ids[indices])
        lookup_keys = np.concatenate(lookup_keys)
        lookup_rows = np.concatenate(lookup_rows)
        num_texts = len(texts)
        positions = hot_index.get_indexer(lookup_keys)
        hits = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(positions < 0)
        base, gain = (values[positions[hits]] for values in hot_broadcast.value[1:])
        sums = to_struct_array(
            tokens=np.bincount(row_ids) - 1,
            known=np.bincount(lookup_rows[hits[base > 0]], minlength=num_texts),
            base=np.bincount(lookup_rows[hits], base, num_texts).astype(float),
            gain=np.bincount(lookup_rows[hits], gain, num_texts).astype(float),
        )
        misses = misses[np.argsort(lookup_rows[misses], kind="stable")]
        offsets = lengths_to_offsets(
            np.bincount(lookup_rows[misses], minlength=num_texts)
        )
        return to_struct_array(
            sums=sums, rare=pa.ListArray.from_arrays(offsets, lookup_keys[misses])
        )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hot_index = pd.Index(hot_broadcast.value[0])
        for texts in batches:
            yield pa.concat_arrays(
                [
                    score_block(hot_index, texts[chunk])
                    for chunk in slice_texts_by_size(texts)
                ]
            )

    return F.arrow_udf(score_batches, _PARTIAL_SCORE_SCHEMA).asNondeterministic()(
        text_or_empty(text)
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and their row indices, with an end token before and after each text.

    Words of up to 16 bytes use a vectorized hash of their length and two 64-bit loads.
    """
    encoded_texts = to_utf8_bytes(texts)
    buffer = b" ".join([b"", *encoded_texts, b" " * 16]).lower()
    codes = np.frombuffer(buffer, np.uint8)
    boundaries = (
        np.flatnonzero(
            np.diff((codes == ord(" ")) | (codes - ord("\t") <= ord("\r") - ord("\t")))
        )
        + 1
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    int64_view = np.ndarray(len(buffer) - 7, "<i8", buffer, strides=(1,))
    hashes = lengths
    for offset in (0, 8):
        hashes = _hash_ngram(
            hashes,
            int64_view[starts + offset]
            & _LOW_BYTE_MASKS.take(lengths - offset, mode="clip"),
        )
    long_indices = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_indices].tolist(), lengths[long_indices].tolist())
    hashes.view(np.uint64)[long_indices] = [
        xxh64_intdigest(buffer[start : start + length]) for start, length in spans
    ]

    word_counts = np.diff(
        np.searchsorted(
            starts, lengths_to_offsets([len(encoded) + 1 for encoded in encoded_texts])
        )
    )
    keys = np.full(len(hashes) + 2 * len(texts), _END_TOKEN)
    keys[
        np.arange(len(hashes)) + np.repeat(np.arange(1, 2 * len(texts), 2), word_counts)
    ] = hashes
    return keys, np.repeat(np.arange(len(texts)), word_counts + 2)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _COUNTING_BLOCK_BYTES):
        token_hashes = [
            _hash_tokens(block["text"][chunk])[0]
            for chunk in slice_texts_by_size(block["text"])
        ]
        keys, counts = np.unique(np.concatenate(token_hashes), return_counts=True)
        counts[keys == _END_TOKEN] = len(block)
        yield pa.record_batch({"key": keys, "count": counts})


def _hash_ngram(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute an n-gram's key by mixing the keys of its leading and trailing (n - 1)-grams with SplitMix64."""
    mixed = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(
        np.uint64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return (mixed ^ mixed >> 31).view(np.int64)


def _build_bloom_filter(df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter on ``key``, capped at 32 MiB. Saturation only affects performance."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_KEY * (df.count() + 2)).bit_length(), _MAX_FILTER_BITS
    )
    hashes = df.select(F.explode(F.array("key", F.shiftright("key", 32))).alias("half"))
    position = F.col("half").bitwiseAND(num_bits - 1) + 1
    bitmaps = hashes.groupBy(F.bitmap_bucket_number(position)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position))
    )
    bits = np.zeros(num_bits // 8, np.uint8)
    for bucket, bitmap in bitmaps.collect():
        bits[(bucket - 1) * len(bitmap) : bucket * len(bitmap)] = np.frombuffer(
            bitmap[: len(bits)], np.uint8
        )
    return df.sparkSession.sparkContext.broadcast(bits)


def _might_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that may be in the Bloom filter."""

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        return (
            bits.take(hashes >> 3 & len(bits) - 1) >> (hashes.astype(np.uint8) & 7) & 1
        ).view(bool)

    mask = is_bit_set(keys)
    mask[mask] = is_bit_set(keys[mask] >> 32)
    return mask


def _materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its large upstream shuffle files before the next shuffle starts."""
    materialized = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized

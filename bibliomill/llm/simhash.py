"""SimHash near-duplicate detection with pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

If two fingerprints differ in at most ``d`` bits and are split into ``d + k`` blocks, at least ``k``
blocks match exactly. Distinct fingerprints are bucketed by every combination of ``k`` blocks, and
Hamming distances are verified within each bucket. Oversized buckets are split the same way on the
remaining bits, which bounds the group size per task without losing any matches.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bibliomill.errors import require_positive
from bibliomill.llm.batches import (
    tokenize_ascii,
    map_texts,
    lengths_to_offsets,
    slice_rows_by_size,
)
from bibliomill.llm.columns import document_key, unique_column_name
from bibliomill.operators.components import component_roots
from bibliomill.operators.joins import salted_join
from bibliomill.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 1024

_HASH_SEED = 42
_SHARED_BLOCKS = 3
_MEMBERS_PER_BATCH = 1 << 13


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint, setting each bit that is set in over half of its XXH64 shingle hashes.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle. Null texts and texts without words hash to 0.
    """
    require_positive(shingle_words=shingle_words)
    return map_texts(
        text, lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the lowest
    id in the connected component, and is null only if all of its ids are null. Null and empty texts
    are grouped together, long texts are hashed in full, and other columns are ignored. An empty input
    gives an empty result. ``max_bucket`` does not affect the result.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words, doc_id, text)
    members, groups = _cluster_fingerprints(fingerprints, max_distance, max_bucket)
    labels = salted_join(members.drop("first"), materialize(groups), ["group"])
    labelled = salted_join(fingerprints, labels, ["fingerprint"])
    return labelled.select(
        F.col("key.id").alias(doc_id),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by hashes of the row values.
    Exact duplicates collapse to one row, as do all null or wordless texts. An empty input stays empty.
    """
    _, groups = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words, doc_id, text),
        max_distance,
        max_bucket,
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    tiebreaker = F.xxhash64(F.struct("*").dropFields(text).cast("string"))
    # Spark also applies the per-key limit before the shuffle, so heavily duplicated rows don't create a hot key.
    deduplicated = (
        docs.withColumn(key_col, document_key(doc_id, text))
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(rank_col) == 1)
    )
    return deduplicated.join(
        groups.select(F.col("first").alias(key_col)).hint("merge"), key_col, "left_semi"
    ).drop(key_col, rank_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges that give the same connected components as the full set of near-duplicate pairs.

    Expects distinct ``fingerprint`` values. Each bucket yields a spanning forest, so it contributes
    fewer edges than it has members.
    """
    if max_distance < 0 or max_bucket < 1 << max_distance:
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** max_distance."
        )
    pending, masks, edges = (
        fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        refinements_json = F.lit(
            json.dumps({mask: _refine_mask(mask, max_distance) for mask in masks})
        )
        refined_masks = F.from_json(refinements_json, "map<string, array<bigint>>")[
            F.col("mask").cast("string")
        ]
        bucketed = pending.withColumn("mask", F.explode(refined_masks)).withColumn(
            "blocks", F.expr("fingerprint & mask")
        )
        bucket_sizes = materialize(
            bucketed.groupBy("mask", "blocks").count().filter(F.col("count") > 1)
        )
        candidates = materialize(
            salted_join(bucketed, bucket_sizes, ["mask", "blocks"])
        )
        is_oversized = F.col("count") > max_bucket
        buckets = (
            candidates.filter(~is_oversized)
            .groupBy("mask", "blocks")
            .agg(F.collect_set("fingerprint").alias("members"))
        )
        edges.append(
            buckets.mapInArrow(
                lambda batches: _build_spanning_forests(batches, max_distance),
                "one bigint, other bigint",
            )
        )
        masks = bucket_sizes.filter(is_oversized).agg(F.collect_set("mask")).first()[0]
        pending = (
            candidates.filter(is_oversized).select("fingerprint", "mask").distinct()
        )
    return reduce(DataFrame.union, edges)


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    key = document_key(doc_id, text).alias("key")
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    return materialize(docs.select(key, fingerprint))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(fingerprint, first, group)`` per distinct fingerprint and ``(group, first)`` per group.

    ``first`` is the lowest document key for that fingerprint or group.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = component_roots(
        find_near_duplicate_edges(distinct, max_distance, max_bucket)
    ).toDF("fingerprint", "group")
    with_roots = distinct.join(roots.hint("merge"), "fingerprint", "left")
    members = materialize(
        with_roots.withColumn("group", F.coalesce("group", "fingerprint"))
    )
    return members, members.groupBy("group").agg(F.min("first").alias("first"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_rows = tokenize_ascii(texts)
    joined_bytes = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    row_offsets = lengths_to_offsets(np.bincount(word_rows, minlength=len(texts)))
    positions = np.arange(len(words))
    row_ends = row_offsets[word_rows + 1]
    shingle_starts = np.flatnonzero(
        (positions + shingle_words <= row_ends) | (positions == row_offsets[word_rows])
    )
    spans = zip(
        byte_offsets[shingle_starts].tolist(),
        (
            byte_offsets[
                np.minimum(shingle_starts + shingle_words, row_ends[shingle_starts])
            ]
            - 1
        ).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(joined_bytes[start:end], _HASH_SEED) for start, end in spans],
        "<u8",
    )

    # A histogram of byte values gives the counts for all eight bits at once.
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    shingle_rows = word_rows[shingle_starts]
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(shingle_rows * 256 + values, minlength=len(texts) * 256)
        for values in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ bits for histogram in histograms]
    )
    majority = 2 * bit_counts > np.bincount(shingle_rows, minlength=len(texts))[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return refined signed masks such that near duplicates matching under ``mask`` match under at least one."""
    unmasked_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    num_blocks = min(len(unmasked_bits), max_distance + _SHARED_BLOCKS)
    blocks = [sum(unmasked_bits[start::num_blocks]) for start in range(num_blocks)]
    return [
        mask | sum(shared_blocks)
        for shared_blocks in combinations(blocks, max(num_blocks - max_distance, 0))
    ]


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances within buckets and connect each member to the lowest one in its component."""
    for batch in batches:
        bucket_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for row_slice in slice_rows_by_size(bucket_sizes, _MEMBERS_PER_BATCH):
            members = batch["members"][row_slice].flatten().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            bucket_ends = np.repeat(
                np.cumsum(bucket_sizes[row_slice]), bucket_sizes[row_slice]
            )
            positions = np.arange(len(members))
            matched_pairs = []
            for offset in range(1, bucket_sizes[row_slice].max() + 1):
                positions = positions[positions + offset < bucket_ends[positions]]
                differing_bits = (
                    members[positions] ^ members[positions + offset]
                ).view(np.uint64)
                match_positions = positions[
                    np.bitwise_count(differing_bits) <= max_distance
                ]
                matched_pairs.append(
                    node_indices[np.stack([match_positions, match_positions + offset])]
                )
            pairs = np.hstack(matched_pairs)
            roots = np.arange(len(nodes))
            while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
                np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                pairs = roots[pairs]
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
            )

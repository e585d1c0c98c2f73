"""Test SimHash fingerprints against a pure Python reference, and pigeonhole blocking against all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bibliomill.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from bibliomill.operators.components import component_roots
from bibliomill.session import create_small_dataframe
from tests.llm.corpus import ascii_words, generate_text, create_texts_df
from tests.support import assert_same_rows


def plain_simhash(text, size=3):
    words = ascii_words(text)
    shingle_starts = range(max(len(words) - size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + size]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_component_labels(fingerprints, labels, max_distance=2):
    fingerprints, labels = np.array(
        [value % 2**64 for value in fingerprints], np.uint64
    ), np.array(labels)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(spark, size):
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "a  B",
        "a b c",
        "ÄB c d\x1ce f g",
        "x x x x y",
        generate_text(0, 3000, "cc"),
    ]
    actual = (
        create_texts_df(spark, texts)
        .coalesce(1)
        .select(simhash("text", size))
        .collect()
    )
    assert [value % 2**64 for (value,) in actual] == [
        plain_simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 1), (2, 1024), (2, 16), (3, 1024)]
)
def test_oversized_buckets_preserve_connected_components(
    spark, as_on_a_cluster, max_distance, max_bucket
):
    rng, fingerprints = random.Random(max_bucket), set()
    for cluster_size, num_variable_bits in [(300, 13), (150, 64), *[(4, 64)] * 30]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(7)))
            for _ in range(cluster_size)
        }
    fingerprints = sorted(value - 2**63 for value in fingerprints)

    edges = find_near_duplicate_edges(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        max_distance,
        max_bucket,
    )
    roots = dict(component_roots(edges).collect())

    assert [
        roots.get(value, value) for value in fingerprints
    ] == expected_component_labels(fingerprints, fingerprints, max_distance)


def test_deduplication_keeps_one_document_per_group(spark):
    texts = [
        f"{generate_text(i % 5, 1500)} {generate_text(-i, i % 3)}" for i in range(40)
    ]
    fingerprints = list(map(plain_simhash, texts))
    components = expected_component_labels(fingerprints, range(40))
    docs = create_texts_df(spark, texts).repartition(3)

    assert len(set(components)) < len(set(fingerprints))
    assert_same_rows(
        near_duplicate_groups(docs).drop("fingerprint").collect(), enumerate(components)
    )
    assert_same_rows(
        drop_near_duplicates(docs).collect(),
        [(doc_id, texts[doc_id]) for doc_id in set(components)],
    )

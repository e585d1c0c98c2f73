"""Test vector approximation file (VA-file) search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bibliomill.llm import vector_search
from bibliomill.llm.vector_search import (
    build_approximation_file,
    quantize,
    top_k_search,
)
from bibliomill.session import create_small_dataframe
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in {(vec_id, tuple(vector)) for vec_id, vector in queries}:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_quantize(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    actual = (
        create_small_dataframe(spark, zip(vectors), "vector array<float>")
        .select(quantize("vector"))
        .collect()
    )
    assert [vector for (vector,) in actual] == [[512, -1], [], *[None] * 5]


@pytest.mark.parametrize(
    "cell_bits, spread, tile",
    [(8, 999, 10**6), (1, 999, 1500), (3, 1, 1500), (4, 10**9, 10**6)],
)
def test_results_are_exact_for_any_grid_and_tile_size(
    spark, as_on_a_cluster, cell_bits, spread, tile
):
    rng = random.Random(cell_bits)
    vectors = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(200)]
    rows = list(zip(rng.sample(range(1000), 300), vectors + [vectors[0]] * 100))
    pages = build_approximation_file(
        create_small_dataframe(spark, rows, VECTOR_SCHEMA),
        cell_bits,
        page_components=120,
    )
    queries = create_small_dataframe(spark, rows[::9], VECTOR_SCHEMA)
    actual = top_k_search(
        pages, queries, shard_bytes=2 * tile, block_components=tile // 8
    )
    assert_same_rows(actual.collect(), brute_force_top_k(rows, rows[::9], 10))


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-1, 0]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 7]),
        (5, [1, 1, 1]),
    ]
    vectors = create_small_dataframe(
        spark, [*valid_rows, (None, [9, 9]), (6, None), (7, [9, None])], VECTOR_SCHEMA
    )
    vectors = vectors.withColumns(
        {name: F.lit("clash") for name in ("id", "page", "tile", "rank", "score")}
    )
    pages = build_approximation_file(vectors)

    assert_same_rows(
        top_k_search(pages, vectors).collect(),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )
    assert top_k_search(
        pages, vectors.filter("vec_id = 4"), k=1, exclude_own=False
    ).collect() == [(4, 1, 4, 49)]
    assert top_k_search(pages, vectors.limit(0)).collect() == []
    assert (
        top_k_search(build_approximation_file(vectors.limit(0)), vectors).collect()
        == []
    )


def test_search_prunes_candidates_and_reads_in_lower_bound_order():
    read_indices = []

    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            read_indices.extend(indices)
            return np.asarray(self)[indices]

    exact_vectors = np.random.default_rng(0).permutation(1000)[:, None]
    lower_bounds = -(exact_vectors[:, 0] // 16 * 16 + 15.0)
    search = vector_search._TopKSearch(np.array([1]), 3, None)
    search.visit(
        np.arange(1000),
        exact_vectors.view(ReadTrackingArray),
        search.vector,
        lower_bounds,
        15,
    )

    assert search.distances.tolist() == [-999, -998, -997]
    assert len(read_indices) < 16 and (np.diff(lower_bounds[read_indices]) >= 0).all()

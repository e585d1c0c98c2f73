"""Tests comparing the optimized influence graph operators with a dense adjacency matrix."""

import random

import numpy as np
import pytest

from bibliomill.errors import UnknownTargetError
from bibliomill.operators import centrality, degrees, reachability
from bibliomill.operators.catalog import parse_catalog
from bibliomill.operators.components import component_roots
from bibliomill.operators.influence import (
    author_activity,
    influence_edges,
    network_size,
)
from bibliomill.plans import influence, influence_sql, inputs
from bibliomill.session import create_small_dataframe
from tests.brute_force import edge_matrix, read_visible_uploads, read_author_years
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.work import collect_stage_metrics

SAMPLE_AUTHOR_YEARS = [
    ("Ann", 2000),
    ("Ann", 2004),
    ("Bob", 2002),
    ("Cy", 2005),
    ("Di", 2005),
    ("Ed", 2011),
]


def create_activity_df(spark, author_years):
    return author_activity(
        spark.createDataFrame(list(author_years), "author string, release_year int")
    )


def random_pairs(seed, num_authors, num_years):
    rng = random.Random(seed)
    return {
        (f"w{author}", rng.randrange(num_years))
        for author in range(num_authors)
        for _ in range(rng.choice([1, 1, 2, 3]))
    }


def expected_pagerank(author_years, iterations):
    authors, edges = edge_matrix(author_years)
    in_degrees = edges.sum(0)
    scores = np.full(len(authors), 1 / len(authors))
    transition_matrix = np.where(
        in_degrees > 0, edges / np.maximum(in_degrees, 1), 1 / len(authors)
    )
    for _ in range(iterations):
        scores = 0.15 / len(authors) + 0.85 * transition_matrix @ scores
    return list(zip(authors, scores))


def expected_hits_scores(author_years, iterations):
    authors, edges = edge_matrix(author_years)
    hubs = np.ones(len(authors))
    for _ in range(iterations):
        authorities = edges.T @ hubs / (edges.T @ hubs).sum()
        hubs = edges @ authorities / (edges @ authorities).sum()
    return [
        row
        for row, degree in zip(
            zip(authors, hubs, authorities), edges.sum(0) + edges.sum(1)
        )
        if degree
    ]


def test_small_network_matches_known_values(spark):
    activity = create_activity_df(
        spark,
        [*SAMPLE_AUTHOR_YEARS, ("Ann", 2000), ("", 2001), (None, 2001), ("Flo", None)],
    )
    assert collect_sorted_rows(activity) == SAMPLE_AUTHOR_YEARS
    assert influence_edges(activity).count() == 8
    expected = [("Ann", 3, 1, 1), ("Bob", 3, 1, 1), ("Cy", 0, 2, 0), ("Di", 0, 2, 0)]
    assert collect_sorted_rows(degrees.author_degrees(activity)) == expected
    assert collect_sorted_rows(reachability.hops_from(activity, "Bob", window=2)) == [
        ("Ann", 1),
        ("Bob", 0),
        ("Cy", 2),
        ("Di", 2),
        ("Ed", None),
    ]


def test_rejects_invalid_arguments(spark):
    with pytest.raises(UnknownTargetError, match="Nobody"):
        reachability.hops_from(create_activity_df(spark, SAMPLE_AUTHOR_YEARS), "Nobody")
    with pytest.raises(ValueError, match="window"):
        degrees.author_degrees(create_activity_df(spark, SAMPLE_AUTHOR_YEARS), window=0)


def test_tiled_edges_with_custom_window(spark, odd_dir):
    edges = influence_edges(inputs.book_activity(spark, odd_dir), window=2, tile_rows=1)
    assert_matches_sql(
        edges, influence_sql.edges(influence_sql.AUTHOR_YEARS, 2), odd_dir
    )


@pytest.mark.parametrize("authors", [70, 140])
def test_shuffled_rows_per_task_are_bounded_with_skewed_years(spark, authors):
    names = [f"w{i}" for i in range(authors)]
    activity = create_activity_df(
        spark, [(name, year) for name in names for year in (2000, 2005)]
    )
    metrics = collect_stage_metrics(
        spark, lambda: collect_sorted_rows(influence_edges(activity, tile_rows=2))
    )

    assert_same_rows(
        metrics.result,
        [(src, dst, 2000, 2005) for src in names for dst in names if src != dst],
    )
    assert metrics.shuffled_rows_per_task < 1200


@pytest.mark.parametrize("window, broadcast_bitmaps", [(1, 10**6), (7, 0)])
def test_degrees_with_many_authors_and_one_skewed_year(
    spark, window, broadcast_bitmaps
):
    author_years = random_pairs(window, 3000, 150) | {
        (f"crowd{i}", 75) for i in range(1500)
    }
    authors, edges = edge_matrix(author_years, window)
    has_edge = edges > 0
    expected = zip(
        authors,
        has_edge.sum(1).tolist(),
        has_edge.sum(0).tolist(),
        (has_edge & has_edge.T).sum(1).tolist(),
    )
    actual = degrees.author_degrees(
        create_activity_df(spark, author_years),
        window,
        broadcast_bitmaps=broadcast_bitmaps,
    )
    assert_same_rows(actual.collect(), [row for row in expected if any(row[1:])])


def test_pagerank(spark, any_dir):
    assert_same_rows(
        influence.author_pagerank(spark, any_dir).collect(),
        expected_pagerank(read_author_years(any_dir), 20),
    )


def test_hubs_and_authorities(spark, any_dir):
    actual = influence.author_hubs_authorities(spark, any_dir)
    assert_same_rows(
        actual.collect(), expected_hits_scores(read_author_years(any_dir), 20)
    )


def test_pagerank_when_years_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(centrality, "BROADCAST_ROWS", 0)
    author_years = random_pairs(2, 30, 120)
    actual = centrality.pagerank(create_activity_df(spark, author_years), iterations=3)
    assert_same_rows(actual.collect(), expected_pagerank(author_years, 3))


def test_connected_components_of_chain_star_and_pairs(spark, as_on_a_cluster):
    nodes = random.Random(1).sample(range(10**6), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    paired_nodes = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((node, max(star)) for node in star),
        *zip(paired_nodes[::2], paired_nodes[1::2]),
    ]
    components = [chain, star, *zip(paired_nodes[::2], paired_nodes[1::2])]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        component_roots(
            create_small_dataframe(spark, edges * 2, "a bigint, b bigint")
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("authors, years", [(300, 900), (5, 1)])
def test_network_size(spark, authors, years):
    author_years = random_pairs(3, authors, years)
    _, edges = edge_matrix(author_years)
    expected = (
        authors,
        len(author_years),
        edges.sum(),
        (edges.sum(0) + edges.sum(1) == 0).sum(),
    )
    assert network_size(create_activity_df(spark, author_years)).collect() == [expected]


def test_network_report_from_folder(spark, any_dir):
    texts = [
        (name, content.decode(errors="replace"))
        for name, content in read_visible_uploads(any_dir, ".txt").items()
    ]
    headers = parse_catalog(
        create_small_dataframe(spark, texts, "file_path string, text string")
    ).collect()
    valid_pairs = [
        (row.author, row.release_year)
        for row in headers
        if row.author and row.release_year is not None
    ]
    names, edges = edge_matrix(set(valid_pairs))
    expected = (
        len(texts),
        len(valid_pairs),
        len(names),
        len(set(valid_pairs)),
        edges.sum(),
        ((edges + edges.T).sum(0) == 0).sum(),
    )
    assert influence.influence_network_report(spark, any_dir).collect() == [expected]


@pytest.mark.parametrize("authors, years", [(300, 2500), (300, 900), (12, 70)])
def test_reachability_matches_floyd_warshall(spark, authors, years):
    author_years = random_pairs(years, authors, years)
    names, edges = edge_matrix(author_years, window=2)
    hops = np.where(np.eye(len(names)), 0, np.where(edges > 0, 1, np.inf))
    undirected = np.minimum(hops, hops.T)
    for matrix in (hops, undirected):
        for via in range(len(names)):
            np.minimum(matrix, matrix[:, via, None] + matrix[via], out=matrix)

    def expected_components(distances):
        same_component = np.isfinite(distances + distances.T)
        return [
            (name, names[row.argmax()], int(row.sum()))
            for name, row in zip(names, same_component)
        ]

    activity = create_activity_df(spark, author_years)
    options = {"window": 2}
    source_index = np.isfinite(hops).sum(1).argmax()
    assert_same_rows(
        reachability.find_strongly_connected_authors(activity, **options).collect(),
        expected_components(hops),
    )
    assert_same_rows(
        [
            row[:3]
            for row in reachability.find_connected_authors(
                activity, **options
            ).collect()
        ],
        expected_components(undirected),
    )
    assert_same_rows(
        reachability.hops_from(activity, names[source_index], **options).collect(),
        [
            (name, int(distance) if np.isfinite(distance) else None)
            for name, distance in zip(names, hops[source_index])
        ],
    )

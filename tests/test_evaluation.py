"""Test that full rankings are evaluated without materializing a row per (target, book) pair."""

import random

import numpy as np

from bibliomill.operators import tfidf
from bibliomill.operators.evaluation import evaluate_rankings
from bibliomill.session import create_small_dataframe
from tests.odd_library import TERMS
from tests.support import assert_same_rows
from tests.work import collect_stage_metrics


def test_metrics_with_many_ties_are_exact_without_shuffling_all_pairs(spark):
    rng = random.Random(0)
    texts = [(f"{i:05}", " ".join(rng.sample(TERMS[:6], 2))) for i in range(10_000)]
    shelf_rows = [(path, rng.choice(["sea", "land", "air"])) for path, _ in texts]
    books = tfidf.vectorize(
        create_small_dataframe(spark, texts, "file_path string, text string")
    )
    requests = create_small_dataframe(
        spark, [(path,) for path, _ in texts[:60]], "target_name string"
    )
    shelves = create_small_dataframe(
        spark, shelf_rows, "file_path string, shelf string"
    )

    metrics = collect_stage_metrics(
        spark, lambda: evaluate_rankings(requests, books, shelves).collect()
    )

    matrix = np.array(
        [books.model.dense(row) for row in books.rows.orderBy("file_path").collect()]
    )
    shelf_labels = np.array([shelf for _, shelf in shelf_rows])
    expected = []
    for target in range(60):
        order = np.argsort(-(matrix @ matrix[target]).round(6), kind="stable")
        relevant_ranks = 1 + np.flatnonzero(
            shelf_labels[order[order != target]] == shelf_labels[target]
        )
        average_precision = np.mean(
            np.arange(1, len(relevant_ranks) + 1) / relevant_ranks
        )
        expected.append(
            (
                texts[target][0],
                len(texts) - 1,
                len(relevant_ranks),
                np.sum(relevant_ranks <= 5) / 5,
                average_precision,
            )
        )
    assert_same_rows(metrics.result, expected)
    assert metrics.shuffled_rows < 60 * len(texts) / 3

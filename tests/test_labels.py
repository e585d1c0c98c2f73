"""Tests for classification with high-cardinality labels."""

import numpy as np

from bibliomill.learning import classify
from bibliomill.session import create_small_dataframe
from tests.support import collect_sorted_rows
from tests.work import collect_stage_metrics


def test_predict_labels_does_not_shuffle_a_row_per_term(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(0)
    weights = rng.random((120, 400)) * (rng.random((120, 400)) < 0.5)
    labels = np.array(
        ["hot"] * 60 + [f"label {i % 10}" for i in range(50)] + [None] * 10
    )
    rows = [
        (f"{i:03}", label, np.flatnonzero(row).tolist(), [i], row[row > 0].tolist())
        for i, (label, row) in enumerate(zip(labels, weights))
    ]
    schema = "file_path string, label string, term_ids array<int>, counts array<int>, weights array<double>"
    books = create_small_dataframe(
        spark, [*rows, ("wordless", "blank", [], [], [])], schema
    )
    fold_assignments = collect_sorted_rows(
        books.selectExpr(
            "file_path", "if(label IS NULL, 5, pmod(hash(term_ids, counts), 5))"
        )
    )
    folds = np.array([fold for _, fold in fold_assignments[:-1]])
    label_names = sorted(set(labels) - {None})

    def predict_nearest_centroid(i):
        centroids = (
            np.array(
                [
                    weights[(labels == name) & (folds != folds[i])].sum(0)
                    for name in label_names
                ]
            )
            ** 1.5
        )
        return label_names[
            np.argmax(centroids @ weights[i] / np.linalg.norm(centroids, axis=1))
        ]

    metrics = collect_stage_metrics(
        spark, lambda: collect_sorted_rows(classify.predict_labels(books))
    )

    assert [row[2] for row in metrics.result] == [
        *map(predict_nearest_centroid, range(120)),
        "hot",
    ]
    assert metrics.shuffled_rows < 20 * len(rows)

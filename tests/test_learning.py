"""Tests for model quality, measured against dense linear algebra and held-out labels."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bibliomill.learning import classify, term_vectors, topics
from bibliomill.operators import tfidf
from bibliomill.plans import learning
from bibliomill.plans.metadata_sql import EXTRACT_AUTHOR
from tests.brute_force import weight_matrix
from tests.odd_library import TERMS, write_library
from tests.support import assert_same_rows, run_sql, arrow_to_tuples

SHELF_LABELS_SQL = """
SELECT file_path, if(count(DISTINCT shelf) = 1, min(shelf), NULL)
FROM book_files LEFT JOIN book_shelves USING (file_path) GROUP BY file_path
"""
AUTHOR_LABELS_SQL = f"""
SELECT file_path, nullif(author, '') FROM ({EXTRACT_AUTHOR})
QUALIFY author = '' OR count(*) OVER (PARTITION BY author) >= 5
"""
TOPIC_BY_TERM = {term: i // 10 for i, term in enumerate(TERMS[:30])}


@pytest.fixture
def themed_books(spark):
    """Return 90 books, each sampled from one of three topic vocabularies, plus one with null text."""
    rng = random.Random(5)
    vocabularies = [
        [term for term in TOPIC_BY_TERM if TOPIC_BY_TERM[term] == topic]
        for topic in range(3)
    ]
    rows = [
        (f"{i % 3}/{i}", " ".join(rng.choices(vocabularies[i % 3], k=40)))
        for i in range(90)
    ]
    return spark.createDataFrame(
        [*rows, ("unreadable", None)], "file_path string, text string"
    )


@pytest.mark.parametrize("library", ["odd_dir", "library_dir", "large_dir"])
def test_clusters(spark, request, library):
    data_dir = request.getfixturevalue(library)
    paths, matrix = weight_matrix(data_dir)

    actual_paths, clusters, distances = zip(
        *sorted(learning.book_clusters(spark, data_dir).collect())
    )

    assert list(actual_paths) == paths and set(clusters) <= set(range(12))
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    centroids = np.array(
        [matrix[assignments == i].mean(0) for i in range(len(cluster_ids))]
    )
    squared_distances = 1 - 2 * matrix @ centroids.T + (centroids**2).sum(1)
    assert np.allclose(
        distances,
        squared_distances[np.arange(len(paths)), assignments],
        rtol=0,
        atol=1e-9,
    )
    assert np.mean(squared_distances.min(1) >= np.array(distances) - 1e-9) >= 0.95
    assert sum(distances) <= 0.965 * len(paths) * (1 - (matrix.mean(0) ** 2).sum())


def collect_coordinates(spark, data_dir, paths):
    rows = sorted(learning.latent_book_vectors(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (path, dimension) for path in paths for dimension in range(1, 21)
    ]
    return np.array([row.coordinate for row in rows]).reshape(-1, 20)


def test_latent_vectors_approximate_truncated_svd(spark, any_dir):
    paths, matrix = weight_matrix(any_dir)
    coordinates = collect_coordinates(spark, any_dir, paths)
    retained_energy = (coordinates**2).sum(0)

    assert (
        retained_energy.sum()
        >= 0.97 * np.linalg.eigvalsh(matrix @ matrix.T)[-20:].sum()
    )
    assert (np.diff(retained_energy) <= 1e-9).all()
    # Projecting onto an orthonormal basis must leave a positive semidefinite residual Gram matrix.
    assert (
        np.linalg.eigvalsh(matrix @ matrix.T - coordinates @ coordinates.T).min()
        > -1e-9
    )


def test_low_rank_latent_vectors_are_zero_padded(spark, tmp_path):
    texts = ["bax bex", "bax bex", "cax cex cix", "cax cex cix", "bax bex cax cex cix"]
    data_dir = write_library(
        tmp_path, {"book_files": [(str(i), text) for i, text in enumerate(texts)]}
    )
    coordinates = collect_coordinates(spark, data_dir, list("01234"))
    assert np.allclose((coordinates**2).sum(1), 1) and not coordinates[:, 2:].any()
    assert (coordinates[0] == coordinates[1]).all()


def test_topic_model_recovers_known_topics(themed_books):
    model = topics.fit_topics(themed_books, k=6, leading_terms=5)
    top_terms = dict(model.topics.collect())
    distributions = defaultdict(dict)
    for path, topic, weight in model.mixes.collect():
        distributions[path][topic] = weight

    assert len(distributions) == 90
    for path, distribution in distributions.items():
        assert sum(distribution.values()) == pytest.approx(1)
        assert {
            TOPIC_BY_TERM[term]
            for term in top_terms[max(distribution, key=distribution.get)]
        } == {int(path[0])}


def test_related_terms_share_a_topic(themed_books):
    rows = term_vectors.find_nearest_terms(
        term_vectors.fit_term_vectors(themed_books)
    ).collect()
    assert Counter(row.term for row in rows) == dict.fromkeys(TOPIC_BY_TERM, 5)
    assert all(
        row.term != row.related_term
        and TOPIC_BY_TERM[row.term] == TOPIC_BY_TERM[row.related_term]
        for row in rows
    )


@pytest.mark.parametrize(
    "query, known, lift",
    [
        (learning.shelf_classifier, SHELF_LABELS_SQL, 2),
        (learning.author_attribution, AUTHOR_LABELS_SQL, 1.5),
    ],
    ids=["shelves", "authors"],
)
def test_classifiers(spark, library_dir, odd_dir, query, known, lift):
    for data_dir in (odd_dir, library_dir):
        predictions = query(spark, data_dir).toDF("file_path", "label", "predicted")
        rows = predictions.collect()
        assert_same_rows(
            [row[:2] for row in rows], arrow_to_tuples(run_sql(known, data_dir))
        )
        assert {row.predicted for row in rows} <= {row.label for row in rows} - {None}

    report = classify.compute_holdout_accuracy(predictions).first()
    labelled_rows = [row for row in rows if row.label]
    assert report.accuracy == pytest.approx(
        np.mean([row.label == row.predicted for row in labelled_rows])
    )
    assert report.accuracy >= lift * report.commonest_label_accuracy


def test_predictions_have_no_label_leakage(themed_books):
    vectors = tfidf.vectorize(themed_books).rows
    predictions = classify.predict_labels(
        vectors.withColumn("label", F.col("file_path"))
    ).collect()
    assert all(row.predicted not in (None, row.label) for row in predictions)


def test_lowest_weight_term_contributes_to_prediction(spark):
    rows = [(f"common {n}", "common", [0], [n], [1.0]) for n in range(9)]
    rows += [
        ("rare", "rare", list(range(1, 501)), [1] * 500, [1 / n for n in range(1, 501)])
    ]
    rows += [("new", None, [500], [1], [1.0])]
    schema = "file_path string, label string, term_ids array<int>, counts array<int>, weights array<double>"
    predictions = classify.predict_labels(spark.createDataFrame(rows, schema))
    assert predictions.filter("label IS NULL").first().predicted == "rare"


def test_predictions_are_null_with_too_few_labelled_books(themed_books):
    books = tfidf.vectorize(themed_books).rows.withColumn(
        "label", F.when(F.col("file_path") == "0/0", "sea")
    )
    assert {
        row.predicted
        for row in classify.predict_labels(books, min_labelled=2).collect()
    } == {None}

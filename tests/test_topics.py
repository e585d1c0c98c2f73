"""Topic modeling matches MLlib's LDA results with less computation."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from bibliomill.learning import dirichlet, topics
from bibliomill.operators.tfidf import fitted
from bibliomill.session import materialize
from tests.odd_library import TERMS
from tests.support import assert_same_rows, collect_sorted_rows


def library(spark, size):
    rng = random.Random(2)
    rows = [
        (
            str(n),
            " ".join(rng.choices(TERMS[n % 3 * 5 :][:20], k=rng.randrange(10, 90))),
        )
        for n in range(size)
    ]
    books_df = spark.createDataFrame(
        [("unreadable", None), *rows, rows[0]], "file_path string, text string"
    )
    return materialize(books_df.coalesce(3))


@pytest.mark.parametrize("size, k, seed", [(80, 5, 0), (1, 2, -7)])
def test_topics_match_mllib_without_per_document_inference(
    spark, settings, monkeypatch, size, k, seed
):
    books_df = library(spark, size)
    with fitted(books_df) as (model, documents_df):
        features_df = materialize(model.features(documents_df)).filter(
            "file_path <> 'unreadable'"
        )
    lda = LDA(
        featuresCol="counts",
        k=k,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=seed,
    ).fit(features_df)
    expected_top_terms = [
        (row.topic, [model.terms[n] for n in row.termIndices])
        for row in lda.describeTopics(4).collect()
    ]
    expected_weights = [
        (row.file_path, *topic_weight)
        for row in lda.transform(features_df).collect()
        for topic_weight in enumerate(row[-1])
    ]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    monkeypatch.setattr(
        LDA, "fit", lambda *_: pytest.fail("Books were inferred one at a time.")
    )

    result = topics.fit_topics(books_df, k, leading_terms=4, steps=6, seed=seed)

    assert collect_sorted_rows(result.topics) == sorted(expected_top_terms)
    assert_same_rows(result.mixes.collect(), expected_weights, tolerance=1e-7)


def test_batch_by_length_avoids_padding_all_documents_to_longest():
    lengths = np.array([3] * 5000 + [9000] + [40] * 5000)
    batches = list(dirichlet.batch_by_length(lengths, 12))

    assert sorted(np.concatenate(batches)) == list(range(len(lengths)))
    assert len(batches) < 2 * lengths.sum() * 12 / dirichlet.CELLS_PER_BATCH
    assert all(
        len(batch) * lengths[batch].max() * 12 <= dirichlet.CELLS_PER_BATCH
        for batch in batches
    )

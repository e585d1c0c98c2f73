"""Tests for TF-IDF and similarity search against known values, MLlib and dense matrices."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer

from bibliomill.errors import (
    OutputExistsError,
    UnfinishedOutputError,
    UnknownTargetError,
)
from bibliomill.jobs.similarity import ModelStore, similar_books
from bibliomill.operators import tfidf
from bibliomill.plans import inputs, inputs_sql, terms
from tests.brute_force import read_visible_uploads, weight_matrix
from tests.odd_library import TERMS, write_library
from tests.support import assert_matches_sql, assert_same_rows, inject_failure

FRUIT_TEXTS = {
    "a.txt": "Apple apple, the banana.",
    "b.txt": "apple banana cherry",
    "c.txt": "banana cherry",
    "d.txt": "durian",
    "e.txt": "",
}


def file_name(path):
    return path.rpartition("/")[2]


def expected_similar_pairs(data_dir, threshold):
    paths, matrix = weight_matrix(data_dir)
    similarities = np.triu(matrix @ matrix.T, 1)
    return [
        (paths[i], paths[j], similarities[i, j])
        for i, j in zip(*np.nonzero(similarities.round(6) >= threshold))
    ]


@pytest.fixture
def fruit_pattern(tmp_path):
    for name, text in FRUIT_TEXTS.items():
        (tmp_path / name).write_text(text)
    return f"{tmp_path}/*.txt"


def test_scores_from_folder_match_known_values(spark, fruit_pattern):
    actual = similar_books(spark, fruit_pattern, "a.txt").drop("file_path").collect()
    expected = [
        (1, "b.txt", 0.734440),
        (2, "c.txt", 0.141741),
        (3, "d.txt", 0.0),
        (4, "e.txt", 0.0),
    ]
    assert_same_rows(actual, expected, tolerance=1e-5)


def test_unknown_target_error_includes_target_name(spark, fruit_pattern):
    with pytest.raises(UnknownTargetError, match="A.txt"):
        similar_books(spark, fruit_pattern, "A.txt")


def test_uncapped_weights_match_mllib(spark, odd_dir):
    books = inputs.books(spark, odd_dir)
    stages = [
        CountVectorizer(inputCol="terms", outputCol="counts", minDF=2),
        IDF(inputCol="counts", outputCol="scaled"),
        Normalizer(inputCol="scaled", outputCol="unit"),
    ]
    model = Pipeline(stages=stages).fit(tfidf.tokenize_books(books))
    vocabulary = model.stages[0].vocabulary
    expected = [
        (row.file_path, vocabulary[index], float(weight))
        for row in model.transform(tfidf.tokenize_books(books)).collect()
        for index, weight in zip(row.unit.indices, row.unit.values)
    ]
    assert_same_rows(
        tfidf.postings(tfidf.vectorize(books))
        .select("file_path", "term", "weight")
        .collect(),
        expected,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_vocabulary_truncation_is_deterministic(spark, odd_dir, partitions):
    documents = tfidf.tokenize_books(inputs.books(spark, odd_dir)).repartition(
        partitions
    )
    assert_matches_sql(
        tfidf.fit_vocabulary(documents, vocab_size=30),
        inputs_sql.vocabulary(size=30),
        odd_dir,
    )


def test_model_versions(spark, odd_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    books = inputs.books(spark, odd_dir)
    with pytest.raises(UnfinishedOutputError):
        store.load()
    store.fit("small", books, vocab_size=3)
    with pytest.raises(Exception, match="stopped"):
        store.fit("large", inject_failure(books))
    assert len(store.load()) == 3

    store.fit("large", books, vocab_size=9)
    assert (
        store.load().terms[:3] == store.load("small").terms and len(store.load()) == 9
    )
    with pytest.raises(OutputExistsError):
        store.fit("small", books)


def test_new_books_are_vectorized_with_stored_model(spark, any_dir):
    values_sql = ", ".join(
        f"(decode(unhex('{name.encode().hex()}')), decode(unhex('{content.decode(errors='replace').encode().hex()}')))"
        for name, content in read_visible_uploads(any_dir, ".txt").items()
    )
    counts_sql = inputs_sql.term_counts_sql(
        f"SELECT * FROM (VALUES {values_sql}) AS uploads(file_name, text)", "file_name"
    )
    expected_sql = (
        f"SELECT * EXCLUDE (tfidf) FROM ({inputs_sql.vectors(counts_sql, 'file_name')})"
    )
    assert_matches_sql(terms.vectorize_new_books(spark, any_dir), expected_sql, any_dir)


@pytest.fixture
def editions_dir(spark, tmp_path):
    """Write a library in which half of the books are near-duplicates of each other."""
    rng = random.Random(4)
    near_duplicates = [
        " ".join(rng.sample(TERMS[:30], 26) + rng.sample(TERMS[:30], 3))
        for _ in range(300)
    ]
    texts = near_duplicates + [" ".join(rng.sample(TERMS[25:], 12)) for _ in range(300)]
    return write_library(
        tmp_path, {"book_files": [(str(i), text) for i, text in enumerate(texts)]}
    )


MANY_TERMS = ["q" + "".join(letters) for letters in product("abcdefghijkl", repeat=3)]


@pytest.fixture
def crowded_dir(spark, tmp_path):
    """Write a skewed library in which half of the books share one dominant term and no others."""
    texts = [f"{'whale ' * 60} {MANY_TERMS[i]}" for i in range(258)]
    texts += [MANY_TERMS[i] + f" {MANY_TERMS[500 + i // 2]}" * 9 for i in range(258)]
    return write_library(
        tmp_path, {"book_files": [(str(i), text) for i, text in enumerate(texts)]}
    )

"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from bibliomill.plans import influence, metadata, words
from bibliomill.plans.metadata_sql import EXTRACT_LANGUAGE
from bibliomill.plans.terms_sql import BOOK_TERMS
from tests import brute_force
from tests.support import run_sql, arrow_to_tuples


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def normalized_error(estimate, exact):
    """Return the absolute error divided by the tolerance: 5% of the exact value or 2, whichever is larger."""
    return abs(estimate - exact) / max(0.05 * exact, 2)


def test_distinct_words(spark, data_dir):
    words_by_file = defaultdict(list)
    for row in brute_force.read_table_rows(data_dir, "text_lines"):
        words_by_file[row["file_path"]] += brute_force.words(row["line"])
    words_by_file[None] = [
        word for file_words in words_by_file.values() for word in file_words
    ]

    rows = words.approx_distinct_words(spark, data_dir).collect()

    assert {row.file_path: row.words for row in rows} == {
        path: len(file_words) for path, file_words in words_by_file.items()
    }
    outlier_paths = [
        row.file_path
        for row in rows
        if normalized_error(row.distinct_words, len(set(words_by_file[row.file_path])))
        > 1
    ]
    assert None not in outlier_paths and len(outlier_paths) <= len(rows) // 100
    assert all(row.distinct_words == 0 for row in rows if row.words == 0)


def test_frequent_words(spark, data_dir):
    counts = dict(
        brute_force.word_counts(
            row["line"] for row in brute_force.read_table_rows(data_dir, "text_lines")
        )
    )
    total = sum(counts.values())

    rows = words.approx_frequent_words(spark, data_dir).collect()

    assert {row.word for row in rows} >= {
        word for word, count in counts.items() if count >= 0.001 * total
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert counts[word] >= 0.0009 * total
        assert abs(estimate - counts[word]) <= 0.0001 * total


def test_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    sql = f"SELECT language, term_count FROM ({BOOK_TERMS}) JOIN ({EXTRACT_LANGUAGE}) USING (file_path)"
    for language, length in arrow_to_tuples(run_sql(sql, data_dir)):
        lengths[language].append(length)

    rows = metadata.approx_book_length_quantiles(spark, data_dir).collect()

    assert {row.language: row.books for row in rows} == {
        language: len(values) for language, values in lengths.items()
    }
    for language, book_count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lengths[language]
            assert (
                sum(length < estimate for length in lengths[language])
                <= (quantile + 0.005) * book_count + 1
            )
            assert (
                sum(length <= estimate for length in lengths[language])
                >= (quantile - 0.005) * book_count - 1
            )


def test_author_degrees(spark, data_dir):
    author_years = brute_force.read_author_years(data_dir)
    authors, edges = brute_force.edge_matrix(author_years)

    rows = sorted(influence.approx_author_degrees(spark, data_dir).collect())

    assert [row.author for row in rows] == authors
    assert sum(row.active_years for row in rows) == len(author_years)
    for column, axis in (("out_degree", 1), ("in_degree", 0)):
        errors = [
            normalized_error(row[column], exact)
            for row, exact in zip(rows, (edges > 0).sum(axis))
        ]
        assert max(errors) <= 3 and sum(error > 1 for error in errors) <= math.ceil(
            len(rows) / 100
        )

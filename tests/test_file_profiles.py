"""Test that file profiles are computed in tasks of bounded size, regardless of file size."""

import pytest
from pyspark.sql import functions as F

from bibliomill.operators.word_count import file_profiles
from bibliomill.plans import words_sql
from bibliomill.session import available_cores
from bibliomill.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows
from tests.work import collect_stage_metrics

LINE_SCHEMA = "file_path string, line string"


def test_small_files_are_profiled_without_word_level_shuffle(spark):
    num_lines = 3000 * available_cores(spark)
    line = F.concat_ws(
        " ", *(F.concat("id", F.lit(letter * 100)) for letter in "abcdefghij")
    )
    lines = spark.range(num_lines).select(
        (F.col("id") % 500).cast("string").alias("file_path"), line.alias("line")
    )

    metrics = collect_stage_metrics(spark, lambda: file_profiles(lines).collect())

    assert sum(row.distinct_words for row in metrics.result) == 10 * num_lines
    assert metrics.shuffled_rows < 2 * num_lines
    assert metrics.widest_stage > available_cores(spark)


@pytest.mark.parametrize("path", ["large", None])
def test_large_file_uses_map_side_aggregation(spark, path):
    small_file_rows = [
        (str(i), "salt " * 10) for i in range(4 * available_cores(spark))
    ]
    large_file_lines = spark.range(100_000).select(
        F.lit(path).cast("string"), F.lit("salt road salt")
    )
    lines = spark.createDataFrame(small_file_rows, LINE_SCHEMA).union(large_file_lines)

    metrics = collect_stage_metrics(
        spark, lambda: file_profiles(lines, task_bytes=100).collect()
    )

    expected = [(name, 1, 10, 1, 0, "salt", 10) for name, _ in small_file_rows]
    assert_same_rows(
        metrics.result, [*expected, (path, 100_000, 300_000, 2, 0, "salt", 200_000)]
    )
    assert metrics.shuffled_rows < 10_000


@pytest.mark.parametrize("task_bytes", [4, 12, 10**9])
def test_edge_case_counts_match_for_small_and_large_files(spark, task_bytes):
    edge_case_rows = [
        (None, "b a"),
        (None, None),
        ("", "c"),
        ("twice", "b a"),
        ("twice", "b a"),
        ("blank", ""),
        ("blank", "?"),
    ]
    regular_rows = [(str(i), "abc") for i in range(4 * available_cores(spark))]
    expected = [
        (None, 2, 2, 2, 2, "a", 1),
        ("", 1, 1, 1, 1, "c", 1),
        ("twice", 2, 4, 2, 0, "a", 2),
        ("blank", 2, 0, 0, 0, None, 0),
        *((name, 1, 1, 1, 1, "abc", 1) for name, _ in regular_rows),
    ]
    assert_same_rows(
        file_profiles(
            spark.createDataFrame(edge_case_rows + regular_rows, LINE_SCHEMA),
            task_bytes,
        ).collect(),
        expected,
    )


def test_empty_input_returns_no_profiles(spark):
    assert file_profiles(spark.createDataFrame([], LINE_SCHEMA)).collect() == []


def test_task_size_does_not_affect_results(spark, library_dir):
    profiles = file_profiles(
        read_table(spark, library_dir, "text_lines"), task_bytes=10_000
    )
    assert_matches_sql(profiles, words_sql.FILE_WORD_PROFILE, library_dir)

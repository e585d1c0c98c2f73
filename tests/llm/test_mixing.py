"""Test Poisson resampling against the analytical distribution and the target source proportions."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest

from bibliomill.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from bibliomill.session import create_small_dataframe
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 3600 + ["books"] * 900 + [None] * 100
    rows = [(doc_id, "x" * 9, source) for doc_id, source in enumerate(sources)]
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)
            if mean
            else 0
        )

    cases = [
        (u, mean)
        for u in (1e-12, 0.05, 0.37, 0.5, 0.93, 1 - 1e-7)
        for mean in (0.0, 1e-3, 1.0, 7.5, 2000.0)
    ]
    df = create_small_dataframe(spark, cases, "uniform double, mean double")
    result_df = df.select("*", poisson_quantile(df.uniform, df.mean))
    assert_same_rows(
        result_df.collect(), [(*case, reference_quantile(*case)) for case in cases]
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs):
    expected = [
        ("web", 36_000, 0.6, 0.6 * 46 / 36),
        ("books", 9000, 0.3, 0.3 * 46 / 9),
        (None, 1000, 0.1, 4.6),
    ]
    assert_same_rows(compute_sampling_rates(docs).collect(), expected)


def test_mixture_matches_weights_and_shuffles_deterministically(docs):
    weights = {"books": 3, None: 1, "absent": 5}
    rows = mix_sources(docs, weights, epochs=2).collect()

    assert Counter(row.source for row in rows) == pytest.approx(
        {"books": 6900, None: 2300}, rel=0.06
    )
    assert Counter(row.source for row in rows[:1000]) == pytest.approx(
        {"books": 750, None: 250}, rel=0.2
    )
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row.copy) for row in rows} == {
        (n, copy + 1) for n in copy_counts for copy in range(copy_counts[n])
    }
    assert mix_sources(docs.repartition(5), weights, epochs=2).collect() == rows
    assert mix_sources(docs, weights, epochs=2, seed=1).collect() != rows


def test_unmatched_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix_sources(docs, {"absent": 1}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})


def test_range_partitions_scale_with_mixture_size_and_are_balanced(spark, monkeypatch):
    monkeypatch.setattr("bibliomill.llm.mixing._CHARS_PER_TASK", 4000)
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'123456789' AS text", "id % 2 AS source"
    )
    assignments = (
        mix_sources(docs, epochs=2)
        .selectExpr("spark_partition_id() AS part", "shuffle_key")
        .toArrow()
    )
    keys = assignments["shuffle_key"].to_pylist()
    partition_sizes = assignments["part"].value_counts().field("counts").to_pylist()
    assert keys == sorted(keys)
    assert len(partition_sizes) >= 100 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )

"""Test spaced-seed decontamination against a brute-force comparison of all item and document windows."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bibliomill.llm.decontamination import (
    OverlapRule,
    flag_contamination,
    prefilter_seeds,
)
from bibliomill.operators import joins
from tests.llm.corpus import generate_text, create_texts_df
from tests.support import assert_same_rows, physical_plan


def count_covered_words(document, item, rule):
    document, item = (re.findall(r"[^\W_]+", text.lower()) for text in (document, item))
    window = min(rule.window, len(item))
    max_covered = 0
    max_mismatches = rule.tolerance(window)
    for offset in range(-len(item), len(document)):
        covered = set()
        for start in range(
            max(0, -offset), min(len(item), len(document) - offset) - window + 1
        ):
            if (
                sum(
                    item[i] != document[i + offset]
                    for i in range(start, start + window)
                )
                <= max_mismatches
            ):
                covered.update(range(start, start + window))
        max_covered = max(max_covered, len(covered))
    return max_covered


def collect_contamination_flags(spark, documents, items, *args):
    benchmark_df = create_texts_df(spark, items).withColumnRenamed("doc_id", "item_id")
    return sorted(
        flag_contamination(create_texts_df(spark, documents), benchmark_df, *args)
        .drop("text")
        .collect()
    )


@pytest.mark.parametrize(
    "rule, broadcast_words", [(OverlapRule(), 10**6), (OverlapRule(7, 1, ("1101",)), 0)]
)
def test_overlaps_match_brute_force(spark, as_on_a_cluster, rule, broadcast_words):
    rng = random.Random(2)
    items, documents = (
        list(
            {
                " ".join(rng.choices("abc", k=rng.randrange(word_limit))): 0
                for _ in range(count)
            }
        )
        for count, word_limit in [(8, 25), (60, 30)]
    )
    expected = []
    for doc_id, document in enumerate(documents):
        overlaps = [count_covered_words(document, item, rule) for item in items]
        top_item_id = overlaps.index(max(overlaps)) if any(overlaps) else None
        expected.append(
            (
                doc_id,
                any(overlaps),
                sum(map(bool, overlaps)),
                max(overlaps),
                top_item_id,
            )
        )

    assert {row[1] for row in expected} == {True, False}
    assert_same_rows(
        collect_contamination_flags(spark, documents, items, rule, broadcast_words),
        expected,
    )


def test_tolerates_any_three_substitutions_but_not_four(spark):
    item = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 3), (0, 4, 8, 12), (9, 10, 11, 12)]
    documents = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    assert [
        row.contaminated
        for row in collect_contamination_flags(spark, documents, [" ".join(item)])
    ] == [len(positions) == 3 for positions in substitutions]


def test_detects_reformatted_passage_at_end_of_long_text(spark):
    item = generate_text("item", 30)
    documents = [
        f"{generate_text(0, 50_000)}: {item.upper().replace(' ', ',\n')}.",
        generate_text(0, 50_000),
    ]
    assert collect_contamination_flags(spark, documents, ["too short", item]) == [
        (0, True, 1, 30, 1),
        (1, False, 0, 0, None),
    ]


@pytest.mark.parametrize(
    "cells, most_others", [(1, 99_000), (256, 1_500), (1 << 22, 0)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, as_on_a_cluster, cells, most_others
):
    seeds_df = spark.range(100_000).select("id", F.xxhash64("id").alias("seed"))
    filtered_df = prefilter_seeds(
        seeds_df, spark.range(1000).select(F.xxhash64("id").alias("seed")), cells
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 1000), F.count_if(F.col("id") >= 1000)
    ).first()
    assert true_positives == 1000 and false_positives <= most_others
    assert "hashpartitioning" not in physical_plan(filtered_df)


def test_handles_skewed_benchmark_item_without_broadcast(spark, monkeypatch):
    items = [generate_text("item", 20), None, ""]
    documents = [
        f"{generate_text(n, 20)} {'' if n % 3 else items[0]}" for n in range(298)
    ] + [None, ""]
    monkeypatch.setattr(joins, "SALT_ROWS", 50)
    expected = [
        (n, False, 0, 0, None) if n % 3 else (n, True, 1, 20, 0) for n in range(300)
    ]
    assert (
        collect_contamination_flags(
            spark, documents, items, OverlapRule(substitutions=0), 0
        )
        == expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_contamination_flags(spark, [generate_text(0, 20)], []) == [
        (0, False, 0, 0, None)
    ]


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        OverlapRule(masks=("11111",)).validate()

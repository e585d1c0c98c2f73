"""Test every operator on nulls, empty and very long texts, duplicate rows, column name collisions and empty tables."""

import math

import pytest
from pyspark.sql import functions as F

from bibliomill.llm.decontamination import flag_contamination
from bibliomill.llm.html_extraction import extract_main_text
from bibliomill.llm.language import fit_language_id_model, identify_language
from bibliomill.llm.line_dedup import remove_repeated_lines
from bibliomill.llm.mixing import mix_sources
from bibliomill.llm.quality import fit_quality_model, score_quality
from bibliomill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from bibliomill.llm.suffix_tree import fit_suffix_tree, score_texts
from bibliomill.llm.toxicity import fit_lexicon, score_toxicity
from bibliomill.session import create_small_dataframe
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

INTERNAL_COLUMN_NAMES = "key KEY_ found result place count hash words label id fingerprint group wrapper weight size".split()


def create_labels_df(docs):
    rows = [(1, 1), (1, 0), (2, 0), (3, 1), (4, None), (5, 0), (None, 1), (99, 1)]
    return create_small_dataframe(docs.sparkSession, rows, "doc_id bigint, mark int")


def create_benchmark_df(docs):
    rows = [
        (7, generate_text(1, 20)),
        (7, generate_text(1, 20)),
        (None, generate_text(3, 15)),
        (8, None),
        (9, ""),
        (10, "ka"),
    ]
    return create_small_dataframe(
        docs.sparkSession, rows, "item_id bigint, text string"
    )


# Operators that add columns, paired with the expected values for a null or empty text.
ANNOTATORS = {
    "toxicity": (
        lambda docs: score_toxicity(
            docs, fit_lexicon(docs, create_labels_df(docs), "mark")
        ),
        {"toxicity": pytest.approx(1 / (1 + math.exp(4))), "toxic_hits": 0},
    ),
    "language": (
        lambda docs: identify_language(docs, fit_language_id_model(docs)),
        {"lang_pred": "und", "lang_score": 0, "lang_fit": 0},
    ),
    "quality": (
        lambda docs: score_quality(
            docs,
            fit_quality_model(
                docs, create_labels_df(docs), "mark", max_labelled_bytes=999, steps=3
            ),
        ),
        {"quality_score": pytest.approx(0.5, abs=0.5)},
    ),
    "language_model": (
        lambda docs: score_texts(docs, fit_suffix_tree(docs, max_depth=1)),
        {"n_tokens": 1, "n_known": 1},
    ),
    "decontamination": (
        lambda docs: flag_contamination(docs, create_benchmark_df(docs)),
        {"contaminated": False, "n_items": 0, "overlap_words": 0, "top_item_id": None},
    ),
    "line_dedup": (remove_repeated_lines, {"removed_lines": 0}),
}
OPERATORS = {
    **{name: operator for name, (operator, _) in ANNOTATORS.items()},
    "groups": near_duplicate_groups,
    "near_dedup": drop_near_duplicates,
    "mixing": mix_sources,
    "html": lambda docs: extract_main_text(docs, url="source", html="text"),
}


@pytest.fixture(scope="module")
def docs(spark):
    return create_small_dataframe(spark, edge_case_rows(), DOCUMENT_SCHEMA).withColumns(
        {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES}
    )


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotators_preserve_rows_and_unrelated_columns(docs, name):
    operator, expected_defaults = ANNOTATORS[name]
    result_df = operator(
        docs.withColumns({column: F.lit("stale") for column in expected_defaults})
    )
    rows = result_df.collect()

    assert len(set(result_df.columns)) == len(result_df.columns)
    assert_same_rows(
        [[row[column] for column in docs.columns] for row in rows], docs.collect()
    )
    assert len({tuple(row) for row in rows}) == len(rows) - 1
    for row in rows:
        if not row.text:
            assert {
                column: row[column] for column in expected_defaults
            } == expected_defaults


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_produces_empty_output(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_texts_without_words_and_identical_rows_are_near_duplicates(docs):
    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert_same_rows(
        groups,
        [
            *[(1, 1)] * 3,
            (2, 2),
            (3, 2),
            (None, 2),
            (4, 4),
            (5, 5),
            (6, 6),
            (None, None),
        ],
    )
    expected = [row for i, row in enumerate(docs.collect()) if i not in (1, 4, 8)]
    assert_same_rows(drop_near_duplicates(docs).collect(), expected)


def test_mixing_samples_every_distinct_row(docs):
    mixed_df = mix_sources(
        docs.withColumns({"copy": F.lit("stale"), "rate": F.lit("stale")}),
        size_exponent=1,
        epochs=12,
    )
    assert collect_sorted_rows(
        mixed_df.select(*docs.columns).distinct()
    ) == collect_sorted_rows(docs.distinct())
    assert dict(mixed_df.dtypes)["copy"] == "bigint"

"""Tests that the core queries produce scalable physical plans."""

import re

import pytest

from bibliomill.operators import similarity, tfidf
from bibliomill.operators.word_count import count_words
from bibliomill.plans import influence, metadata, terms, words
from bibliomill.sources.tables import read_table
from tests.support import physical_plan


@pytest.mark.parametrize(
    "query",
    [
        words.word_count_clean,
        words.word_pair_counts,
        words.file_word_profile,
        metadata.catalog_cube,
        metadata.author_profiles,
        terms.vocabulary_by_language,
        terms.term_trends,
        influence.influence_edges,
    ],
)
def test_no_python_udfs_or_cartesian_products(spark, odd_dir, query):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        physical_plan(query(spark, odd_dir)),
    )


def test_word_count_reads_one_column_and_shuffles_partial_sums_once(spark, odd_dir):
    plan = physical_plan(count_words(read_table(spark, odd_dir, "text_lines")))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


@pytest.mark.parametrize(
    "query, fields",
    [
        (metadata.books_per_year, 1),
        (metadata.avg_title_length, 1),
        (metadata.date_success_rate, 1),
        (metadata.peak_year, 1),
        (metadata.dominant_language, 1),
        (influence.author_years, 2),
        (metadata.corpus_summary, 3),
        (metadata.author_profiles, 4),
        (metadata.filter_valid_metadata, 6),
    ],
)
def test_books_are_read_once_and_only_needed_fields_parsed(
    spark, odd_dir, query, fields
):
    plan = physical_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == 1 and plan.count("regexp_extract(") == fields


def test_book_count_prunes_all_columns(spark, odd_dir):
    assert "ReadSchema: struct<>" in physical_plan(metadata.total_books(spark, odd_dir))


def test_vectorizing_and_scoring_do_not_shuffle(spark, odd_dir):
    documents = tfidf.tokenize_books(read_table(spark, odd_dir, "book_files"))
    model = tfidf.TfidfModel(tfidf.fit_vocabulary(documents))
    plan = physical_plan(
        similarity.most_similar(
            tfidf.BookVectors(model, model.vectors(documents)), "/lib/a/10.txt"
        )
    )
    assert "TakeOrderedAndProject" in plan and not re.search("Exchange|Python", plan)
    assert plan.count("regexp_extract_all(") == 1

"""Test the named queries on the sample tables against SQL, pure Python references and held-out labels."""

import html
import re
from collections import Counter

import pyarrow as pa
import pytest

from bibliomill.llm import queries, queries_sql
from tests.brute_force import read_table_rows
from tests.llm.corpus import in_fold, run_sql
from tests.llm.test_simhash import expected_component_labels, plain_simhash
from tests.support import assert_same_rows, arrow_to_tuples


def read_column_by_doc_id(data_dir, table, column):
    return {row["doc_id"]: row[column] for row in read_table_rows(data_dir, table)}


def scored_rows(df, data_dir, num_folds, held_out_fold):
    """Collect the rows, asserting that each document has the correct held-out flag and a score between 0 and 1."""
    rows = df.collect()
    expected = [
        (doc_id, in_fold(doc_id, num_folds, held_out_fold))
        for doc_id in read_column_by_doc_id(data_dir, "documents", "doc_id")
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)
    return rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["lines", "embeddings"],
)
def test_query_matches_sql(spark, library_dir, query, sql):
    actual = query(spark, library_dir).toArrow()
    expected = run_sql(sql, library_dir)
    assert (
        actual.column_names == expected.column_names
        and actual.schema.types == expected.schema.types
    )
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


@pytest.mark.parametrize(
    "query, label, rare, fold, threshold",
    [
        (queries.toxicity_scores, "toxic", 1, (4, 2), 0.3),
        (queries.quality_scores, "quality", 0, (3, 1), 0.5),
    ],
)
def test_classifier_precision_and_recall_on_held_out_labels(
    spark, large_dir, query, label, rare, fold, threshold
):
    rows = scored_rows(query(spark, large_dir), large_dir, *fold)
    labels = read_column_by_doc_id(large_dir, "labels", label)
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id] == rare, row.predicted == rare) for row in held_out_rows
    )
    assert confusion_matrix[True, True] >= 9 * max(
        confusion_matrix[True, False], confusion_matrix[False, True], 1
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, library_dir):
    rows = scored_rows(
        queries.language_predictions(spark, library_dir), library_dir, 5, 0
    )
    languages = read_column_by_doc_id(library_dir, "documents", "lang")
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_texts(spark, library_dir):
    rows = queries.language_model_scores(spark, library_dir).collect()
    training_ids = [
        doc_id
        for doc_id in read_column_by_doc_id(library_dir, "documents", "doc_id")
        if not in_fold(doc_id, 5, 1)
    ]
    expected = run_sql(
        queries_sql.UNIGRAM_SCORES,
        library_dir,
        training_ids=pa.table({"doc_id": training_ids}),
    )

    assert_same_rows(
        [[row[name] for name in expected.column_names] for row in rows],
        arrow_to_tuples(expected),
    )
    assert sorted(row.doc_id for row in rows if not row.held_out) == sorted(
        training_ids
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_only_documents_quoting_benchmark_items_are_contaminated(spark, library_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize(row["text"]) for row in read_table_rows(library_dir, "benchmark")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_column_by_doc_id(
            library_dir, "documents", "text"
        ).items()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        [row[:2] for row in queries.benchmark_overlaps(spark, library_dir).collect()],
        expected,
    )


def test_near_duplicate_components(spark, library_dir):
    texts = read_column_by_doc_id(library_dir, "documents", "text")
    fingerprints = list(map(plain_simhash, texts.values()))
    expected = zip(
        texts,
        (f"{value:016x}" for value in fingerprints),
        expected_component_labels(fingerprints, list(texts)),
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, library_dir).collect(), expected
    )


def test_page_articles(spark, library_dir):
    def extract_article(page):
        article_html = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(library_dir, "pages")
    ]
    assert_same_rows(
        queries.page_articles(spark, library_dir).collect(),
        [(*page, len(page[2])) for page in pages],
    )


def test_source_mixture_size_approximates_corpus_size(spark, library_dir):
    texts = read_column_by_doc_id(library_dir, "documents", "text")
    rows = queries.source_mixture(spark, library_dir).collect()
    assert all(row.text == texts[row.doc_id] for row in rows) and len(
        rows
    ) == pytest.approx(len(texts), rel=0.1)

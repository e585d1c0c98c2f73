"""Test the pipeline stages on injected test documents and edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bibliomill.session import create_small_dataframe
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows, generate_text
from tests.support import assert_same_rows

ITEM = generate_text("item", 25)
PASSAGE = generate_text("passage", 60)
INJECTED_TEXTS = {
    100: "12345 ...",
    101: f"{generate_text(101, 30)}\n{PASSAGE}",
    102: f"{PASSAGE}\n{generate_text(102, 30)}",
    103: generate_text(0, 80),
    104: generate_text(1, 80).upper().replace(" ", "  "),
    105: f"{generate_text(105, 30)} {ITEM}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)} | INJECTED_TEXTS
    rows = [
        (doc_id, text, "aa", f"source{doc_id % 4 // 3}", len(text))
        for doc_id, text in texts.items()
    ]
    create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(
        spark, [(0, ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    mixture = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    for (name, _), dropped_id in zip(corpus_pipeline.STAGES, [100, 103, 104, 105]):
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        previous_rows_by_id, rows_by_id = rows_by_id, {
            row.doc_id: row for row in stage_df.collect()
        }
        assert stage_df.dtypes == docs.dtypes and set(rows_by_id) == set(
            previous_rows_by_id
        ) - {dropped_id}
    assert rows_by_id[101].text == INJECTED_TEXTS[101]
    assert (rows_by_id[102].text, rows_by_id[102].n_chars) == (
        generate_text(102, 30),
        len(generate_text(102, 30)),
    )
    assert mixture and all(row[:5] == tuple(rows_by_id[row.doc_id]) for row in mixture)


@pytest.mark.parametrize(
    "stage, dropped", [(0, {3, 4, 5, 8}), (1, set()), (2, {1, 4, 8}), (3, set())]
)
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, corpus_dir, stage, dropped
):
    colliding_columns = {
        name: F.lit(name)
        for name in ("row", "key", "lang_score", "removed_lines", "contaminated", "a.b")
    }
    docs = create_small_dataframe(spark, edge_case_rows(), DOCUMENT_SCHEMA).withColumns(
        colliding_columns
    )
    result_df = corpus_pipeline.STAGES[stage][1](spark, docs, corpus_dir)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df.collect(),
        [row for i, row in enumerate(docs.collect()) if i not in dropped],
    )


def test_keeps_texts_with_letters_when_corpus_is_unlabelled(spark, corpus_dir):
    docs = create_small_dataframe(
        spark, [(1, "text", None, None, 4), (2, "42", None, None, 2)], DOCUMENT_SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(
            spark, docs, corpus_dir
        ).collect()
    ] == [1]


def test_keeps_unlabelled_texts_only_in_known_languages(spark, corpus_dir):
    texts = [
        (generate_text(0, 9000), "aa"),
        (generate_text(1, 30), None),
        (generate_text(2, 30, "cc"), None),
    ]
    docs = create_small_dataframe(
        spark,
        [(n, text, lang, None, len(text)) for n, (text, lang) in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    result_df = corpus_pipeline.keep_identified_languages(spark, docs, corpus_dir)
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 1]


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_small_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_dataframe(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Tests that incremental updates give the same tables regardless of batching, ordering, replays or failures."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bibliomill.errors import (
    OutputExistsError,
    UnfinishedOutputError,
    UnknownTargetError,
)
from bibliomill.jobs import running_totals
from bibliomill.jobs.analysis import OUTPUT_NAMES, CorpusAnalysis
from bibliomill.jobs.current_catalog import CatalogHistory, CurrentCatalog
from bibliomill.plans import (
    analysis_sql,
    inputs,
    maintenance,
    maintenance_sql,
    streams_sql,
)
from bibliomill.sources.store import Store
from bibliomill.sources.tables import SCHEMAS
from tests.odd_library import START
from tests.support import (
    assert_matches_sql,
    inject_failure,
    physical_plan,
    collect_sorted_rows,
)
from tests.work import collect_stage_metrics

REJECTED_UPDATES_SQL = """
SELECT DISTINCT update_id, CASE
    WHEN file_path IS NULL THEN 'no_path' WHEN modified_at IS NULL THEN 'no_time'
    WHEN coalesce(change_kind, '') NOT IN ('put', 'delete') THEN 'unknown_kind' END AS reason
FROM book_updates WHERE reason IS NOT NULL
"""


def replay_with_faults(job, updates):
    """Apply updates out of order, with a mid-batch failure and duplicate deliveries."""
    recent_updates = updates.filter(F.col("modified_at") > START + timedelta(days=5))
    job.apply("newest", recent_updates)
    committed_rows = collect_sorted_rows(job.current())
    with pytest.raises(Exception, match="stopped"):
        job.apply("all", inject_failure(updates))
    job.apply("newest", updates)
    assert collect_sorted_rows(job.current()) == committed_rows
    job.apply("all", updates)
    job.apply("newest under another name", recent_updates)


def test_catalog(spark, odd_dir, tmp_path):
    catalog = CurrentCatalog(str(tmp_path), inputs.books(spark, odd_dir))
    catalog.start()
    replay_with_faults(catalog, inputs.updates(spark, odd_dir))
    catalog.compact()
    catalog.apply(
        "oldest",
        inputs.updates(spark, odd_dir).filter(
            F.col("modified_at") < START + timedelta(days=2)
        ),
    )

    assert_matches_sql(catalog.current(), maintenance_sql.CATALOG_UPSERT, odd_dir)
    assert_matches_sql(
        catalog.quarantined().select("update_id", "reason"),
        REJECTED_UPDATES_SQL,
        odd_dir,
    )


def test_history_reproduces_point_in_time_catalog(spark, odd_dir, tmp_path):
    books = inputs.books(spark, odd_dir)
    updates = inputs.updates(spark, odd_dir)
    cutoff = START + timedelta(days=4)
    history = CatalogHistory(f"{tmp_path}/history", books)
    past_catalog = CurrentCatalog(f"{tmp_path}/past", books)
    history.start()
    replay_with_faults(history, updates)
    past_catalog.start()
    past_catalog.apply("until then", updates.filter(F.col("modified_at") <= cutoff))

    assert_matches_sql(history.current(), maintenance_sql.CATALOG_HISTORY, odd_dir)
    assert collect_sorted_rows(history.as_of(cutoff)) == collect_sorted_rows(
        past_catalog.current().drop("update_id")
    )


@pytest.mark.parametrize(
    "measure, sql",
    [
        (
            running_totals.WORD_COUNTS,
            f"SELECT word, count FROM ({maintenance_sql.WORD_COUNT_INCREMENTAL})",
        ),
        (running_totals.BOOKS_BY_YEAR_AND_LANGUAGE, streams_sql.STREAM_CATALOG_COUNTS),
    ],
    ids=["words", "headers"],
)
def test_running_totals(spark, odd_dir, tmp_path, measure, sql):
    totals = running_totals.RunningTotals(
        str(tmp_path), inputs.books(spark, odd_dir), measure
    )
    with pytest.raises(UnfinishedOutputError):
        totals.apply("too early", inputs.updates(spark, odd_dir))
    totals.start()
    replay_with_faults(totals, inputs.updates(spark, odd_dir))
    totals.start()

    assert_matches_sql(totals.current(), sql, odd_dir)
    assert_matches_sql(
        totals.quarantined().select("update_id", "reason"),
        REJECTED_UPDATES_SQL,
        odd_dir,
    )


def test_incremental_word_count_reads_each_stored_row_once(spark, odd_dir):
    counts = maintenance.word_count_incremental(spark, odd_dir)
    assert (
        collect_stage_metrics(spark, counts.collect).read_rows
        == spark.read.parquet(*counts.inputFiles()).count()
    )


def test_deltas_handle_nulls_duplicates_and_compaction(spark, tmp_path):
    books = [
        ("a", "salt road"),
        ("twice", "salt"),
        ("twice", "salt"),
        ("unreadable", None),
        (None, "sea"),
        ("b", ""),
    ]
    snapshot = spark.createDataFrame(books, SCHEMAS["book_files"])
    changes = [
        (1, "a", "put", "sea wind"),
        (1, "a", "put", "sea wind"),
        (2, None, "put", "lost"),
        (3, "b", "put", None),
    ]
    changes += [(4, "unreadable", "put", "wind"), (5, "twice", "delete", None)]
    updates = spark.createDataFrame(
        [(*row[:3], START, START, row[3]) for row in changes], SCHEMAS["book_updates"]
    )
    totals = running_totals.RunningTotals(
        str(tmp_path), snapshot, running_totals.WORD_COUNTS
    )

    totals.start()
    assert collect_sorted_rows(totals.current(with_change=True)) == [
        ("road", 1, 0),
        ("salt", 3, 0),
        ("sea", 1, 0),
    ]
    totals.apply("empty", updates.limit(0))
    totals.apply("first", updates.filter("update_id <= 3"))
    assert collect_sorted_rows(totals.current(with_change=True)) == [
        ("salt", 2, -1),
        ("sea", 2, 1),
        ("wind", 1, 1),
    ]
    Store(spark, str(tmp_path)).compact(running_totals.WORD_COUNTS.table)
    totals.apply("second", updates)
    assert collect_sorted_rows(totals.current(with_change=True)) == [
        ("salt", 1, -2),
        ("sea", 2, 1),
        ("wind", 2, 2),
    ]


def test_correction_stores_only_nonzero_deltas(spark, tmp_path):
    books = spark.createDataFrame(
        [("a", "the salt lane"), ("b", None)], SCHEMAS["book_files"]
    )
    totals = running_totals.RunningTotals(
        str(tmp_path), books, running_totals.WORD_COUNTS
    )
    totals.start()
    for update_id in (1, 2):
        correction = (update_id, "a", "put", START, START, "the salt road")
        totals.apply(
            str(update_id),
            spark.createDataFrame([correction] * 2, SCHEMAS["book_updates"]),
        )

    unmerged_df = Store(spark, str(tmp_path)).read_unmerged(
        running_totals.WORD_COUNTS.table
    )
    assert collect_sorted_rows(unmerged_df.exceptAll(totals.at_start())) == [
        ("lane", -1),
        ("road", 1),
    ]
    assert collect_sorted_rows(totals.current()) == [
        ("road", 1),
        ("salt", 1),
        ("the", 1),
    ]


def test_large_batch_lookup_prunes_files_by_path(spark, tmp_path):
    books = spark.range(0, 5120, 1, 1).selectExpr(
        "string(id) AS file_path", "'some words' AS text"
    )
    totals = running_totals.RunningTotals(
        str(tmp_path), books, running_totals.WORD_COUNTS
    )
    totals.start()
    states_df = totals.held_states(books.filter("int(file_path) < 300"))
    assert states_df.count() == 300 and len(states_df.inputFiles()) == 2
    assert len(list(tmp_path.glob("snapshot_texts/*/*.parquet"))) == 20


def test_snapshot_and_updated_texts_are_read_in_one_scan(spark, tmp_path):
    books = spark.createDataFrame(
        [("a", "salt"), ("a", "salt"), ("b", None), (None, "sea")],
        SCHEMAS["book_files"],
    )
    totals = running_totals.RunningTotals(
        str(tmp_path), books, running_totals.WORD_COUNTS
    )
    totals.start()
    totals.apply(
        "first",
        spark.createDataFrame(
            [(1, "a", "put", START, START, "road")], SCHEMAS["book_updates"]
        ),
    )

    states_df = totals.held_states(books)

    assert physical_plan(states_df).count("FileScan") == 1
    assert collect_sorted_rows(states_df.select("file_path", "text")) == [
        ("a", "road"),
        ("a", "salt"),
        ("a", "salt"),
        ("b", None),
    ]


def test_resumed_analysis_skips_completed_outputs(spark, odd_dir, tmp_path):
    input_path = inputs.books_path(odd_dir)
    output_path = str(tmp_path)
    with pytest.raises(UnknownTargetError):
        CorpusAnalysis(spark, input_path, output_path, target="gone.txt")
    CorpusAnalysis(spark, input_path, output_path).run(["tfidf_vectors"])

    resumed = CorpusAnalysis(spark, input_path, output_path)
    assert resumed.finished() == ["vocabulary_idf", "tfidf_vectors"]
    resumed.run()

    assert all(len(list((tmp_path / name).iterdir())) == 1 for name in OUTPUT_NAMES)
    assert_matches_sql(
        resumed.control_totals(), analysis_sql.CORPUS_ANALYSIS_RUN, odd_dir
    )
    with pytest.raises(OutputExistsError, match="other settings"):
        CorpusAnalysis(spark, input_path, output_path, window=3)

"""Streaming jobs produce exactly-once results despite redelivery and restarts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bibliomill.functions.text import decode_utf8
from bibliomill.operators.catalog import header_columns
from bibliomill.plans import inputs, streams, streams_sql
from bibliomill.session import shared_folder
from bibliomill.sources.tables import read_table
from bibliomill.streaming.lines import DailyTopWords, RunningWordCount
from bibliomill.streaming.updates import (
    DateSuccess,
    LibraryTotals,
    NewAuthorYears,
    SimilarityAlerts,
)
from tests.support import assert_matches_sql, collect_sorted_rows

# Maps each streaming job class to the reference SQL for its expected result.
JOBS = {
    RunningWordCount: streams_sql.STREAM_WORD_COUNT,
    DailyTopWords: streams_sql.STREAM_DAILY_TOP_WORDS,
    DateSuccess: streams_sql.STREAM_DATE_SUCCESS,
    SimilarityAlerts: streams_sql.STREAM_SIMILARITY_ALERTS,
    NewAuthorYears: streams_sql.STREAM_AUTHOR_YEARS,
    LibraryTotals: streams_sql.STREAM_CATALOG_COUNTS,
}


@pytest.mark.parametrize("kind", JOBS)
def test_recovers_from_crash_between_sink_write_and_checkpoint_commit(
    spark, odd_dir, tmp_path, kind
):
    job_dir = str(tmp_path / "job")
    input_dir = str(tmp_path / "inbox")
    static_inputs = (
        [inputs.books(spark, odd_dir)]
        if kind in (SimilarityAlerts, NewAuthorYears, LibraryTotals)
        else []
    )
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    deduplicates_input = kind is not RunningWordCount
    source_df = read_table(spark, odd_dir, kind.source)
    in_first_batch = F.hash(*source_df.columns) % 2 == 0
    rdd_checkpoint_glob = f"{Path(spark.sparkContext.getCheckpointDir()).name}/rdd-*"

    def append_and_run(batch_df):
        batch_df.write.mode("append").parquet(input_dir)
        job = kind(spark, job_dir, *static_inputs)
        existing_checkpoints = set(shared_dir.glob(rdd_checkpoint_glob))
        job.catch_up(job.watch(input_dir))
        assert (
            set(shared_dir.glob(rdd_checkpoint_glob)) <= existing_checkpoints
        ), "batches must not pile up checkpoints"
        return job

    append_and_run(source_df.filter(in_first_batch))
    # Delete the checkpoint's commit files so Spark treats the first batch as incomplete and replays it.
    for commit_file in ("0", ".0.crc"):
        Path(job_dir, "checkpoint", "commits", commit_file).unlink()
    job = append_and_run(
        source_df if deduplicates_input else source_df.filter(~in_first_batch)
    )

    assert not job.result().isEmpty()
    assert_matches_sql(job.result(), JOBS[kind], odd_dir)


def test_each_upload_is_catalogued_once(spark, any_dir):
    uploads_df = inputs.uploaded_books(spark, any_dir).filter(F.length("content") > 0)
    expected_df = uploads_df.withColumn("text", decode_utf8(F.col("content"))).select(
        "file_name", *header_columns()
    )
    assert collect_sorted_rows(
        streams.stream_folder_catalog(spark, any_dir)
    ) == collect_sorted_rows(expected_df)

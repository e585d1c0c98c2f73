"""Tests for streaming from a directory where many file names contain brackets."""

from bibliomill.streaming.uploads import UploadCatalog


def test_micro_batch_does_not_trigger_extra_file_listing_job(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    file_names = [f"scan [{i}].txt" for i in range(40)]
    input_dir.mkdir()
    for file_name in file_names:
        (input_dir / file_name).write_text("Title: The Salt Road")
    job = UploadCatalog(spark, str(tmp_path / "job"))

    query = job.start(job.watch(str(input_dir)))
    query.awaitTermination()

    assert sorted(row.file_name for row in job.result().collect()) == sorted(file_names)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1
    )

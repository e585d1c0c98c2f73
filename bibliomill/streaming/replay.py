"""Replay a stored table through a job as if it were arriving live, for backfills or testing.

The rows are delivered in batches. A streaming job is stopped after each batch and resumed from its
checkpoint for the next, as it would be under a scheduler.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.jobs.maintained import IncrementalTable
from bibliomill.session import create_scratch_folder
from bibliomill.sources.filesystem import Location
from bibliomill.sources.folders import write_files
from bibliomill.streaming.base import StreamJob, batch_name

NUM_BATCHES = 3


def replay_batches(
    table: IncrementalTable, updates: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Apply the change feed to ``table`` in batches, in order of arrival, and return its content."""
    table.start()
    batch_index = _arrival_batch_index(updates, num_batches)
    for batch_id in range(num_batches):
        table.apply(batch_name(batch_id), updates.filter(batch_index == batch_id))
    return table.current()


def replay_updates(
    job: StreamJob, updates: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Stream the change feed through ``job`` in order of arrival, and return its result."""
    return _replay_table(job, updates, _arrival_batch_index(updates, num_batches))


def replay_lines(
    job: StreamJob, lines: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Stream lines through ``job`` and return its result. Hashing spreads each day's lines across batches."""
    return _replay_table(
        job, lines, F.pmod(F.hash("file_path", "line_no"), F.lit(num_batches))
    )


def replay_uploads(
    job: StreamJob, files: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Write ``(file_name, content)`` rows as files, stream them through ``job`` and return its result."""
    input_dir = create_scratch_folder(job.spark)
    stream = job.watch(input_dir)
    batch_index = F.pmod(F.hash("file_name"), F.lit(num_batches))
    for batch_id in range(num_batches):
        write_files(files.filter(batch_index == batch_id), input_dir)
        job.catch_up(stream)
    return job.result()


def _arrival_batch_index(updates: DataFrame, num_batches: int) -> Column:
    """Return each update's zero-based batch index, splitting the ``received_at`` range into equal intervals."""
    received_seconds = F.unix_seconds("received_at")
    start, end = (
        seconds or 0
        for seconds in updates.agg(
            F.min(received_seconds), F.max(received_seconds)
        ).first()
    )
    return F.floor((received_seconds - start) * num_batches / (end - start + 1))


def _replay_table(job: StreamJob, df: DataFrame, batch_index: Column) -> DataFrame:
    root = Location(job.spark, create_scratch_folder(job.spark))
    staging_dir = root / "waiting"
    input_dir = root / "inbox"
    df.withColumn("lot", batch_index).write.partitionBy("lot").parquet(staging_dir.path)
    input_dir.make_folder()
    stream = job.watch(input_dir.path)
    for batch_id in sorted(
        int(name.removeprefix("lot="))
        for name in staging_dir.names()
        if name.startswith("lot=")
    ):
        (staging_dir / f"lot={batch_id}").move_to(input_dir / str(batch_id))
        job.catch_up(stream)
    return job.result()

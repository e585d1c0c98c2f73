"""Helpers for Spark sessions, shared scratch storage and reliable checkpoints that survive executor loss."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bibliomill.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Enlarge the codegen cache because iterative and incremental jobs rebuild the same plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_MAX_TASKS = 200_000

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("bibliomill")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def scoped_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` without affecting other jobs."""
    scoped = spark.newSession()
    defaults = scoped.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value:
            # Spark rejects changes to application-level configs, which all sessions share anyway.
            with suppress(AnalysisException):
                scoped.conf.set(key, value)
    for key, value in settings.items():
        scoped.conf.set(key, str(value))
    return scoped


def available_cores(spark: SparkSession) -> int:
    """Return the number of tasks that can currently run in parallel, based on ``defaultParallelism``."""
    return spark.sparkContext.defaultParallelism


def estimate_num_tasks(
    spark: SparkSession, total_work: float | None, work_per_task: float
) -> int:
    """Estimate the task count for a measured workload, with at least one task per core.

    Use this for stages that are expensive relative to their input size, whose partitions AQE would otherwise coalesce.
    """
    return max(
        available_cores(spark),
        min(math.ceil((total_work or 0) / work_per_task), _MAX_TASKS),
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="bibliomill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the shared folder that is deleted when the application exits."""
    return (
        Location(spark, shared_folder(spark))
        .make_temporary_child(f"bibliomill-{uuid.uuid4().hex}")
        .path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that it has size statistics and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def caching() -> Iterator[Materializer]:
    """Yield a materializer that keeps DataFrames :func:`cached` until the block exits and leaves no files behind."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

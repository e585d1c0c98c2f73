"""Session setup and base classes for streaming jobs with file sources and exactly-once sinks."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bibliomill.errors import require_positive
from bibliomill.session import (
    Materializer,
    caching,
    available_cores,
    scoped_session,
    create_small_dataframe,
)
from bibliomill.sources.filesystem import Location
from bibliomill.sources.store import Store, Table
from bibliomill.sources.tables import SCHEMAS

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Derive a session from ``spark`` with streaming defaults, preserving the caller's state store settings.

    Late rows are always processed, so there is no watermark to evict state. RocksDB keeps that state
    on disk instead of on the executor heap. Unlike batch queries, a stream can't coalesce small partitions,
    and its partition count is fixed on the first run, so size ``state_partitions`` for the expected state.
    It defaults to the larger of the core count and the session's shuffle partition setting, if set.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": available_cores(
            spark
        ),
    }
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if state_partitions is None:
        state_partitions = max(
            available_cores(spark),
            int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        )
    require_positive(state_partitions=state_partitions)
    return scoped_session(
        spark, {**missing_settings, "spark.sql.shuffle.partitions": state_partitions}
    )


class StreamJob(ABC):
    """A streaming job over rows of the table ``source``, with its checkpoint and result under one folder."""

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def watch(self, input_dir: str, state_partitions: int | None = None) -> DataFrame:
        """Stream Parquet files from ``input_dir`` and its subfolders, in micro-batches of bounded size."""
        reader = create_stream_session(self.spark, state_partitions).readStream.schema(
            SCHEMAS[self.source]
        )
        batch_bytes = _BATCH_BYTES_PER_CORE * available_cores(self.spark)
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
        ).parquet(input_dir)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to Spark and defaults to ``availableNow=True``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""


class MergingJob(StreamJob):
    """A job that merges each micro-batch's changed rows into ``table``.

    Spark retries interrupted batches. The store tracks committed batch IDs, so a retried
    batch is never merged twice.
    """

    table: Table

    def result(self) -> DataFrame:
        return self._store().read(self.table)

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming query, which runs in update mode."""

    def _summarize(self, batch_df: DataFrame, cache: Materializer) -> DataFrame:
        """Convert a batch of :meth:`_changes` to rows of ``table``. ``cache`` persists data until the commit."""
        return batch_df

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        store = self._store()

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if store.has(batch_name(batch_id)):
                # The state store only advances if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                with caching() as cache:
                    store.commit(
                        batch_name(batch_id),
                        {self.table: self._summarize(batch_df, cache)},
                    )

        return (
            self._changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(merge_batch)
        )

    def _store(self) -> Store:
        return Store(self.spark, f"{self.folder}/result")


class AppendingJob(StreamJob):
    """A job that appends rows of ``schema`` to a Parquet table, exactly once."""

    schema: str

    def result(self) -> DataFrame:
        folder = Location(self.spark, self.folder) / "result"
        if not folder.exists():
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder.path)

    @abstractmethod
    def _rows(self, stream: DataFrame) -> DataFrame:
        """Build the streaming query, which runs in append mode."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._rows(stream)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/result")
        )


def batch_name(batch_id: int) -> str:
    """Return the name that identifies ``batch_id`` in a store's commit log."""
    return f"batch-{batch_id}"

"""Streaming jobs that ingest whole files from a monitored directory."""

from pyspark.sql import DataFrame

from bibliomill.operators.catalog import HEADER_SCHEMA, header_columns
from bibliomill.sources.filesystem import Location
from bibliomill.sources.folders import read_whole_file_stream
from bibliomill.streaming.base import AppendingJob, create_stream_session

_FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.sources.ignoreDataLocality": "true",
}


class UploadCatalog(AppendingJob):
    """Streaming job that records the file name and header fields of each uploaded book."""

    schema = f"file_name string, {HEADER_SCHEMA}"

    def watch(self, input_dir: str, state_partitions: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of the ``*.txt`` files in ``input_dir`` and its subdirectories.

        Spark lists each micro-batch's files again, with an extra lookup for each name containing a
        bracket. On a mounted filesystem, listing on the driver is cheaper than running a job and
        collecting its results, so parallel listing is disabled there unless explicitly configured.
        """
        session = create_stream_session(self.spark, state_partitions)
        if Location(session, input_dir).path.startswith("file:"):
            for key, value in _FILE_LISTING_SETTINGS.items():
                if self.spark.conf.get(key, None) is None:
                    session.conf.set(key, value)
        return read_whole_file_stream(session, input_dir)

    def _rows(self, stream: DataFrame) -> DataFrame:
        return stream.select("file_name", *header_columns())

"""A persistent inverted index that maps each word to the lines containing it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.operators.concordance import build_line_postings, merge_postings

_NUM_BUCKETS = 16
_SCHEMA = "word string, file_path string, occurrences bigint, line_nos array<bigint>, is_part boolean, bucket int"


class WordIndex:
    """A Parquet index, partitioned by word hash bucket and sorted by word so that lookups skip most files.

    The posting list of a frequent word in a very large file is stored as several smaller chunks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def build(self, lines_df: DataFrame) -> None:
        """Build the index from ``(file_path, line_no, line)`` rows. The folder must not already exist."""
        postings_df = build_line_postings(lines_df).withColumn(
            "bucket", _bucket_id(F.col("word"))
        )
        # Postings are several times larger than the input lines, so write them without a shuffle.
        postings_df.sortWithinPartitions("bucket", "word").write.partitionBy(
            "bucket"
        ).parquet(self._folder)

    def lookup(self, word: str) -> DataFrame:
        """Return the ``(word, file_path, occurrences, line_nos)`` rows for one word."""
        return merge_postings(
            self._scan().filter(
                (F.col("bucket") == _bucket_id(F.lit(word))) & (F.col("word") == word)
            )
        )

    def entries(self) -> DataFrame:
        """Return the ``(word, file_path, occurrences, line_nos)`` rows for all words."""
        return merge_postings(self._scan())

    def _scan(self) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(self._folder)


def _bucket_id(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(_NUM_BUCKETS))

"""Streaming jobs that process ``text_lines`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.functions import text
from bibliomill.functions.times import utc_date
from bibliomill.operators.ranking import top_per_group
from bibliomill.operators.word_count import COUNT_SCHEMA, count_words, sum_counts
from bibliomill.session import Materializer
from bibliomill.sources.store import Table
from bibliomill.streaming.base import MergingJob


class RunningWordCount(MergingJob):
    """Maintain a running count per word. Counts are additive, so batches need no streaming state."""

    source = "text_lines"
    table = Table("word_counts", COUNT_SCHEMA, sum_counts)

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream.select("line")

    def _summarize(self, batch_df: DataFrame, cache: Materializer) -> DataFrame:
        return count_words(batch_df)


class DailyTopWords(MergingJob):
    """Track the top ``k`` terms per UTC day. Lines are deduplicated, and late ones count toward their event date.

    Counts only increase, so a day's new top terms come from its previous top terms and those the batch
    updated. Only the top terms are stored; all other counts stay in the state store.
    """

    source = "text_lines"

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self._k = k
        self.table = Table(
            "top_words",
            "day date, position int, word string, count bigint",
            self._merge,
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        lines = stream.dropna(subset=["line", "written_at"]).dropDuplicates(
            ["file_path", "line_no"]
        )
        words = lines.select(
            utc_date("written_at").alias("day"),
            F.explode(text.terms("line")).alias("word"),
        )
        return words.groupBy("day", "word").count()

    def _summarize(self, batch_df: DataFrame, cache: Materializer) -> DataFrame:
        return self._leaders(batch_df)

    def _merge(self, top_words: DataFrame) -> DataFrame:
        return self._leaders(
            top_words.groupBy("day", "word").agg(F.max("count").alias("count"))
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        top_words = top_per_group(counts, ["day"], [F.desc("count"), "word"], self._k)
        return top_words.select("day", "position", "word", "count")

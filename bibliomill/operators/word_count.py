"""Token and word counts, and the reports derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.functions import text
from bibliomill.operators.joins import lookup_join
from bibliomill.operators.ranking import mode_with_count, running_totals
from bibliomill.session import available_cores, materialize, estimate_num_tasks

COUNT_SCHEMA = "word string, count bigint"
PROFILE_TASK_BYTES = 2 * 1024 * 1024


def count_words(
    df: DataFrame,
    text_col: str = "line",
    *,
    strip_punctuation: bool = True,
    lowercase: bool = False,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count the words in a text column, returning ``(*by, word, count)``.

    Map-side aggregation means that even a very frequent word shuffles only one row per task.
    Each occurrence adds its row's ``weight`` (default 1); a weight of -1 retracts the row's words.
    """
    tokens = text.words(text_col) if strip_punctuation else text.tokens(text_col)
    weight = F.lit(1) if weight is None else weight
    counts = sum_counts(
        df.select(*by, weight.alias("count"), F.explode(tokens).alias("word")), by
    )
    return (
        sum_counts(counts.withColumn("word", text.ascii_lower("word")), by)
        if lowercase
        else counts
    )


def sum_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the partial counts for each word."""
    return counts.groupBy(*by, "word").agg(F.sum("count").alias("count"))


def word_dictionary(counts: DataFrame) -> DataFrame:
    """Rank words in byte order and by descending frequency, with their cumulative share of occurrences."""
    alphabetical = running_totals(counts, ["word"], {"position": F.lit(1)})
    by_frequency = running_totals(
        alphabetical,
        [F.desc("count"), "word"],
        {"frequency_position": F.lit(1), "covered": F.col("count")},
    )
    total = by_frequency.agg(F.sum("count")).first()[0]
    share = F.col("covered") / F.lit(total).cast("bigint")
    return by_frequency.select(
        "word",
        "count",
        "position",
        "frequency_position",
        share.alias("cumulative_share"),
    )


def file_profiles(lines: DataFrame, task_bytes: int = PROFILE_TASK_BYTES) -> DataFrame:
    """Count each file's lines, words, distinct words and single-occurrence words, and find its top word.

    Small files repeat few words, so their counts use far more memory than their text. Their lines
    are repartitioned by file, about ``task_bytes`` per task, and aggregated within each partition.
    Larger files are shuffled by word. File sizes take an extra pass, so ``lines`` should be cheap to read.
    """
    spark, size = lines.sparkSession, F.col("size")
    # Use a non-null join key so that lines without a path are sized and partitioned like any other file.
    keyed = lines.select(
        "file_path", "line", text.null_to_empty("file_path").alias("key")
    )
    sizes = materialize(
        keyed.groupBy("key").agg(
            F.sum(F.octet_length(text.null_to_empty("line")) + 1).alias("size")
        )
    )
    num_tasks = estimate_num_tasks(
        spark, sizes.filter(size <= task_bytes).agg(F.sum(size)).first()[0], task_bytes
    )
    if num_tasks <= available_cores(spark):
        # There are too few small files to fill the tasks, so handling them separately would save no memory.
        return _aggregate_file_profiles(lines)
    large_files = sizes.filter(size > task_bytes).select("key")
    small, large = (
        lookup_join(keyed, large_files, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    return _aggregate_file_profiles(small.repartition(num_tasks, "file_path")).union(
        _aggregate_file_profiles(large)
    )


def _aggregate_file_profiles(lines: DataFrame) -> DataFrame:
    # Append a null sentinel to each line to count lines in the same pass and retain files with no words.
    with_sentinel = F.array_append(
        text.words(text.null_to_empty("line")), F.lit(None).cast("string")
    )
    counts = (
        lines.select("file_path", F.explode(with_sentinel).alias("word"))
        .groupBy("file_path", "word")
        .count()
    )
    is_word = F.col("word").isNotNull()
    count = F.col("count")
    top_word = mode_with_count("word", "count")
    return counts.groupBy("file_path").agg(
        F.sum(F.when(~is_word, count)).alias("lines"),
        F.sum(F.when(is_word, count).otherwise(0)).alias("words"),
        F.count("word").alias("distinct_words"),
        F.count_if(is_word & (count == 1)).alias("single_words"),
        top_word["value"].alias("top_word"),
        F.coalesce(top_word["count"], F.lit(0)).alias("top_word_count"),
    )


def spelling_variants(token_counts: DataFrame) -> DataFrame:
    """Group raw token counts by punctuation-stripped word. Tokens with nothing left are grouped under ``''``."""
    forms = token_counts.select(
        text.strip_punctuation("word").alias("word"),
        F.col("word").alias("form"),
        "count",
    )
    top_form = mode_with_count("form", "count")
    return forms.groupBy("word").agg(
        F.sum("count").alias("count"),
        F.count("*").alias("forms"),
        top_form["value"].alias("top_form"),
        top_form["count"].alias("top_form_count"),
    )

"""Queries for word counts and derived statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.functions import text
from bibliomill.jobs.concordance import WordIndex
from bibliomill.jobs.word_count import (
    RestartableWordCount,
    write_counts_per_folder,
    merge_count_folders,
    run_word_count,
)
from bibliomill.operators import concordance, sketches, word_count
from bibliomill.plans import inputs
from bibliomill.plans.files import SPLIT_BYTES
from bibliomill.session import create_scratch_folder
from bibliomill.sources.folders import read_line_files
from bibliomill.sources.tables import read_table, read_text_table


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove everything except ASCII letters, digits and whitespace from each line."""
    return inputs.lines(spark, data_dir).select(
        "file_path", "line_no", text.strip_punctuation("line").alias("line")
    )


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per raw token."""
    return inputs.lines(spark, data_dir).select(
        "file_path", "line_no", F.explode(text.tokens("line")).alias("word")
    )


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw token."""
    return word_count.count_words(
        inputs.lines(spark, data_dir), strip_punctuation=False
    )


def word_count_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word after stripping punctuation."""
    return word_count.count_words(inputs.lines(spark, data_dir))


def sorted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the full book texts, sorted by word in byte order."""
    return word_count.count_words(inputs.books(spark, data_dir), "text").orderBy("word")


def word_count_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-insensitive word counts for the documents table."""
    return word_count.count_words(
        read_text_table(spark, data_dir, "documents"), "text", lowercase=True
    )


def word_count_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw tokens and write the sorted counts to an output folder."""
    return run_word_count(
        spark,
        inputs.lines_path(data_dir),
        inputs.new_output_path(spark),
        strip_punctuation=False,
    )


def word_count_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sorted word counts with punctuation stripped, using an explicit input split size."""
    return run_word_count(
        spark,
        inputs.lines_path(data_dir),
        inputs.new_output_path(spark),
        max_split_bytes=SPLIT_BYTES,
    )


def word_count_folder_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the upload folder, simulating a restart between staging and publishing."""
    counts = word_count.count_words(
        read_line_files(spark, inputs.stage_uploads(spark, data_dir))
    )
    output_path = inputs.new_output_path(spark)
    RestartableWordCount(spark, output_path).stage(counts)
    return RestartableWordCount(spark, output_path).run(counts)


def word_count_merge_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts per input folder, then merge the outputs."""
    scratch_dir = create_scratch_folder(spark)
    write_counts_per_folder(inputs.lines(spark, data_dir), f"{scratch_dir}/separate")
    return merge_count_folders(
        spark,
        [f"{scratch_dir}/separate"],
        f"{scratch_dir}/merged",
        f"{scratch_dir}/rejects",
    )


def word_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words in byte order and by frequency, with their cumulative share of all occurrences."""
    return word_count.word_dictionary(word_count_clean(spark, data_dir))


def file_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's line and word counts, vocabulary size and most frequent word."""
    return word_count.file_profiles(inputs.lines(spark, data_dir))


def word_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw token variants of each cleaned word to show what cleaning discards."""
    return word_count.spelling_variants(word_count_raw(spark, data_dir))


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct files for each bigram."""
    return concordance.count_bigrams(read_table(spark, data_dir, "text_lines"))


def word_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an inverted index from words to files and line numbers."""
    index = WordIndex(spark, inputs.new_output_path(spark))
    index.build(read_table(spark, data_dir, "text_lines"))
    return index.entries()


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per file and for the whole corpus."""
    return sketches.distinct_words(inputs.lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for heavy hitters: words that each make up at least 0.1% of the corpus."""
    return sketches.frequent_words(inputs.lines(spark, data_dir))

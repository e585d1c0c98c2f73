"""Bigram counts and a line-level inverted index.

Both operators take ``(file_path, line_no, line)`` rows and deduplicate them. They process chunks of
consecutive lines (the ``stretch`` column), so a very large file is split across many tasks.
Tokenization greatly expands each line, so the number of tasks scales with the size of the text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibliomill.functions import text
from bibliomill.operators.joins import broadcast_if_small
from bibliomill.session import materialize, estimate_num_tasks

STRETCH_LINES = 4096
TASK_BYTES = 8 * 1024 * 1024

_STRETCH = ("file_path", "stretch")


def count_bigrams(lines: DataFrame, stretch_lines: int = STRETCH_LINES) -> DataFrame:
    """Count occurrences and files per bigram, including bigrams that span line breaks."""
    valid_lines = lines.dropna(subset=["file_path", "line_no"])
    # Each task aggregates its bigrams twice, per file and overall, so it gets half as much text.
    lines, small_file_tasks, large_file_tasks = _chunk_lines(
        valid_lines, stretch_lines, TASK_BYTES // 2
    )
    large_file_lines = lines.filter("is_part")
    last_lines = large_file_lines.groupBy(*_STRETCH).agg(
        F.max_by("line", "line_no").alias("line")
    )
    file_window = Window.partitionBy("file_path").orderBy("stretch")
    last_word = F.element_at(text.words("line"), -1)
    # Prepend each chunk's last word to the next chunk as a synthetic line that sorts first.
    overlap_cols = {
        "line_no": F.lit(-(2**63)),
        "line": F.lag(last_word).over(file_window),
    }
    overlap_lines = last_lines.withColumns(overlap_cols).dropna(subset=["line"])

    bigram_cols = ["first_word", "second_word"]
    chunk_counts = _count_bigrams_per_chunk(
        large_file_lines.unionByName(overlap_lines, allowMissingColumns=True),
        large_file_tasks,
    )
    large_file_counts = chunk_counts.groupBy("file_path", *bigram_cols).agg(
        F.sum("count").alias("count")
    )
    small_file_counts = _count_bigrams_per_chunk(
        lines.filter("NOT is_part"), small_file_tasks
    ).drop("stretch")
    per_file_counts = small_file_counts.unionByName(large_file_counts)
    return per_file_counts.groupBy(*bigram_cols).agg(
        F.sum("count").alias("count"), F.count("*").alias("files")
    )


def build_line_postings(
    lines: DataFrame, stretch_lines: int = STRETCH_LINES
) -> DataFrame:
    """Build ``(word, file_path, occurrences, line_nos, is_part)`` per chunk, which bounds posting list size.

    ``is_part`` marks the rows of files that span multiple chunks.
    """
    lines, small_file_tasks, large_file_tasks = _chunk_lines(
        lines, stretch_lines, TASK_BYTES
    )
    return (
        _deduplicate_lines(lines, small_file_tasks + large_file_tasks)
        .select(
            *_STRETCH, "is_part", "line_no", F.explode(text.words("line")).alias("word")
        )
        .groupBy("word", *_STRETCH, "is_part")
        .agg(
            F.count("*").alias("occurrences"),
            F.sort_array(F.collect_list("line_no")).alias("line_nos"),
        )
        .select(
            "word",
            "file_path",
            "occurrences",
            F.array_distinct("line_nos").alias("line_nos"),
            "is_part",
        )
    )


def merge_postings(postings: DataFrame) -> DataFrame:
    """Merge the chunks from :func:`build_line_postings` into one ascending list per word and file."""
    merged = (
        postings.filter("is_part")
        .groupBy("word", "file_path")
        .agg(F.sum("occurrences"), F.sort_array(F.flatten(F.collect_list("line_nos"))))
    )
    return (
        postings.filter("NOT is_part")
        .select("word", "file_path", "occurrences", "line_nos")
        .union(merged)
    )


def _chunk_lines(
    lines: DataFrame, stretch_lines: int, task_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return lines containing words, with ``stretch`` and ``is_part``, and task counts for small and large files."""
    first_chunk, last_chunk = (
        F.floor(agg_fn("line_no") / stretch_lines) for agg_fn in (F.min, F.max)
    )
    num_bytes = F.sum(F.octet_length("line"))
    file_stats = materialize(
        lines.groupBy("file_path").agg(
            (first_chunk != last_chunk).alias("is_part"), num_bytes.alias("bytes")
        )
    )
    sizes = dict(file_stats.groupBy("is_part").agg(F.sum("bytes")).collect())
    small_file_tasks, large_file_tasks = (
        estimate_num_tasks(lines.sparkSession, sizes.get(is_large), task_bytes)
        for is_large in (False, True)
    )

    large_files = broadcast_if_small(file_stats.filter("is_part").drop("bytes"))
    chunk_id = F.floor(F.col("line_no") / stretch_lines)
    lines_with_words = lines.filter(text.has_word("line")).select(
        "file_path", chunk_id.alias("stretch"), "line_no", "line"
    )
    flagged = lines_with_words.join(large_files, "file_path", "left").withColumn(
        "is_part", F.isnotnull("is_part")
    )
    return flagged, small_file_tasks, large_file_tasks


def _count_bigrams_per_chunk(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``(file_path, stretch, first_word, second_word, count)``, aggregated within each chunk's partition."""
    prev_word = F.lag(F.element_at("words", -1)).over(
        Window.partitionBy(*_STRETCH).orderBy("line_no")
    )
    with_shifted_words = (
        _deduplicate_lines(lines, num_partitions)
        .withColumn("words", text.words("line"))
        .select(
            *_STRETCH,
            "words",
            F.concat(F.array(prev_word), F.col("words")).alias("shifted")
        )
    )
    bigrams = with_shifted_words.select(
        *_STRETCH,
        F.inline(F.arrays_zip("shifted", "words")).alias("first_word", "second_word")
    )
    return (
        bigrams.dropna(subset=["first_word", "second_word"])
        .groupBy(*bigrams.columns)
        .count()
    )


def _deduplicate_lines(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate lines, leaving them partitioned by chunk and sorted by line number for the next step."""
    prev_line_no = F.lag("line_no").over(
        Window.partitionBy(*_STRETCH).orderBy("line_no")
    )
    flagged = lines.repartition(num_partitions, *_STRETCH).withColumn(
        "repeat", prev_line_no.eqNullSafe(F.col("line_no"))
    )
    return flagged.filter("NOT repeat").drop("repeat")

"""Deduplicate runs of lines across a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is a run of lines just long enough to qualify for removal. Its *fingerprint* is the line
with the lowest hash, so identical windows always share one. Each fingerprint is joined to its first
occurrence in the corpus, and the match is extended in both directions. A common line may first occur
in a different context, so windows left unmatched are compared with each other by a hash of all their
lines. This finds every duplicate without generating all pairs of positions.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.functions.binding import evaluate_once
from bibliomill.llm.columns import join_annotations, document_key
from bibliomill.operators.joins import salted_join
from bibliomill.session import materialize

MIN_LINES = 3
MIN_CHARS = 150


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines or ``min_chars`` characters that occurred earlier.

    Occurrences are ordered by document id and then line number, so the first occurrence of every line
    is kept. Null ids sort last, and ties on id are broken by text hash. Lines are split on line feeds
    and trimmed before comparison. Blank lines are ignored when matching and are removed only when
    they fall inside a duplicate run.

    All rows are preserved, with the text rewritten and ``removed_lines`` added or replaced. A text that loses
    all its lines becomes empty; null and empty texts are unchanged. Rows with the same id and text count as
    one document and get the same result. Text length is unlimited, and empty input produces empty output.
    """
    require_positive(min_lines=min_lines, min_chars=min_chars)
    key = document_key(doc_id, text)
    radius = max(min_lines - 1, 1)
    fingerprints = materialize(
        _winnow_fingerprints(
            docs.select(key, text).toDF("key", "text"), radius, min_lines, min_chars
        )
    )
    position = F.struct("key", F.col("numbers")[radius])
    hashes = F.col("hashes")
    line_numbers = F.col("numbers")

    def count_matching_lines(direction: int) -> Column:
        indices = (radius + direction * offset for offset in range(1, radius + 1))
        return _count_leading_true(
            hashes[index] == F.col("first_hashes")[index] for index in indices
        )

    repeat_occurrences = _find_repeat_occurrences(
        fingerprints.withColumn("hash", hashes[radius]), position, first_hashes=hashes
    )
    matches = materialize(
        repeat_occurrences.select(
            *fingerprints.columns,
            count_matching_lines(-1).alias("up"),
            count_matching_lines(1).alias("down")
        )
    )
    run_bounds = [
        line_numbers[radius - F.col("up")].alias("top"),
        line_numbers[radius + F.col("down")].alias("bottom"),
    ]

    def is_matched(window: Column) -> Column:
        return (window["up"] <= F.col("up")) & (window["down"] <= F.col("down"))

    extended_matches = matches.filter(F.exists("windows", is_matched)).select(
        "key", *run_bounds
    )
    unmatched_windows = matches.select(
        "key",
        hashes,
        line_numbers,
        F.inline(F.filter("windows", lambda window: ~is_matched(window))),
    )
    window_hash = F.xxhash64(
        F.slice(hashes, radius + 1 - F.col("up"), F.col("up") + F.col("down") + 1)
    )
    duplicate_windows = _find_repeat_occurrences(
        unmatched_windows.select("key", *run_bounds, window_hash.alias("hash")),
        F.struct("key", "top"),
    )

    duplicate_runs = extended_matches.union(
        duplicate_windows.select(*extended_matches.columns)
    )
    duplicate_lines = duplicate_runs.select(
        "key", F.explode(F.sequence("top", "bottom")).alias("number")
    )
    lines_to_remove = materialize(
        duplicate_lines.groupBy("key").agg(F.collect_set("number").alias("numbers"))
    )
    return join_annotations(
        docs,
        key,
        lines_to_remove,
        lambda annotation: {
            text: F.when(annotation.isNull(), F.col(text)).otherwise(
                _remove_lines(text, annotation["numbers"])
            ),
            "removed_lines": F.coalesce(F.array_size(annotation["numbers"]), F.lit(0)),
        },
    )


def _winnow_fingerprints(
    texts: DataFrame, radius: int, min_lines: int, min_chars: int
) -> DataFrame:
    """Return ``(key, hashes, numbers, windows)`` for each line whose hash is the rightmost minimum of some window.

    ``hashes`` and ``numbers`` cover that line and ``radius`` lines on either side, padded with nulls at the
    text boundaries. Each window is stored as the number of lines it extends ``up`` and ``down`` from that line.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    def build_contexts(lines: Column) -> Column:
        offsets = range(-radius, radius + 1)
        return F.transform(
            lines,
            lambda _, index: F.array(
                *(F.get(lines, index + offset) for offset in offsets)
            ),
        )

    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\v"))
    )
    non_blank_lines = F.filter(
        F.transform(trimmed_lines, build_line_struct), lambda line: line["chars"] > 0
    )
    contexts = texts.select(
        "key", F.explode(evaluate_once(non_blank_lines, build_contexts)).alias("near")
    )
    contexts = contexts.select("key", "near.hash", "near.number", "near.chars").toDF(
        "key", "hashes", "numbers", "chars"
    )

    hashes = F.col("hashes")
    line_lengths = F.col("chars")
    max_up = _count_leading_true(
        hashes[radius - offset] >= hashes[radius] for offset in range(1, radius + 1)
    )
    max_down = _count_leading_true(
        hashes[radius + offset] > hashes[radius] for offset in range(1, radius + 1)
    )

    def build_window(up: int, down: int) -> Column:
        num_chars = sum(
            line_lengths[index] for index in range(radius - up, radius + down + 1)
        )
        is_long_enough = F.lit(up + down + 1 >= min_lines) | (num_chars >= min_chars)
        is_minimum = (F.col("free_up") >= up) & (F.col("free_down") >= down)
        return F.when(
            is_minimum & is_long_enough,
            F.struct(F.lit(up).alias("up"), F.lit(down).alias("down")),
        )

    candidate_windows = F.array(
        *(
            build_window(up, down)
            for up in range(radius + 1)
            for down in range(radius + 1 - up)
        )
    )
    contexts = contexts.withColumns({"free_up": max_up, "free_down": max_down})
    return contexts.select(
        "key", hashes, "numbers", F.array_compact(candidate_windows).alias("windows")
    ).filter(F.size("windows") > 0)


def _count_leading_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions before the first false or null one."""
    failure_indices = [
        F.when(~condition.eqNullSafe(True), index)
        for index, condition in enumerate(conditions)
    ]
    return F.coalesce(*failure_indices, F.lit(len(failure_indices)))


def _find_repeat_occurrences(
    df: DataFrame, position: Column, **first_values: Column
) -> DataFrame:
    """Return rows whose ``hash`` occurs at an earlier position, with ``first_values`` taken from its first occurrence.

    The first position is computed with partial aggregation, and hot hashes are salted in the join.
    """
    first_value_aggs = (
        F.min_by(value, position).alias(name) for name, value in first_values.items()
    )
    first_occurrences = df.groupBy("hash").agg(
        F.count("*").alias("positions"),
        F.min(position).alias("first"),
        *first_value_aggs
    )
    duplicate_hashes = materialize(first_occurrences.filter(F.col("positions") > 1))
    return salted_join(df, duplicate_hashes, ["hash"]).filter(position > F.col("first"))


def _remove_lines(text: str, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based line numbers from the text."""

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda index: lines[index],
        )

    return F.array_join(evaluate_once(F.split(text, "\n"), filter_lines), "\n")

"""Tests for the word count jobs, count file I/O, and the concordance."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bibliomill.errors import OutputExistsError, UnfinishedOutputError
from bibliomill.jobs.concordance import WordIndex
from bibliomill.jobs.word_count import (
    RestartableWordCount,
    write_counts_per_folder,
    merge_count_folders,
    run_word_count,
)
from bibliomill.operators import concordance
from bibliomill.operators.word_count import COUNT_SCHEMA
from bibliomill.plans import words, words_sql
from bibliomill.sources.count_files import read_counts, write_counts
from bibliomill.sources.tables import read_table
from tests.brute_force import decode_lines, read_visible_uploads, word_counts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    inject_failure,
    physical_plan,
    collect_sorted_rows,
)


def written_lines(folder):
    return [
        line
        for part_file in sorted(Path(folder).glob("part-*"))
        for line in part_file.read_bytes().split(b"\n")[:-1]
    ]


def test_word_count_accepts_file_or_directory_input(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "first").write_text("Salt road, salt Road")
    (input_dir / "second").write_text("road-side road")

    run_word_count(spark, str(input_dir), str(tmp_path / "clean"), max_split_bytes=8)
    run_word_count(
        spark,
        str(input_dir / "first"),
        str(tmp_path / "raw"),
        strip_punctuation=False,
        lowercase=True,
    )

    assert written_lines(tmp_path / "clean") == [
        b"Road\t1",
        b"Salt\t1",
        b"road\t2",
        b"roadside\t1",
        b"salt\t1",
    ]
    assert written_lines(tmp_path / "raw") == [b"road\t1", b"road,\t1", b"salt\t2"]
    with pytest.raises(OutputExistsError):
        run_word_count(spark, str(input_dir), str(tmp_path / "clean"))


def test_counts_round_trip_and_are_sorted_across_part_files(
    spark, tmp_path, as_on_a_cluster
):
    edge_case_words = [
        '"hi',
        "null",
        "\\N",
        "a\x0bb",
        "\x0b",
        "\ufeff",
        "\u2028",
        "\uff21",
        "\U00010400",
        "#",
        "a\x00",
    ]
    counts = [(word, 2**40) for word in edge_case_words] + [
        (f"\ufeff{number}", 1) for number in range(30)
    ]
    write_counts(spark.createDataFrame(counts, COUNT_SCHEMA), str(tmp_path / "out"))

    assert len(list((tmp_path / "out").glob("part-*"))) > 2
    assert written_lines(tmp_path / "out") == [
        f"{word}\t{count}".encode() for word, count in sorted(counts)
    ]
    assert_same_rows(read_counts(spark, str(tmp_path / "out")).collect(), counts)


@pytest.mark.parametrize("split_bytes, ending", [(16, "\n"), (16, ""), (10**8, "\r\n")])
def test_read_counts_preserves_leading_bom_for_any_split_size(
    spark, tmp_path, settings, split_bytes, ending
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    counts = [
        ("\ufeffword", 1),
        ("word", 1),
        ("\ufeffword", 1),
        *((f"é{number}", number) for number in range(12)),
    ]
    (tmp_path / "marked").write_bytes(
        ("\n".join(f"{word}\t{count}" for word, count in counts) + ending).encode()
    )
    (tmp_path / "plain").write_text("word\t1\n")
    assert_same_rows(
        read_counts(spark, str(tmp_path)).collect(), [*counts, ("word", 1)]
    )


def test_writes_empty_output_for_folder_without_words(spark, tmp_path):
    rows = [("/a/1", "salt"), ("/blank/1", " "), ("/unreadable/1", None)]
    write_counts_per_folder(
        spark.createDataFrame(rows, "file_path string, line string"), f"{tmp_path}/each"
    )
    assert sorted(map(written_lines, (tmp_path / "each").glob("input=*"))) == [
        [],
        [],
        [b"salt\t1"],
    ]


def test_merge_recursively_reads_only_committed_attempts(spark, tmp_path):
    def merge(output_name, *input_dirs):
        return collect_sorted_rows(
            merge_count_folders(
                spark,
                input_dirs,
                f"{tmp_path}/{output_name}",
                f"{tmp_path}/{output_name}-rejects",
            )
        )

    runs_dir = f"{tmp_path}/runs"
    old_df, new_df = (
        spark.createDataFrame([("w", count)], COUNT_SCHEMA) for count in (1, 10)
    )
    job = RestartableWordCount(spark, f"{runs_dir}/monday/a")
    write_counts(old_df, f"{runs_dir}/plain [1]")
    job.stage(old_df)
    with pytest.raises(UnfinishedOutputError):
        merge("early", runs_dir)
    job.run(old_df)
    assert merge("first", runs_dir) == [("w", 2, 2)]
    job.run(new_df, replace=True)
    assert merge("second", runs_dir, f"{runs_dir}/monday") == [("w", 11, 2)]

    (tmp_path / "runs/stopped/_temporary").mkdir(parents=True)
    with pytest.raises(UnfinishedOutputError, match="stopped"):
        merge("third", runs_dir)


def test_merge_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic, intentionally malformed input lines.
    malformed_lines = [
        "no tab",
        "",
        "\t3",
        "a\tb",
        "a\t-1",
        "a\t1\t2",
        "two words\t1",
        "huge\t99999999999999999999",
    ]
    for name, lines in {
        "one": ["a\t1", "b\t2", *malformed_lines],
        "two": ["a\t10\r", "a\t100"],
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0").write_text("\n".join(lines))

    first_dir, second_dir, output_dir, rejects_dir = (
        str(tmp_path / name) for name in ("one", "two", "output", "rejects")
    )
    merged_df = merge_count_folders(
        spark, [first_dir, second_dir], output_dir, rejects_dir
    )

    assert collect_sorted_rows(merged_df) == [("a", 111, 2), ("b", 2, 1)]
    assert written_lines(output_dir) == [b"a\t111", b"b\t2"]
    assert sorted(
        row.line for row in spark.read.parquet(rejects_dir).collect()
    ) == sorted(malformed_lines)


def test_restart_and_replace(spark, tmp_path):
    job = RestartableWordCount(spark, str(tmp_path / "out"))
    first_df, second_df = (
        spark.createDataFrame([(word, 1)], COUNT_SCHEMA) for word in ("first", "second")
    )

    job.stage(second_df)
    with pytest.raises(Exception, match="stopped"):
        job.run(inject_failure(second_df))
    with pytest.raises(UnfinishedOutputError):
        job.read()
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert collect_sorted_rows(job.run(first_df)) == [("first", 1)]

    with pytest.raises(OutputExistsError):
        job.run(second_df)
    with pytest.raises(Exception, match="stopped"):
        job.run(inject_failure(second_df), replace=True)
    assert collect_sorted_rows(job.read()) == [("first", 1)]
    assert collect_sorted_rows(job.run(second_df, replace=True)) == [("second", 1)]

    merged_df = merge_count_folders(
        spark, [f"{tmp_path}/out"], f"{tmp_path}/merged", f"{tmp_path}/rejects"
    )
    assert collect_sorted_rows(merged_df) == [("second", 1, 1)]


def test_sorted_counts_use_byte_order(spark, library_dir, as_on_a_cluster):
    encoded_words = [
        row.word.encode()
        for row in words.sorted_word_counts(spark, library_dir).collect()
    ]
    assert encoded_words == sorted(encoded_words)


def test_folder_word_count_is_correct_after_restart(spark, any_dir):
    lines = [
        line
        for content in read_visible_uploads(any_dir).values()
        for line in decode_lines(content)
    ]
    assert_same_rows(
        words.word_count_folder_restart(spark, any_dir).collect(), word_counts(lines)
    )


@pytest.mark.parametrize("stretch_lines", [1, 10**13])
def test_concordance_is_independent_of_chunk_size(spark, odd_dir, stretch_lines):
    lines_df = read_table(spark, odd_dir, "text_lines")
    index_df = concordance.merge_postings(
        concordance.build_line_postings(lines_df, stretch_lines)
    )
    assert_matches_sql(
        concordance.count_bigrams(lines_df, stretch_lines),
        words_sql.WORD_PAIR_COUNTS,
        odd_dir,
    )
    assert_matches_sql(index_df, words_sql.WORD_LINE_INDEX, odd_dir)


def test_lookup_prunes_to_one_bucket(spark, odd_dir, tmp_path):
    index = WordIndex(spark, str(tmp_path / "index"))
    index.build(read_table(spark, odd_dir, "text_lines"))
    matches_df = index.lookup("wellknown")

    assert "EqualTo(word,wellknown)" in physical_plan(matches_df)
    assert "PartitionFilters: [isnotnull(bucket" in physical_plan(matches_df)
    assert (
        collect_sorted_rows(matches_df)
        == collect_sorted_rows(index.entries().filter(F.col("word") == "wellknown"))
        != []
    )

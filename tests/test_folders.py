"""Tests for reading folders of files with unusual names and contents."""

import gzip
import os
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from bibliomill.plans import files, inputs
from bibliomill.sources import folders
from tests.brute_force import decode_lines, read_visible_uploads
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "query, suffix", [(files.read_book_folder, ".txt"), (files.scan_whole_files, "")]
)
def test_whole_files(spark, any_dir, query, suffix):
    expected = [
        (name, content.decode(errors="replace"))
        for name, content in read_visible_uploads(any_dir, suffix).items()
    ]
    assert_same_rows(query(spark, any_dir).collect(), expected)


def test_lines(spark, any_dir):
    expected = [
        (name, line)
        for name, content in read_visible_uploads(any_dir).items()
        for line in decode_lines(content)
    ]
    assert_same_rows(files.read_line_folder(spark, any_dir).collect(), expected)
    assert_same_rows(
        files.scan_lines(spark, any_dir).collect(), [(line,) for _, line in expected]
    )


def test_encoding_audit(spark, any_dir):
    def detect_encoding(content):
        if content.isascii():
            return "ascii" if content else "empty"
        if content.decode(errors="ignore").encode() != content:
            return "not_utf8"
        return "utf8_bom" if content.startswith(b"\xef\xbb\xbf") else "utf8"

    counts, sizes = Counter(), Counter()
    for content in read_visible_uploads(any_dir, ".txt").values():
        declared = re.search(
            r"(?ai)character set encoding:\s*(\S+)", content.decode(errors="replace")
        )
        key = (declared[1] if declared else "", detect_encoding(content))
        counts[key] += 1
        sizes[key] += len(content)
    expected = [(*key, counts[key], sizes[key]) for key in counts]
    assert_same_rows(files.encoding_audit(spark, any_dir).collect(), expected)


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 1000])
def test_lines_are_read_exactly_once_for_any_split_size(spark, tmp_path, split_bytes):
    content = "\ufeffone\r\ntwo\r\r\n\nthrée\rfour".encode()
    (tmp_path / "lines").write_bytes(content)
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    lines = folders.read_line_files(spark, str(tmp_path), split_bytes)

    assert Counter(row.line for row in lines.collect()) == Counter(
        decode_lines(content)
    )
    assert len(content) / lines.rdd.getNumPartitions() <= split_bytes
    assert lines.sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_small_files_share_partitions_without_losing_lines(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": 3,
        }
    )
    # Synthetic data covering empty files, a BOM and deliberately invalid UTF-8.
    contents = [
        b"salt road\r\nsalt",
        b"",
        b"\n",
        b"\xef\xbb\xbfmarked",
        b"caf\xe9\rcut \xe2\x82",
    ] * 80
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.txt").write_bytes(content)

    lines = folders.read_line_files(spark, str(tmp_path))

    assert 3 <= lines.rdd.getNumPartitions() <= 4
    expected = [
        (f"{i}.txt", line)
        for i, content in enumerate(contents)
        for line in decode_lines(content)
    ]
    assert_same_rows(lines.select("file_name", "line").collect(), expected)


def test_small_file_partitions_respect_max_partition_bytes(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    for i in range(30):
        (tmp_path / f"{i}.txt").write_text("x" * 1000)
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")

    rows_per_partition = Counter(
        folders.read_line_files(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .collect()
    )

    assert max(rows_per_partition.values()) * 1000 <= 4096
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_table_scan_respects_split_size(spark, library_dir, monkeypatch):
    monkeypatch.setattr(
        files, "SPLIT_BYTES", os.path.getsize(inputs.lines_path(library_dir)) // 100
    )
    assert files.scan_split_size(spark, library_dir).rdd.getNumPartitions() >= 100


def test_read_books_respects_min_partitions(spark, tmp_path, large_dir):
    for i in range(120):
        (tmp_path / f"{i}.txt").write_text("text")
    books = folders.read_books(spark, f"{tmp_path}/*.txt", min_partitions=40)
    assert books.selectExpr("spark_partition_id()").distinct().count() >= 40
    assert (
        folders.read_books(
            spark, inputs.books_path(large_dir), min_partitions=40
        ).rdd.getNumPartitions()
        >= 40
    )


def test_rejects_table_missing_required_column(spark, odd_dir):
    with pytest.raises(ValueError, match="no string column 'line'"):
        folders.read_lines(spark, inputs.books_path(odd_dir))
    with pytest.raises(ValueError, match="no string column 'text'"):
        folders.read_books(spark, inputs.lines_path(odd_dir))


@pytest.mark.parametrize("stray", ["0.parquet", "z.parquet"])
def test_mixed_folder_requires_explicit_input_format(spark, tmp_path, stray):
    (tmp_path / "book.txt").write_text("text")
    (tmp_path / stray).write_text("stray")
    with pytest.raises(ValueError, match="both Parquet and other"):
        folders.read_books(spark, str(tmp_path))
    assert [
        row.text
        for row in folders.read_books(
            spark, str(tmp_path), input_format="files"
        ).collect()
    ] == ["text"]


def test_read_lines_supports_compressed_files(spark, tmp_path):
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (tmp_path / "plain").write_text("three")
    assert collect_sorted_rows(folders.read_lines(spark, str(tmp_path))) == [
        ("one",),
        ("three",),
        ("two",),
    ]


def test_read_books_accepts_glob_folder_or_table(spark, tmp_path):
    books_dir = tmp_path / "prêt + dépôt"
    books_dir.mkdir()
    (books_dir / "1.txt").write_text("one")
    (books_dir / "2.md").write_text("two")
    folder_df = folders.read_books(spark, str(books_dir))
    folder_df.write.parquet(str(tmp_path / "table"))

    assert collect_sorted_rows(folder_df) == [(f"file:{books_dir}/1.txt", "one")]
    assert collect_sorted_rows(folders.read_books(spark, f"{books_dir}/*.md")) == [
        (f"file:{books_dir}/2.md", "two")
    ]
    assert collect_sorted_rows(
        folders.read_books(spark, f"{tmp_path}/pr*/*.txt")
    ) == collect_sorted_rows(folder_df)
    assert collect_sorted_rows(
        folders.read_books(spark, str(tmp_path / "table"))
    ) == collect_sorted_rows(folder_df)


def test_write_files_preserves_bytes_and_rejects_unsafe_writes(spark, tmp_path):
    schema = "file_name string, content binary"
    assert (
        folders.write_files(
            spark.createDataFrame([("plain.gz", b"plain")], schema), str(tmp_path)
        )
        == 1
    )
    assert (tmp_path / "plain.gz").read_bytes() == b"plain"
    assert (
        folders.write_files(
            spark.createDataFrame([("plain.gz", b"plain")], schema), str(tmp_path)
        )
        == 1
    )
    with pytest.raises(PythonException, match="FileExistsError"):
        folders.write_files(
            spark.createDataFrame([("plain.gz", b"other")], schema), str(tmp_path)
        )
    with pytest.raises(PythonException, match="Not a file name"):
        folders.write_files(
            spark.createDataFrame([("../outside", b"")], schema), str(tmp_path)
        )

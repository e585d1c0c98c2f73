"""End-to-end CLI tests on a directory of books."""

import pytest

from bibliomill.cli import main
from tests.odd_library import book
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    (tmp_path / "books").mkdir()
    texts = [
        book("Ann", 2000, "salt road"),
        book("Bob", 2003, "salt sea"),
        book("Cy", 2003, "hill"),
        "no header",
    ]
    for i, text in enumerate(texts, 10):
        (tmp_path / "books" / f"{i}.txt").write_text(text)

    def run_command(command, status=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out.replace(" ", "")

    return run_command


def test_word_counts(run):
    run("word-count @books @first --raw --max-split-bytes 64")
    assert "exists already" in run("word-count @books @first", status=1)
    assert "does not exist" in run("word-count @missing @second", status=1)
    run("word-count @books @second --restartable")
    assert "replace" in run("word-count @books @second --restartable", status=1)
    run("word-count @books @second --replace")
    run("merge-counts @first --output @merged --rejects @rejects")


def test_metadata(run, spark, tmp_path):
    assert "date_success_pct|75.0" in run(
        "metadata-report @books/*.txt --output @report"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report/earliest_years")
    ) == [(1, 2000, 1), (2, 2003, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report/top_languages")
    ) == [(1, "ENGLISH", 3)]
    assert "|Bob|" in run("catalog @books @catalog")


def test_validation(run, spark, tmp_path):
    assert "|false|title,language|1|" in run(
        "validate @books @checked --require language title"
    )
    assert spark.read.parquet(f"{tmp_path}/checked/accepted").count() == 3
    assert "Unknown header field" in run(
        "validate @books @other --require colour", status=1
    )


def test_similarity_and_influence(run):
    similarity_output = run("similar-books @books --top 1 --vocab-size 2")
    assert "|11.txt|" in similarity_output and "|12.txt|" not in similarity_output
    assert "No book is named '9.txt'" in run(
        "similar-books @books --target 9.txt", status=1
    )
    assert "|influential|1|Ann|2|3|" in run("author-influence @books/*.txt")
    no_edges_output = run(
        "author-influence @books --window 2 --min-partitions 3 --input-format files"
    )
    assert (
        "Ann" not in no_edges_output
        and "author_year_count|3" in no_edges_output
        and "edges|0" in no_edges_output
    )
    assert "min_partitions must be positive" in run(
        "similar-books @books --min-partitions 0", status=1
    )
    assert "|book_metadata|4|3|" in run("analyze @books @analysis")


def test_updates_and_streams(run, odd_dir):
    assert "|/lib/new/1.txt|" in run(
        f"update history @history --books @books --updates {odd_dir}/book_updates.parquet"
    )
    assert run("stream upload-catalog @books @uploads").count(".txt|") == 4
    assert run("stream upload-catalog @books @uploads").count(".txt|") == 4
    assert "must be positive" in run(
        "stream upload-catalog @books @other --state-partitions 0", status=1
    )
    assert "--books" in run("stream alerts @feed @alerts", status=1)


def test_named_queries(run, odd_dir):
    assert "author_pagerank" in run("queries")
    assert "|72|" in run(f"query total_books {odd_dir} --output @total")

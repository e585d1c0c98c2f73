"""Tests for building the inverted word index."""

from bibliomill.jobs.concordance import WordIndex
from tests.work import collect_stage_metrics


def test_index_build_shuffles_lines_but_not_postings(spark, tmp_path):
    line_expr = "array_join(transform(sequence(id * 20, id * 20 + 19), number -> 'w' || number), ' ') AS line"
    lines_df = spark.range(500).selectExpr(
        "string(id div 50) AS file_path", "id % 50 AS line_no", line_expr
    )
    index = WordIndex(spark, str(tmp_path / "index"))

    assert (
        collect_stage_metrics(spark, lambda: index.build(lines_df)).shuffled_rows
        < 2 * 500
    )
    assert index.entries().count() == 20 * 500

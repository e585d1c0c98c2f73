"""Bigrams are counted in tasks of bounded size."""

from bibliomill.operators import concordance
from tests.support import collect_sorted_rows
from tests.work import collect_stage_metrics


def test_task_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(concordance, "TASK_BYTES", 100)
    short_files_df = spark.range(800).selectExpr(
        "string(id div 4) AS file_path", "id % 4 AS line_no", "'salt road.' AS line"
    )
    long_file_df = spark.range(100).selectExpr("'long'", "id * 3", "'salt road.'")

    metrics = collect_stage_metrics(
        spark,
        lambda: collect_sorted_rows(
            concordance.count_bigrams(
                short_files_df.union(long_file_df).union(long_file_df), stretch_lines=8
            )
        ),
    )

    assert metrics.result == [("road", "salt", 699, 201), ("salt", "road", 900, 201)]
    assert metrics.widest_stage >= 80

"""Test winnowing-based line deduplication against a brute-force reference that tracks every run of lines."""

import random

import pytest

from bibliomill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import generate_text, create_texts_df
from tests.support import assert_same_rows


def expected_deduplicated_texts(texts, min_lines, min_chars):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        nonblank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(nonblank_lines)):
            for end in range(start, len(nonblank_lines)):
                run = tuple(line for _, line in nonblank_lines[start : end + 1])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(
                        range(nonblank_lines[start][0], nonblank_lines[end][0] + 1)
                    )
                seen.add(run)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


@pytest.mark.parametrize("min_lines, min_chars", [(1, 99), (3, 12), (4, 99)])
def test_removed_runs_match_brute_force(spark, as_on_a_cluster, min_lines, min_chars):
    rng = random.Random(min_lines)
    shared_lines = ["a", "b", " c\r", "c", "", "  ", "medium!", "a rather long line"]
    texts = [
        "\n".join(rng.choices([*shared_lines, f"own {doc_id}"], k=rng.randrange(14)))
        for doc_id in range(200)
    ]
    result_df = remove_repeated_lines(
        create_texts_df(spark, texts).repartition(3), min_lines, min_chars
    )
    assert_same_rows(
        result_df.collect(), expected_deduplicated_texts(texts, min_lines, min_chars)
    )


def test_keeps_first_occurrence_and_short_runs(spark):
    passage = generate_text("passage", 51)
    rows = [
        (None, f"Home\n{passage}\nnone"),
        (7, f"Home\nseven\n{passage}"),
        (3, f"three\n{passage}\nHome"),
    ]
    rows.append((9, passage))
    expected = [
        (None, "Home\nnone", 1),
        (7, "Home\nseven", 1),
        (3, rows[2][1], 0),
        (9, "", 1),
    ]
    assert_same_rows(
        remove_repeated_lines(create_texts_df(spark, rows)).collect(), expected
    )


def test_deduplicates_many_identical_lines_to_one(spark):
    assert remove_repeated_lines(
        create_texts_df(spark, ["\n".join(["again"] * 30_000)])
    ).first() == (0, "again", 29_999)

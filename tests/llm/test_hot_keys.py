"""Test that salting joins preserves results on a skewed corpus where a third of the rows are duplicates."""

import pytest

from bibliomill.llm.line_dedup import remove_repeated_lines
from bibliomill.llm.mixing import mix_sources
from bibliomill.llm.simhash import near_duplicate_groups
from bibliomill.operators import joins
from bibliomill.session import create_small_dataframe
from tests.llm.corpus import generate_text
from tests.llm.test_awkward_rows import OPERATORS
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        near_duplicate_groups,
        mix_sources,
        OPERATORS["decontamination"],
    ],
    ids=["lines", "groups", "mixing", "decontamination"],
)
def test_salted_joins_match_unsalted_results(spark, monkeypatch, operator):
    texts = [
        f"{generate_text('header', 25)}\n{generate_text(i if i % 3 else 1, 40)}"
        for i in range(300)
    ]
    rows = [(i if i % 3 else None, text, None) for i, text in enumerate(texts)]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    unsalted_rows = operator(docs).collect()

    monkeypatch.setattr(joins, "SALT_ROWS", 50)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    salted_df = operator(docs)

    assert "salt_" in physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), unsalted_rows)

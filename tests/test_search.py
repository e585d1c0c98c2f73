"""Tests for keyword search on terms with high document frequency."""

import random
from itertools import combinations

from bibliomill.operators import tfidf
from bibliomill.operators.search import keyword_search
from bibliomill.session import create_small_dataframe
from tests.odd_library import TERMS
from tests.work import collect_stage_metrics


def test_keyword_search_does_not_shuffle_all_query_book_pairs(spark):
    rng = random.Random(0)
    texts = [(str(i), " ".join(rng.sample(TERMS[:12], 9))) for i in range(2000)]
    books = tfidf.vectorize(
        create_small_dataframe(spark, texts, "file_path string, text string").coalesce(
            2
        )
    )
    queries = list(enumerate(map(" ".join, combinations(TERMS[:12], 2))))
    searches = create_small_dataframe(
        spark, queries, "search_id bigint, query_text string"
    )

    metrics = collect_stage_metrics(
        spark, lambda: keyword_search(searches, books).collect()
    )

    assert len(metrics.result) == 10 * len(queries)
    for row in metrics.result:
        assert set(queries[row.search_id][1].split()) <= set(
            texts[int(row.file_path)][1].split()
        )
    assert metrics.shuffled_rows < len(queries) * len(texts) / 10

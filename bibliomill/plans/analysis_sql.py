"""DuckDB reference SQL for the control totals of the combined run."""

from bibliomill.plans.influence_sql import AUTHOR_DEGREES
from bibliomill.plans.metadata_sql import BOOK_METADATA
from bibliomill.plans.similarity_sql import SIMILAR_BOOKS_JOB
from bibliomill.plans.terms_sql import TFIDF_VECTORS, VOCABULARY_IDF
from bibliomill.plans.words_sql import SORTED_WORD_COUNTS

CORPUS_ANALYSIS_RUN = " UNION ALL ".join(
    f"SELECT '{output}' AS output, count(*) AS row_count, coalesce({total_expr}, 0)::BIGINT AS total FROM ({query})"
    for output, total_expr, query in (
        ("word_counts", "sum(count)", SORTED_WORD_COUNTS),
        ("book_metadata", "count(release_year)", BOOK_METADATA),
        ("vocabulary_idf", "sum(corpus_freq)", VOCABULARY_IDF),
        ("tfidf_vectors", "sum(tf)", TFIDF_VECTORS),
        ("similar_books_job", "count_if(similarity > 0)", SIMILAR_BOOKS_JOB),
        ("author_degrees", "sum(out_degree)", AUTHOR_DEGREES),
    )
)

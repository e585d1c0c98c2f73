"""DuckDB SQL equivalents of the similarity queries. All candidates are scored, with no pruning."""

from bibliomill.plans.inputs_sql import CATALOG, terms, vectors, vocabulary

TARGET_PATH = "(SELECT min(file_path) FROM book_files WHERE string_split(file_path, '/')[-1] = '10.txt')"

_FILE_NAMES = (
    "SELECT file_path, string_split(file_path, '/')[-1] AS file_name FROM book_files"
)
_ORDER_BY_SIMILARITY = "ORDER BY round(similarity, 6) DESC, file_path"


def _scores_sql(vocab_size: int = 10_000) -> str:
    return f"""
    WITH weights AS ({vectors(model=vocabulary(size=vocab_size))})
    SELECT file_path, file_name, coalesce(sum(weight * target_weight), 0) AS similarity
    FROM ({_FILE_NAMES}) LEFT JOIN weights USING (file_path)
    LEFT JOIN (SELECT term, weight AS target_weight FROM weights WHERE file_path = {TARGET_PATH}) USING (term)
    GROUP BY file_path, file_name
    """


def _top_five_sql(scores_query: str) -> str:
    return f"""
    SELECT row_number() OVER ({_ORDER_BY_SIMILARITY})::INTEGER AS position, *
    FROM ({scores_query}) WHERE file_name <> '10.txt' QUALIFY position <= 5
    """


def _expansion_step_sql(step: int) -> str:
    scores_query = f"""
    SELECT file_path, file_name, coalesce(sum(weight * direction), 0) AS similarity
    FROM ({_FILE_NAMES}) ANTI JOIN collection_{step - 1} USING (file_path) LEFT JOIN weights USING (file_path)
    LEFT JOIN (
        SELECT term, sum(weight) / nullif(sqrt(sum(sum(weight) ** 2) OVER ()), 0) AS direction
        FROM weights SEMI JOIN collection_{step - 1} USING (file_path) GROUP BY term
    ) USING (term) GROUP BY file_path, file_name
    """
    return f"""
    collection_{step} AS MATERIALIZED (
        SELECT * FROM collection_{step - 1}
        UNION ALL SELECT {step}, position, file_path, similarity FROM ({_top_five_sql(scores_query)})
    )"""


TARGET_VECTOR = (
    f"SELECT term, weight FROM ({vectors()}) WHERE file_path = {TARGET_PATH}"
)
COSINE_SIMILARITY = _scores_sql()
TARGET_SIMILARITY_SCORES = (
    f"SELECT * FROM ({COSINE_SIMILARITY}) WHERE file_name <> '10.txt'"
)
EXCLUDE_TARGET = f"SELECT file_name, similarity FROM ({TARGET_SIMILARITY_SCORES})"
SIMILAR_BOOKS_JOB = _top_five_sql(COSINE_SIMILARITY)
TOP_SIMILAR = f"SELECT position, file_name, similarity FROM ({SIMILAR_BOOKS_JOB})"

SIMILARITY_VOCABULARY_SWEEP = " UNION ALL ".join(
    f"SELECT {size} AS vocab_size, position, file_path, similarity FROM ({_top_five_sql(_scores_sql(size))})"
    for size in (1_000, 10_000, 100_000)
)

SIMILAR_BOOKS_EXPLAINED = f"""
SELECT position, file_path, title, author, similarity,
    row_number() OVER (
        PARTITION BY position ORDER BY round(book.weight * target.weight, 9) DESC, term
    )::INTEGER AS term_position,
    term, book.weight * target.weight AS contribution
FROM ({SIMILAR_BOOKS_JOB}) JOIN ({CATALOG}) USING (file_path)
JOIN ({vectors()}) AS book USING (file_path) JOIN ({TARGET_VECTOR}) AS target USING (term)
WHERE contribution > 0 QUALIFY term_position <= 10
"""

SIMILAR_BOOKS_EXPANSION = f"""
WITH weights AS MATERIALIZED ({vectors()}),
collection_0 AS (SELECT 0 AS round_no, 0 AS position, {TARGET_PATH} AS file_path, 1::DOUBLE AS similarity),
{",".join(_expansion_step_sql(step) for step in range(1, 6))}
SELECT * FROM collection_5 WHERE round_no > 0
"""

SIMILAR_BOOKS_BATCH = f"""
WITH weights AS ({vectors()}), requests AS (SELECT DISTINCT request_id, target_name FROM similarity_requests),
targets AS (
    SELECT file_name AS target_name, min(file_path) AS target_path
    FROM ({_FILE_NAMES}) WHERE file_name IN (SELECT target_name FROM requests) GROUP BY file_name
), dots AS (
    SELECT target_path, b.file_path, sum(a.weight * b.weight) AS dot
    FROM targets JOIN weights AS a ON a.file_path = target_path JOIN weights AS b USING (term) GROUP BY ALL
), answers AS (
    SELECT *, row_number() OVER (PARTITION BY target_name {_ORDER_BY_SIMILARITY})::INTEGER AS position
    FROM (
        SELECT target_name, file_path, coalesce(dot, 0) AS similarity
        FROM targets JOIN ({_FILE_NAMES}) ON file_name <> target_name LEFT JOIN dots USING (target_path, file_path)
    ) QUALIFY position <= 5
)
SELECT request_id, position, 'ok' AS status, file_path, similarity FROM requests JOIN answers USING (target_name)
UNION ALL SELECT request_id, 0, 'not_found', NULL, NULL FROM requests ANTI JOIN targets USING (target_name)
"""

SIMILARITY_EVALUATION = f"""
WITH weights AS ({vectors()}), shelved AS (
    SELECT file_path, file_name, list(DISTINCT shelf) AS shelves
    FROM ({_FILE_NAMES}) JOIN book_shelves USING (file_path) WHERE shelf IS NOT NULL GROUP BY ALL
), targets AS (
    SELECT file_name AS target_name, file_path AS target_path, shelves AS sought FROM shelved
    WHERE file_name IN (SELECT target_name FROM similarity_requests)
        AND file_path IN (SELECT min(file_path) FROM ({_FILE_NAMES}) GROUP BY file_name)
), dots AS (
    SELECT target_path, b.file_path, sum(a.weight * b.weight) AS dot
    FROM targets JOIN weights AS a ON a.file_path = target_path JOIN weights AS b USING (term) GROUP BY ALL
), ranked AS (
    SELECT target_name, relevant, row_number() OVER ranking AS place, sum(relevant::INTEGER) OVER ranking AS found
    FROM (
        SELECT target_name, file_path, list_has_any(sought, shelves) AS relevant, coalesce(dot, 0) AS similarity
        FROM targets JOIN shelved ON file_name <> target_name LEFT JOIN dots USING (target_path, file_path)
    ) WINDOW ranking AS (PARTITION BY target_name {_ORDER_BY_SIMILARITY})
)
SELECT target_name, count(place) AS ranked_books, count(*) FILTER (relevant) AS relevant_books,
    count(*) FILTER (relevant AND place <= 5) / 5 AS precision_at_5,
    avg(found / place) FILTER (relevant) AS average_precision
FROM targets LEFT JOIN ranked USING (target_name) GROUP BY target_name
"""

SIMILAR_BOOK_PAIRS = f"""
WITH weights AS ({vectors()})
SELECT a.file_path AS file_path_a, b.file_path AS file_path_b, sum(a.weight * b.weight) AS similarity
FROM weights AS a JOIN weights AS b ON a.term = b.term AND a.file_path < b.file_path
GROUP BY ALL HAVING round(similarity, 6) >= 0.5
"""

_SEARCH_TERMS = f"""
SELECT search_id, term, count(*) AS tf
FROM (SELECT search_id, unnest({terms("query_text")}) AS term FROM search_requests) GROUP BY ALL
"""

KEYWORD_SEARCH = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id {_ORDER_BY_SIMILARITY})::INTEGER AS position, file_path, similarity
FROM (
    SELECT search_id, file_path, sum(asked.weight * book.weight) AS similarity
    FROM ({vectors(_SEARCH_TERMS, "search_id")}) AS asked JOIN ({vectors()}) AS book USING (term) GROUP BY ALL
) WHERE similarity > 0 QUALIFY position <= 10
"""

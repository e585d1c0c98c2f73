"""DuckDB reference SQL that fully recomputes the expected final state of the incrementally maintained tables."""

from bibliomill.plans.influence_sql import AUTHOR_DEGREES, activity_sql, degrees_sql
from bibliomill.plans.inputs_sql import (
    ALL_STATES,
    BOOKS,
    CURRENT_BOOKS,
    vocabulary,
    with_headers_sql,
    words,
)

_FIELDS = "title, author, release_year, language, encoding"


def _word_counts_sql(books: str) -> str:
    return f"SELECT word, count(*) AS n FROM (SELECT unnest({words('text')}) AS word FROM ({books})) GROUP BY word"


CATALOG_UPSERT = (
    f"SELECT file_path, {_FIELDS}, update_id FROM ({with_headers_sql(CURRENT_BOOKS)})"
)

CATALOG_HISTORY = f"""
WITH states AS (
    SELECT *, if(change_kind = 'put', row({_FIELDS}), NULL) AS value FROM ({with_headers_sql(ALL_STATES)})
), turns AS (
    SELECT * FROM states
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY file_path ORDER BY modified_at NULLS FIRST, update_id)
)
SELECT file_path, (count(*) FILTER (change_kind = 'put') OVER timeline)::INTEGER AS version_no, {_FIELDS},
    modified_at AS valid_from, lead(modified_at) OVER timeline AS valid_to
FROM turns WINDOW timeline AS (PARTITION BY file_path ORDER BY modified_at NULLS FIRST, update_id)
QUALIFY change_kind = 'put'
"""

WORD_COUNT_INCREMENTAL = f"""
SELECT word, now.n AS count, now.n - coalesce(past.n, 0) AS change
FROM ({_word_counts_sql(CURRENT_BOOKS)}) AS now LEFT JOIN ({_word_counts_sql(BOOKS)}) AS past USING (word)
"""

VOCABULARY_REFRESH = f"""
WITH past AS ({vocabulary()}), now AS ({vocabulary(CURRENT_BOOKS)})
SELECT term, CASE WHEN past.idf IS NULL THEN 'added' WHEN now.idf IS NULL THEN 'dropped' ELSE 'kept' END AS status,
    past.term_index AS old_index, past.idf AS old_idf, now.term_index AS new_index, now.idf AS new_idf
FROM past FULL JOIN now USING (term)
"""

AUTHOR_DEGREES_REFRESH = f"""
SELECT author, coalesce(now.out_degree, 0) AS out_degree, coalesce(now.in_degree, 0) AS in_degree,
    coalesce(now.out_degree, 0) - coalesce(past.out_degree, 0) AS out_change,
    coalesce(now.in_degree, 0) - coalesce(past.in_degree, 0) AS in_change
FROM ({degrees_sql(activity_sql(with_headers_sql(CURRENT_BOOKS)))}) AS now FULL JOIN ({AUTHOR_DEGREES}) AS past USING (author)
"""

"""Expected final results of the streaming jobs, as DuckDB SQL over the full tables."""

from bibliomill.plans.influence_sql import AUTHOR_YEARS
from bibliomill.plans.inputs_sql import (
    CURRENT_BOOKS,
    VALID_PUTS,
    term_counts_sql,
    terms,
    vectors,
    with_headers_sql,
)
from bibliomill.plans.similarity_sql import TARGET_VECTOR
from bibliomill.plans.words_sql import WORD_COUNT_CLEAN


def _utc_date_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


STREAM_WORD_COUNT = WORD_COUNT_CLEAN

STREAM_DAILY_TOP_WORDS = f"""
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word)::INTEGER AS position,
    word, count(*) AS count
FROM (
    SELECT {_utc_date_sql("written_at")} AS day, unnest({terms("line")}) AS word
    FROM (SELECT DISTINCT * FROM text_lines WHERE written_at IS NOT NULL)
) GROUP BY day, word QUALIFY position <= 10
"""

STREAM_CATALOG_COUNTS = f"""
SELECT release_year, language, count(*) AS books FROM ({with_headers_sql(CURRENT_BOOKS)}) GROUP BY ALL
"""

STREAM_DATE_SUCCESS = f"""
SELECT day - days_back::INTEGER AS window_start, count(*) AS puts, count(release_year) AS dated,
    100 * count(release_year) / count(*) AS date_success_pct
FROM (
    SELECT {_utc_date_sql("modified_at")} AS day, unnest(range(7)) AS days_back, release_year
    FROM ({with_headers_sql(VALID_PUTS)})
) GROUP BY window_start
"""

STREAM_SIMILARITY_ALERTS = f"""
SELECT update_id, file_path, sum(put.weight * target.weight) AS similarity
FROM ({vectors(term_counts_sql(VALID_PUTS, "update_id, file_path"), "update_id, file_path")}) AS put
JOIN ({TARGET_VECTOR}) AS target USING (term) GROUP BY ALL HAVING round(similarity, 6) >= 0.2
"""

STREAM_AUTHOR_YEARS = f"""
WITH known AS ({AUTHOR_YEARS}), shown AS (
    SELECT author, release_year AS year, min(received_at) AS first_received_at
    FROM ({with_headers_sql(VALID_PUTS)}) WHERE author <> '' AND release_year IS NOT NULL GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT earlier.author) FROM known AS earlier
    WHERE earlier.author <> shown.author AND shown.year - earlier.year BETWEEN 1 AND 5
) AS influencers
FROM shown ANTI JOIN known USING (author, year)
"""

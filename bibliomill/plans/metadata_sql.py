"""DuckDB SQL equivalents of the metadata queries."""

from bibliomill.plans.inputs_sql import (
    CATALOG,
    ascii_case_insensitive_pattern,
    term_counts_sql,
)

FILE_NAME = f"SELECT file_path, file_name FROM ({CATALOG})"
EXTRACT_TITLE = f"SELECT file_path, title FROM ({CATALOG})"
EXTRACT_AUTHOR = f"SELECT file_path, author FROM ({CATALOG})"
EXTRACT_RELEASE_DATE = f"SELECT file_path, release_date_str FROM ({CATALOG})"
RELEASE_YEAR = f"SELECT file_path, release_year FROM ({CATALOG})"
EXTRACT_LANGUAGE = f"SELECT file_path, language FROM ({CATALOG})"
EXTRACT_ENCODING = f"SELECT file_path, encoding FROM ({CATALOG})"

BOOK_METADATA = f"""
SELECT file_path, file_name, title, author, release_date_str, release_year, language, encoding FROM ({CATALOG})
"""

FILTER_VALID_METADATA = f"""
{BOOK_METADATA} WHERE title <> '' AND author <> '' AND release_year IS NOT NULL AND language <> ''
"""

METADATA_VALIDATION = f"""
SELECT file_path, missing_fields = '' AS accepted, missing_fields
FROM (
    SELECT file_path, concat_ws(',',
        if(title = '', 'title', NULL), if(author = '', 'author', NULL),
        if(release_year IS NULL, 'release_year', NULL), if(language = '', 'language', NULL)
    ) AS missing_fields FROM ({CATALOG})
)
"""

BOOKS_PER_YEAR = f"""
SELECT release_year, count(*) AS books, row_number() OVER (ORDER BY release_year)::INTEGER AS position
FROM ({CATALOG}) WHERE release_year IS NOT NULL GROUP BY release_year
"""

LANGUAGE_DISTRIBUTION = f"""
SELECT language, count(*) AS books, row_number() OVER (ORDER BY count(*) DESC, language)::INTEGER AS position
FROM ({CATALOG}) WHERE language <> '' GROUP BY language
"""

EARLIEST_YEARS = (
    f"SELECT position, release_year, books FROM ({BOOKS_PER_YEAR}) WHERE position <= 20"
)
TOP_LANGUAGES = f"SELECT position, language, books FROM ({LANGUAGE_DISTRIBUTION}) WHERE position <= 20"

TOTAL_BOOKS = "SELECT count(*) AS total_books FROM book_files"

DATE_SUCCESS_RATE = f"""
SELECT count(*) AS total_books, count(release_year) AS dated_books,
    100 * count(release_year) / nullif(count(*), 0) AS date_success_pct
FROM ({CATALOG})
"""

AVG_TITLE_LENGTH = (
    f"SELECT avg(length(title)) AS avg_title_length FROM ({CATALOG}) WHERE title <> ''"
)

PEAK_YEAR = f"""
SELECT first(release_year ORDER BY books DESC, release_year) AS peak_year, max(books) AS peak_year_books
FROM ({BOOKS_PER_YEAR})
"""

DOMINANT_LANGUAGE = f"""
SELECT first(language ORDER BY position) AS dominant_language, max(books) AS dominant_language_books
FROM ({LANGUAGE_DISTRIBUTION})
"""

CORPUS_SUMMARY = METADATA_REPORT_JOB = f"""
SELECT * FROM ({DATE_SUCCESS_RATE})
POSITIONAL JOIN ({PEAK_YEAR}) POSITIONAL JOIN ({DOMINANT_LANGUAGE}) POSITIONAL JOIN ({AVG_TITLE_LENGTH})
"""

CATALOG_CUBE = f"""
SELECT concat_ws(',',
        if(grouping(release_year) = 0, 'release_year', NULL), if(grouping(language) = 0, 'language', NULL),
        if(grouping(encoding) = 0, 'encoding', NULL)
    ) AS grouped_by,
    release_year, language, encoding, count(*) AS books, count(release_year) AS dated_books,
    count(DISTINCT nullif(author, '')) AS authors, avg(length(nullif(title, ''))) AS avg_title_length
FROM ({CATALOG}) GROUP BY CUBE (release_year, language, encoding) HAVING count(*) > 0
"""

RELEASE_DATE_FAILURES = f"""
SELECT file_path, release_date_str, CASE
        WHEN coalesce(text, '') = '' THEN 'no_text'
        WHEN NOT regexp_matches(text, '{ascii_case_insensitive_pattern("Release Date:")}') THEN 'no_label'
        WHEN release_date_str = '' THEN 'bad_form'
        WHEN month IS NULL THEN 'unknown_month'
        ELSE 'no_such_date'
    END AS reason
FROM ({CATALOG}) WHERE release_year IS NULL
"""

AUTHOR_PROFILES = f"""
WITH signed AS (SELECT * FROM ({CATALOG}) WHERE author <> ''),
headers AS (
    SELECT author, count(*) AS books, count(DISTINCT nullif(title, '')) AS titles, min(release_year) AS first_year,
        max(release_year) AS last_year, count(DISTINCT release_year) AS active_years
    FROM signed GROUP BY author
), languages AS (
    SELECT author, first(language ORDER BY n DESC, language) AS main_language
    FROM (SELECT author, language, count(*) AS n FROM signed WHERE language <> '' GROUP BY ALL) GROUP BY author
), bodies AS (
    SELECT author, sum(tf)::BIGINT AS used, count(*) AS different
    FROM ({term_counts_sql("SELECT * FROM signed", "author")}) GROUP BY author
)
SELECT headers.*, main_language, coalesce(used, 0) AS term_count, coalesce(different, 0) AS distinct_terms
FROM headers LEFT JOIN languages USING (author) LEFT JOIN bodies USING (author)
"""

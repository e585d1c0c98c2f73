"""DuckDB SQL equivalents of the term and TF-IDF queries."""

from bibliomill.plans.inputs_sql import (
    CATALOG,
    body,
    normalized,
    term_counts_sql,
    terms,
    vectors,
    vocabulary,
)

STRIP_BOILERPLATE = f"SELECT file_path, {body('text')} AS body FROM book_files"
NORMALIZE_TEXT = (
    f"SELECT file_path, {normalized('body')} AS normalized FROM ({STRIP_BOILERPLATE})"
)
TOKENIZE = f"SELECT file_path, regexp_extract_all(normalized, '[a-z]+') AS tokens FROM ({NORMALIZE_TEXT})"
REMOVE_STOP_WORDS = (
    f"SELECT file_path, {terms('body')} AS terms FROM ({STRIP_BOILERPLATE})"
)

BOOK_TERMS = f"""
SELECT file_path, length(body) AS body_chars, len(terms) AS term_count, terms
FROM (SELECT *, {terms("body")} AS terms FROM ({STRIP_BOILERPLATE}))
"""

VOCABULARY_IDF = vocabulary()
VOCABULARY = f"SELECT * EXCLUDE (idf) FROM ({VOCABULARY_IDF})"
IDF = f"SELECT term, idf FROM ({VOCABULARY_IDF})"

TFIDF_VECTORS = vectors()
TERM_FREQUENCY = f"SELECT file_path, term, tf FROM ({TFIDF_VECTORS})"
TFIDF_WEIGHTS = f"SELECT file_path, term, tfidf FROM ({TFIDF_VECTORS})"
L2_NORMALIZE = f"SELECT file_path, term, weight FROM ({TFIDF_VECTORS})"

# Remove asterisks so boilerplate markers cannot match and truncate a document. Normalization drops them anyway.
_DOCUMENTS = (
    "SELECT doc_id, doc_id AS file_path, replace(text, '*', '') AS text FROM documents"
)
DOCUMENT_VECTORS = vectors(
    term_counts_sql(_DOCUMENTS, "doc_id"), "doc_id", vocabulary(_DOCUMENTS)
)

VOCABULARY_BY_LANGUAGE = f"""
WITH declared AS (SELECT *, count(*) OVER (PARTITION BY language) AS n FROM ({CATALOG}) WHERE language <> '')
SELECT language, term,
    (row_number() OVER (PARTITION BY language ORDER BY sum(tf) DESC, term) - 1)::INTEGER AS term_index,
    sum(tf)::BIGINT AS corpus_freq, count(*) AS doc_freq, ln((n + 1) / (count(*) + 1)) AS idf
FROM ({term_counts_sql("SELECT * FROM declared", "file_path, language, n")})
GROUP BY language, n, term HAVING count(*) >= 2 QUALIFY term_index < 10000
"""

BOOK_KEYWORDS = f"""
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY round(weight, 6) DESC, term)::INTEGER AS position,
    term, weight
FROM ({TFIDF_VECTORS}) WHERE weight > 0 QUALIFY position <= 10
"""

TERM_TRENDS = f"""
WITH yearly AS (
    SELECT term, release_year, sum(tf)::BIGINT AS occurrences, count(*) AS books,
        1e6 * sum(tf) / sum(sum(tf)) OVER (PARTITION BY release_year) AS per_million
    FROM ({term_counts_sql(CATALOG, "file_path, release_year")}) WHERE release_year IS NOT NULL GROUP BY term, release_year
)
SELECT now.*,
    if(now.release_year - 1 IN (SELECT release_year FROM yearly), coalesce(past.per_million, 0), NULL)
        AS previous_per_million
FROM yearly AS now LEFT JOIN yearly AS past ON past.term = now.term AND past.release_year = now.release_year - 1
WHERE now.term IN (SELECT term FROM ({VOCABULARY_IDF}))
"""

"""Brute-force DuckDB reference implementations of the named queries that can be expressed in SQL."""

DEDUPLICATED_LINES = r"""
WITH texts AS (SELECT DISTINCT doc_id, text, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM texts),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM lines WHERE bare <> ''
),
ahead AS (
    SELECT doc_id, number, list(bare) OVER three AS bares, list(number) OVER three AS numbers FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
repeats AS (
    SELECT doc_id, number AS top, numbers[size] AS bottom
    FROM ahead, generate_series(1, 3) AS sizes(size)
    WHERE size <= len(bares) AND (size = 3 OR length(array_to_string(bares[1:size], '')) >= 150)
    QUALIFY row_number() OVER (PARTITION BY bares[1:size] ORDER BY doc_id, number) > 1
),
deleted AS (SELECT DISTINCT doc_id, unnest(generate_series(top, bottom)) AS number, true AS gone FROM repeats),
rebuilt AS (
    SELECT doc_id, count(gone) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS kept
    FROM lines LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, kept AS text, coalesce(removed, 0)::INTEGER AS removed_lines, length(kept) AS n_chars
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) q JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

# The language model score columns that depend only on the suffix tree's root (unigram counts). DuckDB
# has no CRC-32, so the training documents must be listed in a training_ids table.
UNIGRAM_SCORES = r"""
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (SELECT doc_id, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS seen FROM tokens SEMI JOIN training_ids USING (doc_id) GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (total + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, total
"""

"""DuckDB SQL equivalents of the word queries."""

from bibliomill.plans.inputs_sql import strip_punctuation_sql, tokens, words


def _word_counts_sql(tokens_expr: str, table: str) -> str:
    return f"SELECT word, count(*) AS count FROM (SELECT unnest({tokens_expr}) AS word FROM {table}) GROUP BY word"


_WORD_POSITIONS = f"""
SELECT file_path, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM (SELECT DISTINCT file_path, line_no, {words("line")} AS words FROM text_lines)
"""

STRIP_PUNCTUATION = f"SELECT file_path, line_no, {strip_punctuation_sql('line')} AS line FROM text_lines"

EXPLODE_TOKENS = (
    f"SELECT file_path, line_no, unnest({tokens('line')}) AS word FROM text_lines"
)

WORD_COUNT_RAW = WORD_COUNT_RAW_JOB = _word_counts_sql(tokens("line"), "text_lines")

WORD_COUNT_CLEAN = WORD_COUNT_CLEAN_JOB = _word_counts_sql(words("line"), "text_lines")

SORTED_WORD_COUNTS = f"{_word_counts_sql(words('text'), 'book_files')} ORDER BY word"

WORD_COUNT_LOWERCASE = _word_counts_sql(
    tokens(f"lower({strip_punctuation_sql('text')})"), "documents"
)

WORD_COUNT_MERGE_OUTPUTS = f"""
SELECT word, count(*) AS count, count(DISTINCT folder) AS outputs
FROM (SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder, unnest({tokens("line")}) AS word FROM text_lines)
GROUP BY word
"""

WORD_DICTIONARY = f"""
SELECT word, count, row_number() OVER (ORDER BY word) AS position,
    row_number() OVER by_frequency AS frequency_position,
    sum(count) OVER by_frequency / sum(count) OVER () AS cumulative_share
FROM ({WORD_COUNT_CLEAN}) WINDOW by_frequency AS (ORDER BY count DESC, word)
"""

FILE_WORD_PROFILE = f"""
WITH counts AS (
    SELECT file_path, word, count(*) AS n
    FROM (SELECT file_path, unnest({words("line")}) AS word FROM text_lines) GROUP BY ALL
)
SELECT file_path, lines, coalesce(sum(n), 0)::BIGINT AS words, count(word) AS distinct_words,
    count(*) FILTER (n = 1) AS single_words, first(word ORDER BY n DESC, word) AS top_word,
    coalesce(max(n), 0) AS top_word_count
FROM (SELECT file_path, count(*) AS lines FROM text_lines GROUP BY ALL) LEFT JOIN counts USING (file_path)
GROUP BY file_path, lines
"""

WORD_SPELLING_VARIANTS = f"""
SELECT {strip_punctuation_sql("form")} AS word, sum(n)::BIGINT AS count, count(*) AS forms,
    first(form ORDER BY n DESC, form) AS top_form, max(n) AS top_form_count
FROM ({WORD_COUNT_RAW}) AS raw(form, n) GROUP BY 1
"""

WORD_PAIR_COUNTS = f"""
SELECT first_word, second_word, count(*) AS count, count(DISTINCT file_path) AS files
FROM (
    SELECT file_path, word AS first_word,
        lead(word) OVER (PARTITION BY file_path ORDER BY line_no, place) AS second_word
    FROM ({_WORD_POSITIONS})
) WHERE second_word IS NOT NULL GROUP BY ALL
"""

WORD_LINE_INDEX = f"""
SELECT word, file_path, count(*) AS occurrences, list_sort(list_distinct(list(line_no))) AS line_nos
FROM ({_WORD_POSITIONS}) GROUP BY word, file_path
"""

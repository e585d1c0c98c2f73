"""DuckDB reference SQL for the file queries. Folder readers are omitted because DuckDB can't repair invalid UTF-8."""

from bibliomill.plans.inputs_sql import tokens

SCAN_SPLIT_SIZE = "SELECT line FROM text_lines"

SINK_WORD_COUNTS = f"""
SELECT word || chr(9) || count(*) AS line
FROM (SELECT unnest({tokens("text")}) AS word FROM book_files) GROUP BY word
"""

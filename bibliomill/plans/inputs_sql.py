"""DuckDB SQL builders shared by the reference queries. Each function returns an expression or a query."""

from bibliomill.functions.stop_words import ENGLISH_STOP_WORDS

_SPACE = r" \t\n\r\f\x0B"
_LINE_ENDS = r"\r\n\x{85}\x{2028}\x{2029}"
_STOP_WORDS = ", ".join(f"'{word}'" for word in ENGLISH_STOP_WORDS)

MONTH_NUMBERS = """
SELECT month, lower(unnest(list_distinct([strftime(day, '%B'), strftime(day, '%b')]))) AS spelling
FROM (SELECT range AS month, make_date(2000, range, 1) AS day FROM range(1, 13))
"""

VALID_UPDATES = """
SELECT DISTINCT * FROM book_updates
WHERE file_path IS NOT NULL AND modified_at IS NOT NULL AND change_kind IN ('put', 'delete')
"""

VALID_PUTS = f"SELECT * FROM ({VALID_UPDATES}) WHERE change_kind = 'put'"

ALL_STATES = f"""
SELECT file_path, modified_at, update_id, change_kind, text FROM ({VALID_UPDATES})
UNION ALL SELECT file_path, NULL, NULL, 'put', text FROM book_files
"""

CURRENT_BOOKS = f"""
SELECT * FROM ({ALL_STATES})
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC NULLS LAST, update_id DESC) = 1
    AND change_kind = 'put'
"""

BOOKS = "SELECT * FROM book_files"


def tokens(text: str) -> str:
    """Build an expression that splits ``text`` into whitespace-delimited tokens."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def strip_punctuation_sql(text: str) -> str:
    """Build an expression that strips everything but ASCII letters, digits and whitespace from ``text``."""
    return f"regexp_replace({text}, '[^A-Za-z0-9{_SPACE}]', '', 'g')"


def words(text: str) -> str:
    """Build an expression that strips punctuation from ``text`` and splits it into words."""
    return tokens(strip_punctuation_sql(text))


def body(text: str) -> str:
    """Build an expression that extracts the text between a book's start and end markers."""
    return f"string_split(string_split(coalesce({text}, ''), '*** START OF')[-1], '*** END OF')[1]"


def normalized(text: str) -> str:
    """Build an expression that lowercases ``text`` and keeps only ASCII letters and whitespace."""
    return f"regexp_replace(lower({text}), '[^a-z{_SPACE}]', '', 'g')"


def terms(text: str) -> str:
    """Build an expression that normalizes and tokenizes ``text``, then removes stop words."""
    return f"list_filter(regexp_extract_all({normalized(text)}, '[a-z]+'), lambda t: t NOT IN ({_STOP_WORDS}))"


def ascii_case_insensitive_pattern(label: str) -> str:
    """Build a case-insensitive regex for ``label``. DuckDB's case folding would also match non-ASCII letters."""
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in label)


def _extract_header_sql(label: str, pattern: str) -> str:
    return f"regexp_extract(coalesce(text, ''), '{ascii_case_insensitive_pattern(label)}:[{_SPACE}]*({pattern})', 1)"


def with_headers_sql(books: str) -> str:
    """Build a query that adds the header fields parsed from ``text`` to the ``books`` query."""
    line_pattern = f"[^{_SPACE}{_LINE_ENDS}][^{_LINE_ENDS}]*"
    return rf"""
    SELECT parsed.*, month,
        year(try(make_date(
            try_cast(right(release_date_str, 4) AS INTEGER), month,
            coalesce(try_cast(regexp_extract(release_date_str, ' (\d+),', 1) AS INTEGER), 1)
        )))::INTEGER AS release_year
    FROM (
        SELECT *, string_split(file_path, '/')[-1] AS file_name,
            trim({_extract_header_sql("Title", line_pattern)}, ' ') AS title,
            trim(regexp_replace({_extract_header_sql("Author", line_pattern)}, '\([^)]*\)', '', 'g'), ' ') AS author,
            {_extract_header_sql("Release Date", "[A-Za-z]+(?: [0-9][0-9]?)?, [0-9]{4}")} AS release_date_str,
            upper({_extract_header_sql("Language", "[A-Za-z-]+")}) AS language,
            {_extract_header_sql("Character set encoding", f"[^{_SPACE}]+")} AS encoding
        FROM ({books})
    ) AS parsed
    LEFT JOIN ({MONTH_NUMBERS}) ON spelling = lower(regexp_extract(release_date_str, '[A-Za-z]+'))
    """


def term_counts_sql(books: str, key_col: str = "file_path") -> str:
    """Build a query for ``(key_col, term, tf)`` over the body of each book in the ``books`` query."""
    return f"""
    SELECT {key_col}, term, count(*) AS tf
    FROM (SELECT {key_col}, unnest({terms(body("text"))}) AS term FROM ({books})) GROUP BY ALL
    """


def vocabulary(books: str = BOOKS, size: int = 10_000) -> str:
    """Build a query that fits a TF-IDF vocabulary on the ``books`` query."""
    return f"""
    SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INTEGER AS term_index,
        sum(tf)::BIGINT AS corpus_freq, count(*) AS doc_freq,
        ln((SELECT count(*) + 1 FROM ({books})) / (count(*) + 1)) AS idf
    FROM ({term_counts_sql(books)}) GROUP BY term HAVING count(*) >= 2 QUALIFY term_index < {size}
    """


def vectors(
    counts: str = term_counts_sql(BOOKS),
    key_col: str = "file_path",
    model: str = vocabulary(),
) -> str:
    """Build a query for ``(key_col, term, tf, tfidf, weight)`` by applying ``model`` to the ``counts`` query."""
    return f"""
    SELECT {key_col}, term, tf, tf * idf AS tfidf,
        coalesce(tf * idf / nullif(sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY {key_col})), 0), 0) AS weight
    FROM ({counts}) JOIN ({model}) USING (term)
    """


CATALOG = with_headers_sql(BOOKS)

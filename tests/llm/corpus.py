"""Small synthetic corpora and helpers for the tests."""

import random
import re
import zlib

import duckdb
import pyarrow as pa

from bibliomill.session import create_small_dataframe
from bibliomill.sources.tables import table_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "brü sch zwe pfa ung ech",
    "cc": "жи во да ру не",
}


def generate_text(seed, n_words, lang="aa"):
    """Generate ``n_words`` words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def create_texts_df(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame from pairs, or from plain texts with ids starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def edge_case_rows():
    """Return documents with nulls in every column, empty and very long texts, duplicate rows and a duplicate id."""
    long_text = "\n".join(generate_text(f"long {line}", 30) for line in range(1500))
    rows = [
        (1, generate_text(1, 40), "aa", "web"),
        (1, generate_text(1, 40), "aa", "web"),
        (1, generate_text(2, 40, "bb"), "bb", "web"),
        (2, None, "aa", "web"),
        (3, "", None, None),
        (4, " \n\t12 34!\n", "aa", "books"),
        (5, long_text, "aa", "books"),
        (None, generate_text(3, 40), None, None),
        (None, None, None, None),
        (6, "\x00 \U0001f600 İß \ufeff" + generate_text(4, 9), "aa", None),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def ascii_words(text):
    """Split a text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def in_fold(doc_id, n_folds, fold_index):
    """Return whether a document's id hashes to the given holdout fold."""
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold_index


def run_sql(sql, data_dir, **tables):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))

"""Brute-force reference implementations in plain Python and NumPy."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from bibliomill.plans.terms_sql import TFIDF_VECTORS
from bibliomill.sources.tables import table_path
from tests.support import run_sql


def read_table_rows(data_dir, name):
    """Read a table as a list of dictionaries."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def words(text):
    """Tokenize a text into words, removing punctuation and non-ASCII characters."""
    return re.findall(
        "[^ \t\n\r\f]+", re.sub("[^A-Za-z0-9 \t\n\r\f\v]", "", text or "")
    )


def word_counts(texts):
    """Return ``(word, count)`` pairs aggregated over all texts."""
    return list(Counter(word for text in texts for word in words(text)).items())


def read_visible_uploads(data_dir, suffix=""):
    """Map file name to content for each non-hidden upload whose name ends with ``suffix``."""
    files = {
        row["file_name"]: row["content"]
        for row in read_table_rows(data_dir, "upload_files")
    }
    return {
        name: content
        for name, content in files.items()
        if name[0] not in "_." and name.endswith(suffix)
    }


def decode_lines(content):
    """Decode UTF-8 bytes into lines, stripping the BOM and replacing invalid bytes."""
    return [
        line.decode(errors="replace")
        for line in content.removeprefix(b"\xef\xbb\xbf").splitlines()
    ]


def weight_matrix(data_dir):
    """Return the sorted paths and dense TF-IDF vectors of books with at least one positive weight."""
    postings = run_sql(f"SELECT * FROM ({TFIDF_VECTORS}) WHERE weight > 0", data_dir)
    paths, row_indices = np.unique(
        postings["file_path"].to_pylist(), return_inverse=True
    )
    terms, column_indices = np.unique(postings["term"].to_pylist(), return_inverse=True)
    matrix = np.zeros((len(paths), len(terms)))
    matrix[row_indices, column_indices] = postings["weight"].to_numpy()
    return paths.tolist(), matrix


def read_author_years(data_dir):
    """Return the distinct ``(author, year)`` pairs in ``author_works``, skipping rows missing either value."""
    works = read_table_rows(data_dir, "author_works")
    return {
        (work["author"], work["work_year"])
        for work in works
        if work["author"] and work["work_year"] is not None
    }


def edge_matrix(author_years, window=5):
    """Return the sorted authors and an adjacency matrix of directed edge counts."""
    authors = sorted({author for author, _ in author_years})
    author_index = {author: i for i, author in enumerate(authors)}
    indices_by_year = defaultdict(list)
    for author, year in author_years:
        indices_by_year[year].append(author_index[author])
    edge_counts = np.zeros((len(authors), len(authors)))
    for author, year in author_years:
        for offset in range(1, window + 1):
            edge_counts[
                author_index[author], indices_by_year.get(year + offset, [])
            ] += 1
    np.fill_diagonal(edge_counts, 0)
    return authors, edge_counts

"""A small library dataset covering common edge cases.

All of it is synthetic test data, including the deliberately corrupted bytes and headers.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bibliomill.sources.tables import SCHEMAS, table_path

START = datetime(2025, 1, 6, tzinfo=UTC)
TERMS = [
    consonant + rime + "x"
    for consonant in "bcdfghjklm"
    for rime in ("a", "e", "i", "o", "u", "ar", "el", "in")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    "the and of 123",
    "Title:\t",
    "Title:\r\n\r\nAuthor: M. (Mira) Holt (ed.)\rRelease Date: Sept 3, 1999\rRelease Date: May 1, 2000",
    "Subtitle: Small\u2028Part\nTitle: Big\nAUTHOR:\x0b(unknown)\nrelease date: feb 29, 1900\nlanguage: en-GB",
    "\ufeffTitle: \U0001f642\u00a0\nAuthor: Ann \nRelease Date: soon\nRelease Date: February 29, 2000\nLanguage: 1",
    "Author: ann\nRelease Date: March 0, 2001\nCharacter set encoding: ISO Latin-1\nLanguage: Latin and Greek",
    "Author: \uff21nn\nRelease Date: MARCH, 0000\n\u0130stanbul \u212aelvin istanbul kelvin don't bax\x0bbex",
    "Author: \U00010400nn\nRelease Date: Dec 31, 9999\nistanbul kelvin dont \u017ftop",
    "Release Date: March 1999\n*** END OF it bax *** START OF it bex *** START OF bix *** END OF box *** END OF",
    "Relea\u017fe Date: March 3, 1999\n*** start of bax",
]

EDGE_CASE_LINES = [
    None,
    "",
    " \t ",
    "-- ...",
    "The the THE. null NULL \\N",
    '"quoted" back\\slash it\'s don\u2019t',
    "well-known 3.14 café cafe\u0301",
    "x\x0by \x0b a\x0cb no\u00a0break",
    "\ufeffmarked \uff21 \U00010400 \u2028 next\u0085line",
    "inner\r\nbreak " + "long" * 400,
]

UPLOADS = {
    "plain.txt": b"Title: Plain\nCharacter set encoding: ASCII\nbax bex bax\n",
    "copy.txt": b"Title: Plain\nCharacter set encoding: ASCII\nbax bex bax\n",
    "a b+c.txt": b"x\r\ny\rz\n\nlast",
    "100%20 [2].txt": b"Title: Brackets\nAuthor: Ann\nRelease Date: May 5, 2005\nLanguage: French\ncax",
    "{set}*?.txt": b"Title: Wild\n",
    "k=v 50%.txt": b"\n",
    "dépôt.txt": "Character set encoding: utf-8\ncafé \ufffd bix".encode(),
    "bom.txt": b"\xef\xbb\xbfTitle: Marked\r\nCharacter set encoding: UTF-8\r\n",
    "only bom.txt": b"\xef\xbb\xbf",
    "latin.txt": b"Character set encoding: UTF-8\ncaf\xe9 ok \xed\xa0\x80 cut \xe2\x82",
    "empty.txt": b"",
    "empty [+%].txt": b"",
    "_hidden.txt": b"hidden",
    "_k=v.txt": b"hidden",
    ".dotted.txt": b"hidden",
    "LOUD.TXT": b"other suffix\n",
    "at 12:30.txt": b"Title: Colon\n",
    "not really.gz": b"plain bytes\n",
    "notes": b"no suffix\n",
}


def book(author, year, body, title="A Tale", language="English"):
    """Return the text of a well-formed book."""
    header = f"Title: {title}\nAuthor: {author}\nRelease Date: May 5, {year}\nLanguage: {language}\n"
    return f"{header}*** START OF THIS EBOOK ***\n{body}\n*** END OF THIS EBOOK ***\nClosing note."


def random_book(rng):
    """Generate a book by one of a few authors, sampling terms from one of several overlapping vocabularies."""
    vocabulary = TERMS[rng.randrange(0, 70, 10) :][:16]
    body = " ".join(rng.choices(vocabulary, k=rng.randint(1, 25)))
    language = rng.choice(["English", "English", "French"])
    return book(
        rng.choice("Ann Ann Bob Cy Di Ed Flo Gus".split()),
        rng.randint(1995, 2015),
        body,
        language=language,
    )


def generate_edge_case_tables(seed=1):
    """Generate edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    target = book("Ann", 2000, "bax bax bex bix cax")
    books = [
        ("/lib/b/10.txt", random_book(rng)),
        ("/lib/a/10.txt", target),
        ("no-folder.txt", target),
    ]
    books += [(f"/lib/odd/{i}.txt", text) for i, text in enumerate(EDGE_CASE_TEXTS, 20)]
    books += [(f"/lib/main/{i}.txt", random_book(rng)) for i in range(40, 80)]
    books += [
        (f"/lib/0{i}/same.txt", book("Bob", 2001, "dax dex dix")) for i in range(14)
    ]
    books += [
        (f"/lib/prêt + 1/{i}.txt", book("Bob", 2001, "dax dex dix"))
        for i in range(100, 103)
    ]

    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        START,
        START - timedelta(microseconds=1),
    ]
    lines = [
        (
            path,
            line_no,
            rng.choice([*EDGE_CASE_LINES, *(" ".join(rng.choices(TERMS, k=4)),) * 8]),
            rng.choice(timestamps),
        )
        for path in (
            "/texts/a/1.txt",
            "/texts/a/2.txt",
            "/texts/b=1/1.txt",
            "loose.txt",
            "/top.txt",
        )
        for line_no in {*rng.sample(range(1, 40_000), 30), 4095, 4096, 2**40}
    ]
    lines += [
        *lines[::5],
        ("/texts/a/blank.txt", 1, None, None),
        ("/marks/1.txt", 1, "\ufeffmarked \ufeff", START),
    ]

    paths = (
        [path for path, _ in books[2:8]]
        + ["/lib/main/40.txt"] * 6
        + ["/lib/new/1.txt", "/lib/new/2.txt", None]
    )
    texts = [None, target, book("Ann", 2000, "bax"), book("New", 2003, "bex")]
    updates = [
        (
            2**40 + i,
            rng.choice(paths),
            rng.choice(["put"] * 9 + ["delete"] * 3 + ["PUT", None]),
            rng.choice(
                [None, *(START + timedelta(hours=12 * step) for step in range(20))]
            ),
            START + timedelta(hours=rng.randrange(500)),
            rng.choice([*texts, random_book(rng), random_book(rng)]),
        )
        for i in range(90)
    ]

    authors = [
        None,
        "",
        "ann",
        "Ann ",
        "\uff21",
        "\U00010400",
        *(f"Writer {i}" for i in range(25)),
    ]
    works = [
        (rng.choice(authors), rng.choice([None, *range(1800, 1990)])) for _ in range(60)
    ]
    works += [
        ("Solo", 1500),
        ("Solo", 1502),
        ("Twin A", 1600),
        ("Twin B", 1600),
        ("Twin B", 1850),
        ("Zero", 0),
    ]
    works += [
        ("Last", 2**31 - 1),
        ("Late", 2**31 - 3),
        ("First", -(2**31)),
        ("Early", 2 - 2**31),
    ]

    target_names = [
        "10.txt",
        "10.txt",
        " 10.txt",
        "10.TXT",
        None,
        "gone.txt",
        "20.txt",
        "same.txt",
        "100.txt",
        "41.txt",
    ]
    search_queries = [
        None,
        "",
        "the of",
        "zzz",
        "BAX!",
        "bax bex",
        "bex bax",
        "bax bax bex",
        "dax",
        "ebook",
        " ".join(TERMS),
    ]
    return {
        "book_files": books,
        "text_lines": lines,
        "upload_files": list(UPLOADS.items()),
        "book_updates": updates + updates[::7],
        "author_works": [(i, *work) for i, work in enumerate(works + works[::9])],
        "book_shelves": [
            (path, rng.choice(["sea", "war", None]))
            for path, _ in books + books[::4] + [("/gone", 0)]
        ],
        "similarity_requests": [(i, name, START) for i, name in enumerate(target_names)]
        * 2,
        "search_requests": [(i, text, START) for i, text in enumerate(search_queries)],
        "documents": list(enumerate([*EDGE_CASE_LINES, *EDGE_CASE_TEXTS] * 2)),
    }


def write_library(data_dir, tables):
    """Write the library tables as Parquet, leaving omitted tables empty. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(data_dir, name)
        )
    return str(data_dir)

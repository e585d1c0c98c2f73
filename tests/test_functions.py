"""Tests for text, header, path and time expressions against known values."""

import calendar
from datetime import UTC, date, datetime

import pytest
from pyspark.ml.feature import StopWordsRemover

from bibliomill.functions import headers, paths, text
from bibliomill.functions.stop_words import ENGLISH_STOP_WORDS
from bibliomill.functions.times import utc_date

CASES = {
    text.tokens: {
        "The the THE.": ["The", "the", "THE."],
        "  café\tbar\r\n": ["café", "bar"],
        "x\x0by\x0cz a\xa0b": ["x\x0by", "z", "a\xa0b"],
        "": [],
    },
    text.words: {
        "don\u2019t don't": ["dont", "dont"],
        "well-known 3.14 --": ["wellknown", "314"],
        "Café x\x0by a\xa0b": ["Caf", "x\x0by", "ab"],
    },
    text.has_word: {"--": False, "é ": False, "\x0b": True, "-7-": True},
    text.terms: {
        "The the THE.": [],
        "don't don 3.14 x\x0by": ["dont", "x", "y"],
        "\u0130zmir \u212aelvin": ["izmir", "kelvin"],
        None: [],
    },
    text.strip_boilerplate: {
        "h *** START OF X *** b *** END OF X": " X *** b ",
        "*** START OF a *** START OF b *** END OF c *** END OF d": " b ",
        "a *** END OF b *** START OF c": " c",
        "h ***START OF b": "h ***START OF b",
        None: "",
    },
    headers.title: {
        "TITLE:  Salt Road \r\n  Part Two": "Salt Road",
        "Subtitle: Small\nTitle: Big": "Small",
        "Title:\r\n\r\nAuthor: Mira Holt": "Author: Mira Holt",
        "Title: Tab\t \u0085rest": "Tab\t",
        "Title: \t": "",
        None: "",
    },
    headers.author: {
        "Author: Mira Holt (1801-1870)": "Mira Holt",
        "Author: M. (Mira) Holt (ed.)": "M.  Holt",
        "Author: Open (bracket": "Open (bracket",
        "Author: (unknown)\nAuthor: Later": "",
    },
    headers.language: {
        "Language: English and French": "ENGLISH",
        "language: 1\nlanguage: en-GB": "EN-GB",
    },
    headers.encoding: {"Character set encoding: ISO Latin-1": "ISO", "no header": ""},
    headers.release_year: {
        "Release Date: March 3, 1999 [EBook #7]": 1999,
        "release date: mar 03, 1999": 1999,
        "Release Date: May, 19991": 1999,
        "Release Date: March 1999": None,
        "Release Date: Sept 3, 1999\nRelease Date: May, 2000": None,
        "Release Date: February 29, 1500": None,
    },
    paths.file_name: {"/a/b c/10.txt": "10.txt", "10.txt": "10.txt", "/a/": ""},
    paths.parent_folder: {"/a/b/10.txt": "/a/b", "10.txt": "", "/10.txt": ""},
    paths.path_from_uri: {"file:///a%20b/c+d%2520.txt": "file:/a b/c+d%20.txt"},
}


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    assert apply(spark, function, CASES[function]) == CASES[function]


@pytest.mark.parametrize(
    "policy, ansi", [("CORRECTED", "true"), ("LEGACY", "false"), ("EXCEPTION", "true")]
)
def test_year_of_validates_dates_under_any_parser_policy(spark, settings, policy, ansi):
    settings(
        {"spark.sql.legacy.timeParserPolicy": policy, "spark.sql.ansi.enabled": ansi}
    )
    expected = {
        f"{name} {day}, {year}": (
            year if 1 <= day <= calendar.monthrange(year, month)[1] else None
        )
        for year in (1900, 2000, 2023, 2024)
        for month in range(1, 13)
        for name in (calendar.month_name[month], calendar.month_abbr[month].upper())
        for day in (0, 1, 28, 29, 30, 31, 99)
    }
    assert apply(spark, headers.year_of, expected) == expected


def test_stop_words_match_spark_defaults(spark):
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    assert list(ENGLISH_STOP_WORDS) == sorted(
        word for word in default_stop_words if "'" not in word
    )


def test_utc_date_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 3, 9, tzinfo=UTC),
    ]
    assert sorted(apply(spark, utc_date, timestamps, "timestamp").values()) == [
        date(1969, 12, 31),
        date(2025, 3, 9),
    ]

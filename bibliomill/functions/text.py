"""Text normalization and three levels of tokenization.

* A *token* is an unmodified sequence of characters between separators.
* A *word* is a token with everything except ASCII letters and digits removed. Case is preserved.
* A *term* is a sequence of lowercase ASCII letters that is not a stop word.

A vertical tab is whitespace but not a separator: it is preserved in tokens and words, but splits terms.
"""

from codecs import BOM_UTF8
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibliomill.functions.binding import evaluate_once
from bibliomill.functions.stop_words import ENGLISH_STOP_WORDS

# Literal markers that delimit the body of an e-book.
START_MARKER = "*** START OF"
END_MARKER = "*** END OF"

# Character classes list every character explicitly: Java matches a plain list by table lookup,
# which is several times faster than a union of ranges.
_SEPARATORS = r" \t\n\r\f"
_WORD_CHARACTERS = rf"{ascii_letters}{digits}\x0B"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def null_to_empty(text: Column | str) -> Column:
    """Replace null (unreadable) text with an empty string."""
    return F.coalesce(text, F.lit(""))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def has_byte_order_mark(content: Column) -> Column:
    """Check whether binary content starts with the UTF-8 byte-order mark."""
    return F.substring(content, 1, len(BOM_UTF8)) == F.lit(BOM_UTF8)


def drop_byte_order_mark(content: Column) -> Column:
    """Strip the leading UTF-8 byte-order mark from binary content, if present."""
    return F.when(
        has_byte_order_mark(content), F.substr(content, F.lit(len(BOM_UTF8) + 1))
    ).otherwise(content)


def split_lines(text: Column | str) -> Column:
    """Split ``text`` on CRLF, LF or CR. A trailing line terminator is optional and adds no empty line."""
    raw_lines = F.split(text, r"\r\n?|\n")
    return evaluate_once(
        raw_lines,
        lambda lines: F.slice(
            lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
        ),
    )


def tokens(text: Column | str) -> Column:
    """Split ``text`` into tokens on spaces, tabs, line breaks and form feeds."""
    return F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+"), 0)


def strip_punctuation(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and whitespace, so ``well-known`` becomes ``wellknown``."""
    return F.regexp_replace(text, f"[^{_WORD_CHARACTERS}{_SEPARATORS}]+", "")


def words(text: Column | str) -> Column:
    """Return the words in ``text``, preserving order and duplicates."""
    return tokens(strip_punctuation(text))


def has_word(text: Column | str) -> Column:
    """Check whether :func:`words` would return any words, without tokenizing the text."""
    return F.rlike(text, F.lit(f"[{_WORD_CHARACTERS}]"))


def strip_boilerplate(text: Column | str) -> Column:
    """Extract a book's body, between the last start marker and the next end marker. Both are optional."""
    return F.substring_index(
        F.substring_index(null_to_empty(text), START_MARKER, -1), END_MARKER, 1
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, then keep only a-z and ASCII whitespace."""
    return F.regexp_replace(
        F.lower(null_to_empty(text)), rf"[^{ascii_lowercase}{_SEPARATORS}\x0B]+", ""
    )


def tokenize(text: Column | str) -> Column:
    """Split ``text`` into non-empty tokens on any ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(rf"[^{_SEPARATORS}\x0B]+"), 0)


def remove_stop_words(token_array: Column | str) -> Column:
    """Remove English stop words from an array, preserving order and duplicates."""
    stop_words_sql = ", ".join(f"'{word}'" for word in ENGLISH_STOP_WORDS)
    return F.call_function(
        "filter", token_array, F.expr(f"piece -> piece NOT IN ({stop_words_sql})")
    )


def terms(text: Column | str) -> Column:
    """Return the terms in the full ``text``, preserving order and duplicates. The result is never null."""
    return remove_stop_words(tokenize(normalize_text(text)))


def body_terms(text: Column | str) -> Column:
    """Return the terms in a book's body, excluding boilerplate."""
    return terms(strip_boilerplate(text))

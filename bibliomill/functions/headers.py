"""Extract header fields from e-book text.

Each field comes from the first occurrence of its label, anywhere in the text, that is followed by
optional whitespace and a value matching the field's pattern. Matching ignores ASCII case.
Missing fields are ``''``, except for the year, which is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibliomill.functions.binding import evaluate_once
from bibliomill.functions.text import ascii_lower, ascii_upper, null_to_empty

# Maps each header label to the regex for its value.
_VALUE_PATTERNS = {
    "Title": r".+",
    "Author": r".+",
    "Release Date": r"[a-z]+(?: \d\d?)?, \d{4}",
    "Language": r"[a-z-]+",
    "Character set encoding": r"\S+",
}

# English month names; dates may also use three-letter abbreviations.
_MONTHS = "january february march april may june july august september october november december".split()
_MONTH_SPELLINGS = " ".join(
    spelling for month in _MONTHS for spelling in (month, month[:3])
)


def _extract_header_value(text: Column | str, label: str) -> Column:
    return F.regexp_extract(
        null_to_empty(text), rf"(?i){label}:\s*+({_VALUE_PATTERNS[label]})", 1
    )


def title(text: Column | str) -> Column:
    """Extract the ``Title:`` value, trimming leading and trailing spaces."""
    return F.trim(_extract_header_value(text, "Title"))


def author(text: Column | str) -> Column:
    """Extract the ``Author:`` value, removing parenthesized notes such as birth and death years."""
    return F.trim(
        F.regexp_replace(_extract_header_value(text, "Author"), r"\([^)]*\)", "")
    )


def language(text: Column | str) -> Column:
    """Extract the first sequence of letters and hyphens after ``Language:``, in uppercase."""
    return ascii_upper(_extract_header_value(text, "Language"))


def encoding(text: Column | str) -> Column:
    """Extract the character encoding declared in the header, without normalizing it."""
    return _extract_header_value(text, "Character set encoding")


def release_date(text: Column | str) -> Column:
    """Extract the raw release date string if it matches ``Word D, YYYY`` or ``Word, YYYY``."""
    return _extract_header_value(text, "Release Date")


def has_release_label(text: Column | str) -> Column:
    """Check whether the ``Release Date:`` label is present, regardless of its value."""
    return F.rlike(text, F.lit("(?i)Release Date:"))


def parse_month(date: Column | str) -> Column:
    """Return the month (1-12) of a :func:`release_date`, or null if it has no valid English month name."""
    month_name = ascii_lower(F.substring_index(F.substring_index(date, ",", 1), " ", 1))
    position = F.array_position(F.split(F.lit(_MONTH_SPELLINGS), " "), month_name)
    return F.when(position > 0, F.ceil(position / 2).cast("int"))


def year_of(date: Column | str) -> Column:
    """Return the year of a :func:`release_date`, or null if it is not a valid Gregorian date.

    Uses date arithmetic, so the result is independent of the session's date parser policy and ANSI mode.
    """
    year = F.right(date, F.lit(4)).try_cast("int")
    day = F.substring_index(F.substring_index(date, ",", 1), " ", -1).try_cast("int")
    days_in_month = F.dayofmonth(
        F.last_day(F.make_date(year, parse_month(date), F.lit(1)))
    )
    return F.when(F.coalesce(day, F.lit(1)).between(1, days_in_month), year)


def release_year(text: Column | str) -> Column:
    """Extract the release year from a book's text."""
    return evaluate_once(release_date(text), year_of)

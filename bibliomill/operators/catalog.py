"""Parse book headers into a catalog and build reports from it.

A *catalog* has one row per book. Missing text fields are ``''`` and a missing year is null.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibliomill.functions import headers, paths, text
from bibliomill.operators.ranking import mode_with_count, running_totals

CATALOG_SCHEMA = (
    "file_path string, file_name string, title string, author string,"
    " release_date_str string, release_year int, language string, encoding string"
)
HEADER_FIELDS = ("title", "author", "release_year", "language", "encoding")
HEADER_SCHEMA = (
    "title string, author string, release_year int, language string, encoding string"
)
REQUIRED_FIELDS = ("title", "author", "release_year", "language")

_PARSERS = {
    "title": headers.title,
    "author": headers.author,
    "release_date_str": headers.release_date,
    "release_year": headers.release_year,
    "language": headers.language,
    "encoding": headers.encoding,
}
_CUBE_FIELDS = ("release_year", "language", "encoding")


def header_columns(
    fields: Sequence[str] = HEADER_FIELDS, text_col: str = "text"
) -> list[Column]:
    """Return columns that parse the given header fields from ``text_col``."""
    return [_PARSERS[field](text_col).alias(field) for field in fields]


def parse_catalog(books: DataFrame) -> DataFrame:
    """Parse ``(file_path, text)`` rows into a catalog. Fields unused downstream are never parsed."""
    return books.select(
        "file_path",
        paths.file_name("file_path").alias("file_name"),
        *header_columns(list(_PARSERS)),
    )


def has_field(field: str, row: Column | None = None) -> Column:
    """Check whether a catalog row, or the struct ``row``, has a value for ``field``."""
    if field not in _PARSERS:
        raise ValueError(
            f"Unknown header field {field!r}; choose from {', '.join(_PARSERS)}."
        )
    value = F.col(field) if row is None else row[field]
    return value.isNotNull() if field == "release_year" else value != ""


def filter_by_required_fields(
    catalog: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return the books that have a value for all of ``fields``."""

    def is_complete(row: Column) -> Column:
        return reduce(and_, (has_field(field, row) for field in fields), F.lit(True))

    # Filtering inside an array parses each field once; a plain filter would parse it again.
    return catalog.select(F.inline(F.filter(F.array(F.struct("*")), is_complete)))


def validate_required_fields(
    catalog: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Add ``missing_fields`` (comma-separated, in catalog order) and ``accepted`` (true if none are missing)."""
    missing_checks = {field: F.when(~has_field(field), field) for field in required}
    missing_fields = F.concat_ws(
        ",", *(missing_checks[field] for field in _PARSERS if field in missing_checks)
    )
    return catalog.withColumn("missing_fields", missing_fields).withColumn(
        "accepted", F.col("missing_fields") == ""
    )


def aggregate_catalog(
    catalog: DataFrame, by: Sequence[str] = ("release_year", "language")
) -> DataFrame:
    """Compute additive metrics per group. Reports roll these up, so the books are read only once."""
    return catalog.groupBy(*by).agg(
        F.count("*").alias("books"),
        F.count_if(has_field("title")).alias("titled_books"),
        F.sum(F.length("title")).alias("title_characters"),
    )


def count_books_by(aggregates: DataFrame, field: str) -> DataFrame:
    """Return ``(field, books)`` counts for each non-missing value of ``field``."""
    # Filter on the sum to prevent predicate pushdown below the aggregate, which would parse headers twice.
    return (
        aggregates.groupBy(field)
        .agg(_count_books_where(has_field(field)).alias("books"))
        .filter(F.col("books") > 0)
    )


def books_per_year(catalog: DataFrame) -> DataFrame:
    """Count books per release year, numbering the rows from the earliest year."""
    year_counts = count_books_by(
        aggregate_catalog(catalog, ["release_year"]), "release_year"
    )
    # Years have four digits, so this unpartitioned window holds at most 10,000 rows.
    return year_counts.withColumn(
        "position", F.row_number().over(Window.orderBy("release_year"))
    )


def language_distribution(catalog: DataFrame) -> DataFrame:
    """Count books per declared language, ranked by descending count."""
    language_counts = count_books_by(
        aggregate_catalog(catalog, ["language"]), "language"
    )
    ranked = running_totals(
        language_counts, [F.desc("books"), "language"], {"position": F.lit(1)}
    )
    return ranked.select("language", "books", F.col("position").cast("int"))


def corpus_summary(aggregates: DataFrame) -> DataFrame:
    """Return one row with corpus size, date parse rate, peak year, dominant language and mean title length."""
    subtotals = aggregates.groupingSets(
        [["release_year"], ["language"]], "release_year", "language"
    ).agg(
        (F.grouping("language") == 1).alias("by_year"),
        *(
            F.sum(metric).alias(metric)
            for metric in ("books", "titled_books", "title_characters")
        ),
    )
    total_books = _count_books_where(F.col("by_year"))
    dated_books = _count_books_where(has_field("release_year"))
    peak_year = mode_with_count("release_year", "books")
    dominant_language = mode_with_count(
        F.when(has_field("language"), F.col("language")), "books"
    )
    return subtotals.agg(
        total_books.alias("total_books"),
        dated_books.alias("dated_books"),
        F.try_divide(dated_books * 100, total_books).alias("date_success_pct"),
        peak_year["value"].alias("peak_year"),
        peak_year["count"].alias("peak_year_books"),
        dominant_language["value"].alias("dominant_language"),
        dominant_language["count"].alias("dominant_language_books"),
        _mean_title_length(),
    )


def date_success(catalog: DataFrame) -> DataFrame:
    """Return one row with the total book count and the count and percentage that have a release year."""
    total_books = F.count("*")
    dated_books = F.count("release_year")
    success_pct = F.try_divide(dated_books * 100, total_books)
    return catalog.agg(
        total_books.alias("total_books"),
        dated_books.alias("dated_books"),
        success_pct.alias("date_success_pct"),
    )


def mean_title_length(catalog: DataFrame) -> DataFrame:
    """Return one row with the mean length of non-empty titles."""
    return aggregate_catalog(catalog, []).agg(_mean_title_length())


def most_frequent_value(catalog: DataFrame, field: str) -> DataFrame:
    """Return the mode of ``field`` as one ``(value, count)`` row, breaking ties by lowest value."""
    return (
        count_books_by(aggregate_catalog(catalog, [field]), field)
        .agg(mode_with_count(field, "books").alias("top"))
        .select("top.*")
    )


def catalog_cube(catalog: DataFrame) -> DataFrame:
    """Build a cube over year, language and encoding; ``grouped_by`` names each row's grouping set."""
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(field) == 0, field) for field in _CUBE_FIELDS)
    )
    cube = (
        aggregate_catalog(catalog, [*_CUBE_FIELDS, "author"])
        .withColumn("dated", has_field("release_year"))
        .cube(*_CUBE_FIELDS)
        .agg(
            grouped_by.alias("grouped_by"),
            F.sum("books").alias("books"),
            _count_books_where(F.col("dated")).alias("dated_books"),
            F.count_distinct(F.when(has_field("author"), F.col("author"))).alias(
                "authors"
            ),
            _mean_title_length(),
        )
    )
    return cube.select(
        "grouped_by",
        *_CUBE_FIELDS,
        "books",
        "dated_books",
        "authors",
        "avg_title_length",
    )


def find_date_parse_failures(books: DataFrame) -> DataFrame:
    """Return the books without a release year, each with the first applicable failure reason."""
    parsed = books.select(
        "file_path", "text", *header_columns(["release_date_str", "release_year"])
    )
    reason = (
        F.when(text.null_to_empty("text") == "", "no_text")
        .when(~headers.has_release_label("text"), "no_label")
        .when(~has_field("release_date_str"), "bad_form")
        .when(headers.parse_month("release_date_str").isNull(), "unknown_month")
        .otherwise("no_such_date")
    )
    return parsed.filter(~has_field("release_year")).select(
        "file_path", "release_date_str", reason.alias("reason")
    )


def encoding_audit(files: DataFrame) -> DataFrame:
    """Count files and bytes by the encoding declared in the header and the one detected from ``content``."""
    content = F.col("content")
    num_bytes = F.length(content)
    unvalidated_text = content.cast("string")
    actual = (
        F.when(num_bytes == 0, "empty")
        .when(~F.is_valid_utf8(unvalidated_text), "not_utf8")
        .when(F.length(unvalidated_text) == num_bytes, "ascii")
        .when(text.has_byte_order_mark(content), "utf8_bom")
        .otherwise("utf8")
    )
    declared = headers.encoding(text.decode_utf8(content))
    return files.groupBy(declared.alias("declared"), actual.alias("actual")).agg(
        F.count("*").alias("files"), F.sum(num_bytes).alias("total_bytes")
    )


def author_profiles(books: DataFrame) -> DataFrame:
    """Summarize each author's books, titles, active years, main language and vocabulary.

    A single scan explodes each book into three header values followed by its terms. These are
    pre-aggregated by author and value, so a prolific author does not become a hot key.
    """
    title, year, language = (
        column.cast("string")
        for column in header_columns(["title", "release_year", "language"])
    )
    values = F.posexplode(
        F.concat(F.array(title, year, language), text.body_terms("text"))
    ).alias("place", "value")
    exploded = books.select(*header_columns(["author"]), "text").select(
        "author", values
    )
    facet = F.least("place", F.lit(3)).alias("facet")
    facet_counts = exploded.groupBy("author", facet, "value").agg(
        F.count("*").alias("books")
    )
    title, year, language, term = (
        F.when(F.col("facet") == index, F.col("value")) for index in range(4)
    )
    profiles = facet_counts.groupBy("author").agg(
        _count_books_where(title.isNotNull() & has_field("author")).alias("books"),
        F.count_if(title != "").alias("titles"),
        F.min(year.cast("int")).alias("first_year"),
        F.max(year.cast("int")).alias("last_year"),
        F.count(year).alias("active_years"),
        mode_with_count(F.nullif(language, F.lit("")), "books")["value"].alias(
            "main_language"
        ),
        _count_books_where(term.isNotNull()).alias("term_count"),
        F.count(term).alias("distinct_terms"),
    )
    return profiles.filter(F.col("books") > 0)


def _count_books_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("books"))), F.lit(0))


def _mean_title_length() -> Column:
    return F.try_divide(F.sum("title_characters"), F.sum("titled_books")).alias(
        "avg_title_length"
    )

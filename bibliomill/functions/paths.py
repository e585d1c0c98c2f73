"""Column expressions for parsing file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    """Return the path component after the last ``/``."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the path before the last ``/``, or an empty string if it has no ``/``."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def path_from_uri(uri: Column | str) -> Column:
    """Percent-decode a URI reported by Spark. Unlike form decoding, this preserves ``+``."""
    normalized_uri = F.replace(uri, F.lit(":///"), F.lit(":/"))
    return F.url_decode(F.replace(normalized_uri, F.lit("+"), F.lit("%2B")))


def is_hidden(name: Column) -> Column:
    """Check whether a name starts with ``_`` or ``.``, which marks metadata and in-progress files."""
    return name.startswith("_") | name.startswith(".")


def is_compressed(name: Column | str) -> Column:
    """Check whether a file name has an extension that Spark decompresses automatically."""
    return F.rlike(name, F.lit(r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"))

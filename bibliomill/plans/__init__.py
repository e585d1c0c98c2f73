"""Named queries. Each takes a SparkSession and a directory of library tables, and returns a DataFrame.

Intermediate output is written to a scratch directory that exists for the lifetime of the application.
To persist it, call the underlying job with your own output directory.

Where a module's results can be expressed in SQL, its ``_sql`` sibling provides a brute-force DuckDB
reference implementation. The tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "files",
    "words",
    "metadata",
    "terms",
    "similarity",
    "influence",
    "analysis",
    "maintenance",
    "streams",
    "learning",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }

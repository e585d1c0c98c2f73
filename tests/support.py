"""Comparing results with DuckDB and with plain Python values."""

import importlib.util
import math

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from bibliomill.sources.tables import SCHEMAS, table_path


def get_reference_sql(query):
    """The DuckDB SQL that stands beside a named query, if any."""
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the tables of a library."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def arrow_to_tuples(table):
    """The rows of an Arrow table, with timestamps as microseconds."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_sorted_rows(frame):
    """The rows of a DataFrame as plain tuples, in a fixed order."""
    return sorted(map(tuple, frame.collect()), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """The same rows in any order, with doubles equal within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted)
        for value, other in zip(found, wanted):
            if isinstance(value, float) and other is not None:
                assert math.isclose(value, other, rel_tol=tolerance, abs_tol=1e-12), (
                    found,
                    wanted,
                )
            else:
                assert value == other, (found, wanted)
    assert len(actual) == len(expected)


def assert_matches_sql(frame, sql, data_dir):
    """A DataFrame has the columns, types and rows that DuckDB computes."""
    actual = frame.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_normalize_arrow_type(field.type) for field in actual.schema] == [
        _normalize_arrow_type(field.type) for field in expected.schema
    ]
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def inject_failure(frame):
    """A DataFrame that stops whichever job computes it, as a lost cluster would."""
    return frame.filter(
        F.assert_true(F.rand() > F.rand() + 1, "stopped on purpose").isNull()
    )


def physical_plan(frame):
    """The text of a DataFrame's physical plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def _normalize_arrow_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return [_normalize_arrow_type(arrow_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [value for value in row if isinstance(value, float)]

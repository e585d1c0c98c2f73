"""Test every named query that is expressible in SQL against its brute-force DuckDB reference."""

import pytest

from bibliomill.plans import named_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_library(spark, library_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, library_dir), get_reference_sql(query), library_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_in_non_utc_timezone(
    spark, odd_dir, settings, as_on_a_cluster, name
):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)


@pytest.mark.parametrize("name", named_queries())
def test_query_handles_minimal_library(spark, bare_dir, name):
    query = named_queries()[name]
    if get_reference_sql(query):
        assert_matches_sql(query(spark, bare_dir), get_reference_sql(query), bare_dir)
    else:
        assert len(query(spark, bare_dir).collect()) <= 1

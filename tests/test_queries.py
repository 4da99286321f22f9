"""Compare each catalog query with its reference SQL on unmodified, dirty and empty tables."""

from importlib import import_module

import pytest

from meterflow.plans.catalog import all_queries
from tests.support import assert_same_rows, collect_dicts, run_duckdb_query


def get_reference_sql(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERY_CASES = [
    pytest.param(q, get_reference_sql(q), id=name) for name, q in all_queries().items()
]
QUERY_CASES_WITH_SQL = [case for case in QUERY_CASES if case.values[1]]


@pytest.mark.parametrize("query, statement", QUERY_CASES_WITH_SQL)
def test_matches_sql(spark, data_dir, query, statement):
    assert_same_rows(
        collect_dicts(query(spark, data_dir)), run_duckdb_query(statement, data_dir)
    )


@pytest.mark.parametrize("query, statement", QUERY_CASES_WITH_SQL)
def test_matches_sql_on_dirty_and_skewed_tables(
    spark, rough_dir, small_slices, query, statement
):
    assert_same_rows(
        collect_dicts(query(spark, rough_dir)), run_duckdb_query(statement, rough_dir)
    )


@pytest.mark.parametrize("query, statement", QUERY_CASES)
def test_handles_empty_tables(spark, empty_dir, query, statement):
    expected = run_duckdb_query(statement, empty_dir) if statement else []
    assert_same_rows(collect_dicts(query(spark, empty_dir)), expected)

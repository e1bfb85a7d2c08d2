"""Compare every query that has reference SQL with DuckDB on sample, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from landreel.queries.catalogue import Query, all_queries
from tests.helpers import assert_tables_equal, run_sql


def find_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    pytest.param(q, find_reference_sql(q), id=name)
    for name, q in all_queries().items()
    if find_reference_sql(q)
]
QUERIES_WITHOUT_SQL = [
    pytest.param(q, id=name)
    for name, q in all_queries().items()
    if not find_reference_sql(q)
]

parametrize_sql_queries = pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)


@parametrize_sql_queries
def test_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, data_dir), expected)


@pytest.mark.exhaustive
@parametrize_sql_queries
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query, sql):
    assert_tables_equal(query(spark, awkward_dir), run_sql(awkward_dir, sql))


@pytest.mark.exhaustive
@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_tables_equal(query(spark, empty_dir), run_sql(empty_dir, sql))


@pytest.mark.exhaustive
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    edge_case_result = query(spark, awkward_dir)
    empty_result = query(spark, empty_dir)
    assert edge_case_result.dtypes == empty_result.dtypes
    assert edge_case_result.toArrow().num_rows >= max(
        empty_result.toArrow().num_rows, 1
    )

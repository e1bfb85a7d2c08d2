"""Test the predefined queries against their reference SQL."""

import pytest

from landreel.llm import queries, queries_sql
from tests.helpers import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.archive_round_trip, queries_sql.ARCHIVE_ROUND_TRIP),
    ],
    ids=["search", "duplicates", "archives"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_tables_equal(query(spark, data_dir), run_sql(data_dir, sql))

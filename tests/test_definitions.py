"""Tests that every named query with an SQL definition returns the same rows as that SQL."""

import pytest

from farehouse.catalog import discover_queries
from farehouse.definitions import load_sql_definition
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("dataset", ["sf0.001", "awkward", "empty"])
@pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if load_sql_definition(query)],
)
def test_query_matches_sql_definition(query, data_dir, result):
    assert_same_rows(result, run_sql(data_dir, load_sql_definition(query)))

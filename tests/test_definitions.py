"""Every query that has a SQL definition must return exactly what that SQL returns."""

import pytest

from tests.compare import assert_same_rows, run_sql_definition
from tickloom.definitions import sql_files
from tickloom.registry import discover_queries

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql_files()])
def test_query_matches_sql_definition(spark, any_dir, name):
    expected = run_sql_definition(any_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, any_dir), expected)

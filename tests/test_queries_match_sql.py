"""Tests that each query expressible in SQL matches its DuckDB reference on sample tables with added edge-case rows."""

import pytest

from tests.comparison import assert_matches_sql
from tests.queries import QUERIES, QUERIES_WITHOUT_SQL, get_reference_sql


def test_every_exact_query_has_reference_sql():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(spark, mixed_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, mixed_dir), get_reference_sql(name), mixed_dir
    )

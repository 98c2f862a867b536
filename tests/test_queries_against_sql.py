"""Test that each query matches its reference SQL, where one is defined."""

import inspect

import pytest

from shoptrail.plans.catalog import all_queries
from tests.helpers.compare import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("query, sql", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, data_root, query, sql):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("query, sql", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_case_data_with_hot_keys_split(spark, odd_shop, query, sql):
    assert_matches_sql(query(spark, odd_shop), sql, odd_shop)

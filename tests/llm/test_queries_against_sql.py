import duckdb
import pytest

from shoptrail.llm import queries
from tests.helpers.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["archived_pages", "near_duplicate_groups"],
)
def test_query_matches_reference_sql_on_sample_data(spark, data_root, query, sql):
    data_dir = f"{data_root}/sf0.001"
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    actual = query(spark, data_dir)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())

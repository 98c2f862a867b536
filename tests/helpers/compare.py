import duckdb
import pyarrow.parquet as pq
import pytest

from shoptrail.schema import TABLE_SCHEMAS
from shoptrail.sources.tables import table_path


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def read_parquet_rows(store_dir, table_name="*"):
    """Count the rows in a table's Parquet files across all batches of a store."""
    paths = store_dir.glob(f"batch=*/{table_name}/**/*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in paths)


def _sort_key(row):
    """Sort nulls last and ignore floats, whose rounding may differ between engines."""
    return [(value is None, value) for value in map(_mask_float, row)]


def _mask_float(value):
    return None if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    def to_approx_row(row):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    assert collect_sorted_rows(actual) == [
        to_approx_row(row) for row in sorted(expected, key=_sort_key)
    ]


def connect(data_dir, **results):
    """Open an in-memory DuckDB connection with the shop tables and any Spark results as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    for name, result in results.items():
        connection.register(name, result.toArrow())
    return connection


def assert_matches_sql(actual, sql, data_dir):
    connection = connect(data_dir)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())

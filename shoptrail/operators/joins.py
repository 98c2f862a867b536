"""Joins whose strategy depends on sizes that are only known at run time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, greatest


def join_skewed(
    df: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to an aggregate with few rows per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so it is rebalanced to force one.

    AQE also does not split a join whose output partitioning is reused downstream, unless the
    session forces it. The join key is therefore replaced with an equivalent expression, which hides
    the partitioning from downstream operators.
    """
    key = keys if isinstance(keys, str) else keys[0]
    return df.join(agg_df.hint("rebalance"), keys, how).withColumn(
        key, greatest(key, key)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Count ``df`` and add a broadcast hint only if it has at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add each row's group size, avoiding a window that would send a whole group to one task."""
    group_sizes = df.groupBy(key).agg(count("*").alias(output_col))
    return join_skewed(df, group_sizes, key).select(*df.columns, output_col)

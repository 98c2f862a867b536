"""Top-N selection over a whole table or within each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, pmod, row_number, xxhash64

from shoptrail.session import shuffle_partitions

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark warns about an unpartitioned window here, but the window processes at most ``n`` rows.
    """
    row_num = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_num.cast("long"))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark also applies a filter on an unmodified row number before the shuffle, so each task sends
    at most ``k`` rows per group, regardless of group size. This only applies up to the window group
    limit threshold; for larger ``k``, the groups are salted and pre-filtered first.
    """

    def select_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_num).filter(col(rank_col) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        df = select_top_k(
            df, *keys, pmod(xxhash64(*df.columns), shuffle_partitions(spark))
        )
    return select_top_k(df, *keys).withColumn(rank_col, col(rank_col).cast("long"))

import pytest
from pyspark.sql.functions import col, desc

from shoptrail.operators.ranking import top_per_group, top_rows
from tests.helpers.compare import collect_sorted_rows


def test_top_rows_are_ranked_in_sort_order(spark):
    top_df = top_rows(spark.range(100), [desc("id")], 3, "rank")
    assert collect_sorted_rows(top_df) == [(97, 3), (98, 2), (99, 1)]


@pytest.mark.parametrize("k", [3, 1_001], ids=["cut_by_spark", "salted"])
def test_top_per_group_returns_all_rows_of_groups_smaller_than_k(spark, k):
    df = spark.range(20_000).withColumn("is_large", col("id") > 1)
    top_df = top_per_group(df, ["is_large"], [desc("id")], k, "rank")
    assert collect_sorted_rows(top_df) == [
        (0, False, 2),
        (1, False, 1),
        *((20_000 - rank, True, rank) for rank in range(k, 0, -1)),
    ]

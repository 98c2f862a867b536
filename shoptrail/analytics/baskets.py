"""Market basket analysis of products and categories that are ordered together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    explode,
    lit,
    size,
    sort_array,
    split,
    try_divide,
)

from shoptrail.functions.actions import is_order, parse_product_ids
from shoptrail.operators.pairs import frequent_pairs
from shoptrail.operators.slices import partitions_for
from shoptrail.operators.support import SupportThreshold
from shoptrail.storage.scratch import materialize

CATEGORY_SET_SUPPORT = SupportThreshold(at_least=5, one_in=500)


def _build_baskets(actions: DataFrame, items: Column) -> DataFrame:
    """Build one basket of distinct ``items`` per order, dropping empty baskets."""
    baskets = actions.filter(is_order()).select(array_distinct(items).alias("items"))
    return materialize(baskets.filter(size("items") > 0))


def find_frequent_product_pairs(actions: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders and compute their lift."""
    baskets = _build_baskets(actions, parse_product_ids("order_product_ids"))
    basket_count = baskets.count()
    item_counts = materialize(
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .count()
        .filter(col("count") >= min_orders)
    )
    lift_denominator = col("a_orders").cast("double") * col("b_orders")
    return (
        frequent_pairs(baskets, min_orders)
        .toDF("product_a", "product_b", "pair_orders")
        .join(item_counts.toDF("product_a", "a_orders"), "product_a")
        .join(item_counts.toDF("product_b", "b_orders"), "product_b")
        .select("product_a", "product_b", "pair_orders", "a_orders", "b_orders")
        .withColumn(
            "lift", col("pair_orders").cast("double") * basket_count / lift_denominator
        )
    )


def frequent_category_sets(
    actions: DataFrame, support: SupportThreshold = CATEGORY_SET_SUPPORT
) -> DataFrame:
    """Mine frequent category itemsets of any size from orders using parallel FP-growth."""
    baskets = _build_baskets(
        actions, array_remove(split("order_category_ids", ","), "")
    )
    basket_count = baskets.count()
    min_baskets = support.among(basket_count)
    # FP-growth uses ceil(minSupport * count), so subtracting 0.5 yields exactly min_baskets.
    min_support = (min_baskets - 0.5) / max(basket_count, min_baskets)
    partitions = partitions_for(actions.sparkSession, basket_count)
    model = FPGrowth(
        itemsCol="items", minSupport=min_support, numPartitions=partitions
    ).fit(baskets)
    return model.freqItemsets.filter(col("freq") >= min_baskets).select(
        array_join(sort_array("items"), ",").alias("category_list"),
        size("items").cast("long").alias("set_size"),
        col("freq").alias("basket_count"),
        try_divide("freq", lit(basket_count)).alias("basket_share"),
    )

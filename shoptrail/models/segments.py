"""Segmentation of signed-in users by activity level and mix of action types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, log

from shoptrail.functions.actions import (
    is_click,
    is_order,
    is_pay,
    is_present,
    is_signed_in,
)
from shoptrail.models.scaling import standard_scores
from shoptrail.storage.scratch import materialize

SHARE_COLUMNS = ("search_share", "click_share", "order_share", "pay_share")


def _share(condition: Column) -> Column:
    return count_if(condition) / count("*")


def shopper_profiles(actions: DataFrame) -> DataFrame:
    return (
        actions.filter(is_signed_in())
        .groupBy("user_id")
        .agg(
            count("*").alias("action_count"),
            _share(is_present("search_keyword")).alias("search_share"),
            _share(is_click()).alias("click_share"),
            _share(is_order()).alias("order_share"),
            _share(is_pay()).alias("pay_share"),
        )
    )


def shopper_segments(
    actions: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return user profiles with a 1-based ``segment_no`` from k-means on standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model out of ``num_restarts``
    runs is used.
    """
    profiles = materialize(shopper_profiles(actions))
    if profiles.isEmpty():
        return profiles.withColumn("segment_no", lit(None).cast("long"))
    features = [log("action_count"), *map(col, SHARE_COLUMNS)]
    feature_vector = array_to_vector(array(*standard_scores(profiles, features)))
    vectors = profiles.withColumn("features", feature_vector)
    # The default solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, maxIter=50, tol=0.01, solver="row")
    models = [k_means.setSeed(seed).fit(vectors) for seed in range(num_restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segment_no = (col("prediction") + 1).cast("long")
    return best_model.transform(vectors).select(
        *profiles.columns, segment_no.alias("segment_no")
    )

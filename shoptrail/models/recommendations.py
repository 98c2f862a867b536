"""Product recommendations based on user category affinity and product popularity.

A product's score for a user is its number of distinct clickers, multiplied by the user's affinity
for its category relative to all users. Within a category, and across all categories that a user
never clicked, ranking by score is the same as ranking by popularity. The exact top unseen products
can therefore be read from the top of a few popularity rankings (identified by ``shelf``), which
avoids a cross join between users and the whole catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from shoptrail.analytics.actions import product_clicks, fill_null_sentinels
from shoptrail.functions.actions import clicked_category, is_signed_in
from shoptrail.operators.joins import join_skewed
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.tasks import bounded_tasks
from shoptrail.storage.scratch import materialize

_GLOBAL_SCOPE = "all"


def recommend_products(
    actions: DataFrame, k: int = 10, prior_products: float = 20
) -> DataFrame:
    """Return the top ``k`` unseen products for each signed-in user who clicked a product.

    Candidates are products that only other users clicked. A user's own category affinity outweighs
    the global prior once they have clicked ``prior_products`` products.
    """
    spark = actions.sparkSession
    clicks = fill_null_sentinels(product_clicks(actions.filter(is_signed_in())))
    with bounded_tasks(spark, clicks.count()):
        seen = materialize(clicks.select("user_id", "product_id").distinct())
        rankings = materialize(_rank_products_by_popularity(clicks, seen))
        seen_ranks = materialize(
            seen.join(rankings, "product_id").select("user_id", "shelf", "shelf_rank")
        )
        affinities = materialize(
            seen_ranks.filter(col("shelf") != _GLOBAL_SCOPE)
            .groupBy("user_id", col("shelf").alias("category_id"))
            .agg(count("*").alias("own_products"))
        )
    prior_count = prior_products * col("category_clickers") / max(seen.count(), 1)
    score = col("clickers") * (1 + coalesce("own_products", lit(0)) / prior_count)
    order_by = [desc("score"), "product_id"]
    # Each ranking yields ``k`` candidates per user, so candidates far outnumber clicks.
    with bounded_tasks(spark, seen_ranks.count() + k * affinities.count()):
        candidates = (
            _get_top_unseen_ranks(seen_ranks, k)
            .join(rankings, ["shelf", "shelf_rank"])
            .join(affinities, ["user_id", "category_id"], "left")
            .groupBy("user_id", "category_id", "product_id")
            .agg(F.max(score).alias("score"))
        )
        top_products = top_per_group(
            candidates, ["user_id"], order_by, k, "recommendation_rank"
        )
        return materialize(
            top_products.select("user_id", "recommendation_rank", "product_id")
        )


def _rank_products_by_popularity(clicks: DataFrame, seen: DataFrame) -> DataFrame:
    """Rank each product by distinct clickers, globally and within its most frequent category."""
    modal_category = min_by("category_id", struct(-col("count"), "category_id"))
    products = materialize(
        clicks.groupBy("product_id", clicked_category().alias("category_id"))
        .count()
        .groupBy("product_id")
        .agg(modal_category.alias("category_id"))
        .join(
            seen.groupBy("product_id").agg(count("*").alias("clickers")), "product_id"
        )
    )
    scoped = products.withColumn(
        "shelf", explode(array("category_id", lit(_GLOBAL_SCOPE)))
    )
    ranked = (
        Sequences.of(
            scoped.withColumn("fewer_clickers", -col("clickers")),
            ["shelf"],
            ["fewer_clickers", "product_id"],
        )
        .with_position("shelf_rank")
        .rows.drop("fewer_clickers")
    )
    totals = products.groupBy("category_id").agg(
        F.sum("clickers").alias("category_clickers")
    )
    return join_skewed(ranked, totals, "category_id")


def _get_top_unseen_ranks(seen_ranks: DataFrame, k: int) -> DataFrame:
    """Return the unseen ranks in the top ``s + k`` of each ranking where a user has seen ``s``.

    Rank generation is spread across the seen products, so no single row holds the full range.
    """
    row_num = col("place")
    ranks = when(row_num == 1, sequence(row_num, row_num + k)).otherwise(
        array(row_num + k)
    )
    return (
        Sequences.of(seen_ranks, ["user_id", "shelf"], ["shelf_rank"])
        .with_position("place")
        .rows.select("user_id", "shelf", explode(ranks).alias("shelf_rank"))
        .join(seen_ranks, ["user_id", "shelf", "shelf_rank"], "left_anti")
    )

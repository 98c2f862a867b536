"""Revenue from deduplicated payments, using the prices in effect at payment time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    max_by,
    nvl,
    nvl2,
    when,
)

from shoptrail.analytics.actions import (
    distinct_actions,
    filter_valid_time_actions,
    with_action_timestamp,
)
from shoptrail.functions.actions import is_pay, is_signed_in, parse_product_ids
from shoptrail.operators.asof import asof_join
from shoptrail.operators.joins import join_skewed
from shoptrail.operators.sequences import Sequences
from shoptrail.storage.scratch import materialize

SCORE_LEVELS = 5


def join_item_prices(
    payments: DataFrame, prices: DataFrame, *group_cols: str
) -> DataFrame:
    """As-of join paid items to prices, returning ``items`` and ``cents`` per product and timestamp.

    ``cents`` is null if there is no valid price. When several prices share a product and
    ``valid_from``, the one with the highest ``price_id`` is used.
    """
    items = materialize(
        payments.withColumn("product_id", explode(parse_product_ids("pay_product_ids")))
        .groupBy(*group_cols, "product_id", "acted_at")
        .agg(count("*").alias("items"), lit(True).alias("is_item"))
    )
    price_changes = materialize(
        prices.groupBy("product_id", col("valid_from").alias("acted_at")).agg(
            max_by("price_cents", "price_id").alias("price"),
            lit(False).alias("is_item"),
        )
    )
    # Items with a null timestamp sort before all prices, so they remain unmatched.
    priced_items = asof_join(
        items, price_changes, ["product_id"], ["acted_at", "is_item"]
    )
    cents = when(col("price") >= 0, col("price") * col("items"))
    return priced_items.select(*group_cols, "product_id", "items", cents.alias("cents"))


def revenue_by_category(
    actions: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank catalog categories by revenue, grouping unmatched products under 'unknown'."""
    payments = with_action_timestamp(distinct_actions(actions.filter(is_pay())))
    product_totals = (
        join_item_prices(payments, prices)
        .groupBy("product_id")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum(nvl2("cents", lit(0), "items")).alias("unpriced_items"),
            F.sum(nvl("cents", lit(0))).alias("revenue_cents"),
        )
    )
    catalog = products.select(
        "product_id", col("category_id").cast("string")
    ).distinct()
    category_totals = materialize(
        product_totals.join(catalog, "product_id", "left")
        .fillna({"category_id": "unknown"})
        .groupBy("category_id")
        .agg(*(F.sum(metric).alias(metric) for metric in product_totals.columns[1:]))
        .withColumn("richest_first", -col("revenue_cents"))
    )
    ranking = Sequences.of(category_totals, [], ["richest_first", "category_id"])
    return ranking.with_position("revenue_rank").rows.drop("richest_first")


def customer_value_scores(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each paying user.

    Scores are quintiles based on the share of users ranked strictly lower, so ties score the same.
    """
    payments = filter_valid_time_actions(
        distinct_actions(actions.filter(is_pay() & is_signed_in()))
    )
    payments = materialize(payments.select("user_id", "acted_at", "pay_product_ids"))
    amounts = join_item_prices(payments, prices, "user_id").select("user_id", "cents")
    user_metrics = materialize(
        payments.select("user_id", "acted_at")
        .unionByName(amounts, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("acted_at"),
            nvl(F.sum("cents"), lit(0)),
            F.max("acted_at").cast("date"),
        )
        .toDF("user_id", "pay_count", "spend_cents", "last_day")
    )
    idle_days = datediff(user_metrics.agg(F.max("last_day")).scalar(), "last_day").cast(
        "long"
    )
    scored = user_metrics.withColumn("idle_days", idle_days)
    rfm_metrics = {
        "recency": "last_day",
        "frequency": "pay_count",
        "money": "spend_cents",
    }
    for name, metric in rfm_metrics.items():
        scored = join_skewed(
            scored,
            _compute_quantile_scores(user_metrics, metric, f"{name}_score"),
            metric,
        )
    base_cols = ["user_id", "pay_count", "spend_cents", "idle_days"]
    return scored.select(*base_cols, *(f"{name}_score" for name in rfm_metrics))


def _compute_quantile_scores(
    user_metrics: DataFrame, metric: str, output_col: str
) -> DataFrame:
    """Compute a quantile score for each value of a metric from its histogram. Higher is better."""
    histogram = materialize(user_metrics.groupBy(metric).count())
    cumulative = (
        Sequences.of(histogram, [], [metric])
        .with_running_sum(col("count"), "so_far")
        .rows
    )
    return cumulative.withColumn(
        "users", histogram.agg(F.sum("count")).scalar()
    ).select(
        metric,
        expr(f"1 + {SCORE_LEVELS} * (so_far - count) div users").alias(output_col),
    )

"""Last-click attribution and payment matching for order items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, when

from shoptrail.analytics.actions import product_clicks, filter_valid_time_actions
from shoptrail.functions.actions import (
    is_order,
    is_pay,
    is_signed_in,
    mentioned_products,
)
from shoptrail.functions.times import DAY, epoch_seconds, seconds_between
from shoptrail.operators.asof import asof_join
from shoptrail.storage.scratch import materialize


def purchase_items(actions: DataFrame, buyer_col: str) -> DataFrame:
    """Explode each order and payment with a valid timestamp into one row per distinct product.

    ``buyer_col`` names the column that identifies the buyer: the user id or the session id.
    """
    return filter_valid_time_actions(actions.filter(is_order() | is_pay())).select(
        buyer_col,
        explode(array_distinct(mentioned_products())).alias("product_id"),
        "acted_at",
        "action_seq",
        is_order().alias("is_order"),
    )


def match_payments(items: DataFrame, buyer_col: str, within_seconds: int) -> DataFrame:
    """Match each order item to the buyer's next payment for that product within ``within_seconds``.

    Returns the order rows of ``purchase_items`` with ``pay_seq`` and ``seconds_to_pay``, both null
    if unmatched. Payments in the same second as the order count, and one may match many orders.
    """
    # Negate the timestamp so that a backward as-of join finds the first payment after each order.
    time_reversed = items.withColumn("countdown", -epoch_seconds(col("acted_at")))
    join_keys = [buyer_col, "product_id"]
    order_by = ["countdown", "is_order", "action_seq"]
    first_payment_per_second = materialize(
        time_reversed.filter(~col("is_order"))
        .groupBy(*join_keys, "countdown", "is_order", col("acted_at").alias("paid_at"))
        .agg(F.min("action_seq").alias("action_seq"))
    )
    payments = first_payment_per_second.withColumn("pay_seq", col("action_seq"))
    matched = asof_join(time_reversed.filter("is_order"), payments, join_keys, order_by)
    delay = seconds_between(col("acted_at"), col("paid_at"))
    return matched.select(
        *items.columns,
        *_null_unless(
            delay <= within_seconds, pay_seq=col("pay_seq"), seconds_to_pay=delay
        ),
    )


def _null_unless(condition: Column, **columns: Column) -> list[Column]:
    return [when(condition, column).alias(name) for name, column in columns.items()]


def unpaid_orders(actions: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Return order items that the user did not pay for within ``within_seconds``.

    An order is ``still_open`` if its payment deadline is after the log's latest signed-in action.
    """
    signed_in = actions.filter(is_signed_in())
    items = materialize(purchase_items(signed_in, "user_id"))
    log_end = filter_valid_time_actions(signed_in).agg(F.max("acted_at")).scalar()
    return (
        match_payments(items, "user_id", within_seconds)
        .filter(col("pay_seq").isNull())
        .select(
            col("action_seq").alias("order_seq"),
            "product_id",
            "user_id",
            col("acted_at").alias("ordered_at"),
            (seconds_between(col("acted_at"), log_end) < within_seconds).alias(
                "still_open"
            ),
        )
    )


def order_click_attribution(
    actions: DataFrame, within_seconds: int = 7 * DAY
) -> DataFrame:
    """Attribute each order item to the user's last prior click on that product, across sessions."""
    signed_in = actions.filter(is_signed_in())
    join_keys = ["user_id", "product_id"]
    order_by = ["acted_at", "action_seq"]
    clicks = filter_valid_time_actions(product_clicks(signed_in)).select(
        *join_keys,
        *order_by,
        col("acted_at").alias("clicked_at"),
        col("action_seq").alias("click_seq"),
        "page_id",
    )
    orders = purchase_items(signed_in.filter(is_order()), "user_id")
    delay = seconds_between(col("clicked_at"), col("acted_at"))
    return asof_join(orders, clicks, join_keys, order_by).select(
        col("action_seq").alias("order_seq"),
        "product_id",
        "user_id",
        *_null_unless(
            delay <= within_seconds,
            click_seq=col("click_seq"),
            click_page_id=col("page_id"),
            seconds_to_order=delay,
        ),
    )

"""Order queries: market basket analysis, click attribution and unpaid orders."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import baskets, orders
from shoptrail.plans.log_views import ACTION_VIEWS
from shoptrail.sources.tables import read_actions


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_frequent_product_pairs(read_actions(spark, data_dir))


PRODUCTS_ORDERED_TOGETHER_SQL = f"""{ACTION_VIEWS},
items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS basket_count
    FROM (SELECT DISTINCT action_seq, product_id FROM purchases WHERE action_type = 'order')
)
SELECT *,
    pair_orders * (SELECT count(DISTINCT action_seq) FROM items) / (a_orders * b_orders) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.basket_count AS a_orders, b.basket_count AS b_orders
    FROM items a JOIN items b ON a.action_seq = b.action_seq AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent category itemsets with a minimum support of 0.2% of orders."""
    return baskets.frequent_category_sets(read_actions(spark, data_dir))


FREQUENT_CATEGORY_SETS_SQL = f"""{ACTION_VIEWS},
items AS MATERIALIZED (
    SELECT DISTINCT action_seq, category_id FROM mentions
    WHERE action_type = 'order' AND category_id <> ''
),
total AS MATERIALIZED (SELECT count(DISTINCT action_seq) FROM items),
held AS (
    SELECT DISTINCT action_seq, []::VARCHAR[] AS members FROM items
    UNION ALL
    SELECT action_seq, list_append(members, category_id) FROM held JOIN items USING (action_seq)
    WHERE category_id > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, category_id) >= greatest(5, (FROM total) / 500)
)
SELECT array_to_string(members, ',') AS category_list, len(members) AS set_size,
    count(*) AS basket_count, count(*) / (FROM total) AS basket_share
FROM held WHERE len(members) > 0 GROUP BY members
"""


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ordered product to the user's last click on it within a 7-day lookback."""
    return orders.order_click_attribution(read_actions(spark, data_dir))


ORDER_CLICK_ATTRIBUTION_SQL = f"""{ACTION_VIEWS}
SELECT o.action_seq AS order_seq, o.product_id, o.user_id, c.action_seq AS click_seq,
    c.page_id AS click_page_id, date_diff('second', c.acted_at, o.acted_at) AS seconds_to_order
FROM purchases o LEFT JOIN product_clicks c
    ON c.user_id = o.user_id AND c.product_id = o.product_id
    AND c.acted_at BETWEEN o.acted_at - INTERVAL 7 DAY AND o.acted_at
    AND (c.acted_at, c.action_seq) < (o.acted_at, o.action_seq)
WHERE o.action_type = 'order' AND o.acted_at IS NOT NULL AND o.user_id <> 0
QUALIFY row_number() OVER (
    PARTITION BY o.action_seq, o.product_id ORDER BY c.acted_at DESC, c.action_seq DESC) = 1
"""


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered products that the user did not pay for within one day."""
    return orders.unpaid_orders(read_actions(spark, data_dir))


UNPAID_ORDERS_SQL = f"""{ACTION_VIEWS}
SELECT DISTINCT action_seq AS order_seq, product_id, user_id, acted_at AS ordered_at,
    (SELECT max(acted_at) FROM timed WHERE user_id <> 0) < acted_at + INTERVAL 1 DAY AS still_open
FROM purchases o
WHERE action_type = 'order' AND acted_at IS NOT NULL AND user_id <> 0 AND NOT EXISTS (
    SELECT * FROM purchases p
    WHERE p.action_type = 'pay' AND p.user_id = o.user_id AND p.product_id = o.product_id
      AND p.acted_at BETWEEN o.acted_at AND o.acted_at + INTERVAL 1 DAY
)
"""

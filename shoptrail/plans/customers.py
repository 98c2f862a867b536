"""Revenue, experiment and customer profile queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import experiments, revenue
from shoptrail.jobs.snapshots import snapshot_user_profiles
from shoptrail.plans.log_views import ACTION_VIEWS
from shoptrail.sources.tables import read_actions, read_table, table_path
from shoptrail.storage.scratch import scratch_path

_PRICED_VIEWS = f"""{ACTION_VIEWS},
priced AS (
    SELECT *, (
        SELECT CASE WHEN price_cents >= 0 THEN price_cents END FROM product_prices p
        WHERE p.product_id = purchases.product_id AND valid_from <= acted_at
        ORDER BY valid_from DESC, price_id DESC LIMIT 1) AS cents
    FROM purchases WHERE action_type = 'pay' AND action_seq IN (FROM originals)
)"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, using product prices as of the payment time."""
    prices = read_table(spark, data_dir, "product_prices")
    products = read_table(spark, data_dir, "products")
    return revenue.revenue_by_category(read_actions(spark, data_dir), prices, products)


REVENUE_BY_CATEGORY_SQL = f"""{_PRICED_VIEWS}
SELECT *, row_number() OVER (ORDER BY revenue_cents DESC, category_id) AS revenue_rank
FROM (
    SELECT coalesce(category_id::VARCHAR, 'unknown') AS category_id, count(*) AS item_count,
        count(*) - count(cents) AS unpriced_items, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM priced LEFT JOIN (SELECT DISTINCT product_id, category_id FROM products) USING (product_id)
    GROUP BY 1
)
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each paying user."""
    prices = read_table(spark, data_dir, "product_prices")
    return revenue.customer_value_scores(read_actions(spark, data_dir), prices)


CUSTOMER_VALUE_SCORES_SQL = f"""{_PRICED_VIEWS},
pays AS (
    FROM timed WHERE action_type = 'pay' AND user_id <> 0 AND action_seq IN (FROM originals)
),
payers AS (
    SELECT user_id, count(*) AS pay_count, coalesce(sum(cents), 0)::BIGINT AS spend_cents,
        (SELECT max(acted_at) FROM pays)::DATE - max(acted_at)::DATE AS idle_days
    FROM pays LEFT JOIN (SELECT action_seq, sum(cents) AS cents FROM priced GROUP BY 1)
        USING (action_seq)
    GROUP BY user_id
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY idle_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY pay_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER () AS money_score
FROM payers
"""


def experiment_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page conversion rate and lift, with a confidence interval, per A/B test variant."""
    assignments = read_table(spark, data_dir, "experiment_assignments")
    return experiments.compute_conversion_lift(
        read_actions(spark, data_dir), assignments
    )


EXPERIMENT_CONVERSION_LIFT_SQL = f"""{ACTION_VIEWS},
members AS (
    SELECT experiment_id, session_id, min(variant) AS variant FROM experiment_assignments
    GROUP BY ALL HAVING count(DISTINCT variant) = 1
),
units AS (
    SELECT experiment_id, variant, from_page, count(*) AS x,
        count(*) FILTER (to_page = from_page + 1) AS y,
        sum(y) OVER cell / sum(x) OVER cell AS r
    FROM moves JOIN members USING (session_id) WHERE from_page BETWEEN 1 AND 5
    GROUP BY experiment_id, variant, from_page, session_id
    WINDOW cell AS (PARTITION BY experiment_id, variant, from_page)
),
cells AS (
    SELECT experiment_id, variant, from_page, r, count(*) AS n, sum(x) AS views, sum(y) AS hops,
        n / nullif(n - 1, 0) * sum((y - r * x) ** 2) / views ** 2 AS spread
    FROM units GROUP BY 1, 2, 3, 4
)
SELECT experiment_id, own.variant, from_page, from_page + 1 AS to_page, own.n AS session_count,
    own.views::BIGINT AS view_count, own.hops::BIGINT AS hop_count, own.r AS conversion_rate,
    CASE WHEN own.variant <> 'control' THEN own.r - base.r END AS lift,
    lift - 1.96 * sqrt(own.spread + base.spread) AS lift_low,
    lift + 1.96 * sqrt(own.spread + base.spread) AS lift_high
FROM cells own
LEFT JOIN (FROM cells WHERE variant = 'control') base USING (experiment_id, from_page)
"""


def user_profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each signed-in user's profile every Monday, using only data received by then."""
    actions_path = table_path(data_dir, "visit_actions")
    return snapshot_user_profiles(spark, actions_path, scratch_path(spark, "output"))


USER_PROFILE_SNAPSHOTS_SQL = f"""{ACTION_VIEWS},
own AS (FROM timed WHERE user_id <> 0),
mondays AS (SELECT DISTINCT date_trunc('week', received_at)::DATE + 7 AS snapshot_day FROM own),
known AS (FROM mondays JOIN own ON greatest(received_at, acted_at) < snapshot_day),
recent AS (FROM known WHERE acted_at >= snapshot_day - 28),
streaks AS (
    SELECT snapshot_day, user_id, min(acted_at) AS began, max(acted_at) AS ended,
        count(DISTINCT acted_at::DATE) AS day_count
    FROM (
        SELECT *, acted_at::DATE - dense_rank() OVER (
            PARTITION BY snapshot_day, user_id ORDER BY acted_at::DATE)::INTEGER AS streak
        FROM known)
    GROUP BY snapshot_day, user_id, streak
),
lifetimes AS (
    SELECT snapshot_day, user_id, min(began) AS first_seen, max(ended) AS last_seen,
        sum(day_count)::BIGINT AS active_days, max(day_count) AS longest_streak
    FROM streaks GROUP BY ALL
),
lately AS (
    SELECT snapshot_day, user_id, count(DISTINCT session_id) AS sessions,
        count(*) FILTER (click_category_id <> -1) AS click_rows,
        first(click_category_id ORDER BY in_category DESC, click_category_id)
            FILTER (click_category_id <> -1) AS top_category_id,
        first(city_id ORDER BY in_city DESC, city_id) AS home_city_id
    FROM (
        SELECT *, count(*) OVER (PARTITION BY snapshot_day, user_id, city_id) AS in_city,
            count(*) OVER (PARTITION BY snapshot_day, user_id, click_category_id) AS in_category
        FROM recent)
    GROUP BY ALL
)
SELECT lifetimes.*, coalesce(sessions, 0) AS sessions_28d, coalesce(click_rows, 0) AS clicks_28d,
    top_category_id, home_city_id
FROM lifetimes LEFT JOIN lately USING (snapshot_day, user_id)
"""

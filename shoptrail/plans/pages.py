"""Page-level queries (one row per page): traffic, dwell time and site graph metrics."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import page_usage, site_graph
from shoptrail.plans.log_views import ACTION_VIEWS, SESSION_WINDOW
from shoptrail.sources.tables import read_actions


def page_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views, sessions, entries, exits and bounces per page."""
    return page_usage.page_traffic_summary(read_actions(spark, data_dir))


PAGE_TRAFFIC_SUMMARY_SQL = f"""{ACTION_VIEWS}
SELECT page_id, count(*) AS view_count, count(DISTINCT session_id) AS session_count,
    count(*) FILTER (place = 1) AS entry_count,
    count(*) FILTER (to_page IS NULL) AS exit_count,
    count(*) FILTER (place = 1 AND to_page IS NULL) AS bounce_count,
    exit_count / view_count AS exit_rate, bounce_count / nullif(entry_count, 0) AS bounce_rate
FROM moves GROUP BY page_id
"""


def page_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and p90 dwell time per page."""
    return page_usage.page_dwell_times(read_actions(spark, data_dir))


PAGE_DWELL_TIMES_SQL = f"""{ACTION_VIEWS},
stays AS (
    SELECT page_id, date_diff('second', acted_at, lead(acted_at) OVER {SESSION_WINDOW}) AS stay
    FROM timed
)
SELECT page_id, count(*) AS stay_count, avg(stay) AS mean_seconds,
    list(stay ORDER BY stay)[(count(*) + 1) // 2] AS median_seconds,
    list(stay ORDER BY stay)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM stays WHERE stay <= 1800 GROUP BY page_id
"""


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session conversion to orders and payments by landing page."""
    return page_usage.landing_page_conversion(read_actions(spark, data_dir))


LANDING_PAGE_CONVERSION_SQL = f"""{ACTION_VIEWS},
outcomes AS (
    SELECT arg_min(page_id, place) AS entry_page,
        bool_or(action_type = 'order') AS ordered, bool_or(action_type = 'pay') AS paid
    FROM moves GROUP BY session_id
)
SELECT entry_page, count(*) AS session_count, count(*) FILTER (ordered) AS ordering_sessions,
    count(*) FILTER (paid) AS paying_sessions, ordering_sessions / session_count AS order_rate,
    (2 * ordering_sessions + 1.96 ** 2
        - 1.96 * sqrt(1.96 ** 2 + 4 * ordering_sessions * (1 - order_rate)))
        / (2 * (session_count + 1.96 ** 2)) AS order_rate_floor
FROM outcomes GROUP BY entry_page
"""


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching an order within 20 actions from each page."""
    return site_graph.compute_page_order_probability(read_actions(spark, data_dir))


PAGE_ORDER_PROBABILITY_SQL = f"""{ACTION_VIEWS},
visited AS MATERIALIZED (
    SELECT page_id, count(*) AS view_count, count(*) FILTER (action_type = 'order') AS order_count
    FROM typed GROUP BY page_id
),
onward AS MATERIALIZED (
    SELECT from_page, to_page, count(*) FILTER (action_type IS DISTINCT FROM 'order') AS move_count
    FROM moves GROUP BY ALL
),
chances AS (
    SELECT 0 AS step, page_id, 0::DOUBLE AS p FROM visited
    UNION ALL
    SELECT step + 1, v.page_id,
        (order_count + sum(if(to_page IS NULL, 0, move_count * p))) / view_count
    FROM chances c
    JOIN onward ON coalesce(to_page, from_page) = c.page_id
    JOIN visited v ON v.page_id = from_page
    WHERE step < 20 GROUP BY step, v.page_id, order_count, view_count
)
SELECT visited.*, p AS order_probability FROM visited JOIN chances USING (page_id) WHERE step = 20
"""


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the start page over frequently used links."""
    return site_graph.compute_page_click_depth(read_actions(spark, data_dir))


PAGE_CLICK_DEPTH_SQL = f"""{ACTION_VIEWS},
links AS MATERIALIZED (SELECT * FROM rates WHERE 20 * hop_count >= view_count),
reached(page_id, link_depth, via_page) USING KEY (page_id) AS (
    SELECT DISTINCT page_id, 0::BIGINT, NULL::BIGINT FROM actions WHERE page_id = 1
    UNION ALL
    SELECT to_page, min(link_depth) + 1, min(from_page)
    FROM reached JOIN links ON from_page = page_id
    WHERE to_page NOT IN (SELECT page_id FROM recurring.reached) GROUP BY to_page
)
SELECT * FROM (SELECT DISTINCT page_id FROM actions) LEFT JOIN reached USING (page_id)
"""

"""Queries for page hops (page-to-page transitions) and conversion rates."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import page_flow
from shoptrail.analytics.page_flow import DEFAULT_PATH
from shoptrail.plans.log_views import ACTION_VIEWS, SESSION_WINDOW, IS_PATH_STEP
from shoptrail.sources.tables import read_actions, read_table


def page_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page hop for each pair of consecutive actions in a session."""
    return page_flow.build_page_hops(read_actions(spark, data_dir))


PAGE_HOPS_SQL = f"""{ACTION_VIEWS}
SELECT action_seq, session_id, place AS hop_no, from_page, to_page
FROM moves WHERE to_page IS NOT NULL
"""


def hops_on_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hops that match a step of the default path (pages 1 to 6)."""
    return page_flow.filter_path_hops(page_hops(spark, data_dir), DEFAULT_PATH)


HOPS_ON_PATH_SQL = f"SELECT * FROM ({PAGE_HOPS_SQL}) WHERE {IS_PATH_STEP}"


def hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops between each pair of pages."""
    return page_flow.count_hops(
        page_flow.build_page_transitions(read_actions(spark, data_dir))
    )


HOP_COUNTS_SQL = f"{ACTION_VIEWS} SELECT from_page, to_page, hop_count FROM rates"


def path_page_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions on the default path's pages, whose counts are the rate denominators."""
    return page_flow.filter_path_page_actions(
        read_actions(spark, data_dir), DEFAULT_PATH
    )


PATH_PAGE_ACTIONS_SQL = (
    "SELECT * FROM visit_actions WHERE page_id IN (1, 2, 3, 4, 5, 6)"
)


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions on each page."""
    return page_flow.page_view_counts(read_actions(spark, data_dir))


PAGE_VIEW_COUNTS_SQL = (
    "SELECT page_id, count(*) AS view_count FROM visit_actions GROUP BY page_id"
)


def attach_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count and source page view count for each step of the default path."""
    return page_flow.count_path_steps(read_actions(spark, data_dir), DEFAULT_PATH)


ATTACH_PAGE_VIEWS_SQL = f"""{ACTION_VIEWS}
SELECT from_page, to_page, hop_count, view_count FROM rates WHERE {IS_PATH_STEP}
"""


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step conversion rates for the default path from the typed action table."""
    return page_flow.page_conversion(read_actions(spark, data_dir))


CONVERSION_RATES_SQL = f"{ACTION_VIEWS} SELECT * FROM rates WHERE {IS_PATH_STEP}"


def page_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rates between all pairs of pages."""
    return page_flow.page_transition_rates(read_actions(spark, data_dir))


PAGE_TRANSITION_RATES_SQL = f"{ACTION_VIEWS} SELECT * FROM rates"


def multi_path_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step conversion rates for every path in the page_paths table."""
    return page_flow.multi_path_conversion(
        read_actions(spark, data_dir), read_table(spark, data_dir, "page_paths")
    )


MULTI_PATH_CONVERSION_SQL = f"""{ACTION_VIEWS},
steps AS (
    SELECT path_id, step_no, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY path_id ORDER BY step_no) AS to_page
    FROM page_paths
)
SELECT * FROM steps JOIN rates USING (from_page, to_page)
"""


def daily_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily conversion rates for the default path to show when a step's rate fell."""
    return page_flow.page_conversion(read_actions(spark, data_dir), per=["action_date"])


DAILY_PAGE_CONVERSION_SQL = f"""{ACTION_VIEWS}
SELECT *, hop_count / view_count AS conversion_rate
FROM (SELECT action_date, from_page, to_page, count(*) AS hop_count FROM moves GROUP BY ALL)
JOIN (SELECT action_date, from_page, count(*) AS view_count FROM moves GROUP BY ALL)
    USING (action_date, from_page)
WHERE {IS_PATH_STEP}
"""


def top_category_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default path conversion rates for the sessions that clicked each top category."""
    return page_flow.top_category_page_conversion(read_actions(spark, data_dir))


TOP_CATEGORY_PAGE_CONVERSION_SQL = f"""{ACTION_VIEWS},
audience AS (
    SELECT category_id, from_page, to_page
    FROM league JOIN session_ranks USING (category_id) JOIN moves USING (session_id)
    WHERE category_rank <= 10
)
SELECT *, hop_count / view_count AS conversion_rate
FROM (SELECT category_id, from_page, to_page, count(*) AS hop_count FROM audience GROUP BY ALL)
JOIN (SELECT category_id, from_page, count(*) AS view_count FROM audience GROUP BY ALL)
    USING (category_id, from_page)
WHERE {IS_PATH_STEP}
"""


def path_drop_off_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top drop-off destinations for each step of the default path."""
    return page_flow.find_path_drop_offs(read_actions(spark, data_dir))


PATH_DROP_OFF_PAGES_SQL = f"""{ACTION_VIEWS},
drops AS (
    SELECT from_page, coalesce(to_page::VARCHAR, 'exit') AS destination, count(*) AS drop_count
    FROM moves WHERE from_page BETWEEN 1 AND 5 AND NOT {IS_PATH_STEP} GROUP BY ALL
)
SELECT *, drop_count / sum(drop_count) OVER (PARTITION BY from_page) AS drop_share,
    row_number() OVER (
        PARTITION BY from_page ORDER BY drop_count DESC, destination) AS destination_rank
FROM drops QUALIFY destination_rank <= 5
"""


def conversion_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a default path step converted significantly below its prior 7-day rate."""
    return page_flow.conversion_drop_alerts(read_actions(spark, data_dir))


CONVERSION_DROP_ALERTS_SQL = f"""{ACTION_VIEWS},
daily AS (
    SELECT acted_at::DATE AS action_day, page_id, count(*) AS views,
        count(*) FILTER (next_page = page_id + 1) AS hops
    FROM (SELECT *, lead(page_id) OVER {SESSION_WINDOW} AS next_page FROM timed)
    WHERE page_id BETWEEN 1 AND 5 GROUP BY ALL
),
compared AS (
    SELECT d.action_day, d.page_id AS from_page, d.page_id + 1 AS to_page,
        d.hops / d.views AS conversion_rate, sum(p.hops) / sum(p.views) AS prior_rate,
        (d.hops + sum(p.hops)) / (d.views + sum(p.views)) AS pooled,
        sqrt(pooled * (1 - pooled) * (1 / d.views + 1 / sum(p.views))) AS deviation
    FROM daily d JOIN daily p
        ON p.page_id = d.page_id AND p.action_day BETWEEN d.action_day - 7 AND d.action_day - 1
    GROUP BY d.action_day, d.page_id, d.hops, d.views
)
SELECT * EXCLUDE (pooled, deviation),
    (conversion_rate - prior_rate) / nullif(deviation, 0) AS z_score
FROM compared WHERE z_score <= -2
"""

"""Category audience queries, based on the sessions that click each category."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import actions as action_views
from shoptrail.analytics import audiences
from shoptrail.analytics.categories import top_categories
from shoptrail.plans.log_views import ACTION_VIEWS, SESSION_WINDOW
from shoptrail.sources.tables import read_actions


def click_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every click with its category and session."""
    clicks = action_views.filter_category_clicks(read_actions(spark, data_dir))
    return clicks.select("category_id", "session_id", "action_seq")


CLICK_ACTIONS_SQL = (
    f"{ACTION_VIEWS} SELECT category_id, session_id, action_seq FROM clicks"
)


def clicks_in_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks on the ten most popular categories."""
    top_ranked = top_categories(read_actions(spark, data_dir))
    return audiences.filter_clicks_by_categories(
        click_actions(spark, data_dir), top_ranked
    )


CLICKS_IN_CATEGORIES_SQL = f"""{ACTION_VIEWS}
SELECT category_id, session_id, action_seq FROM clicks JOIN league USING (category_id)
WHERE category_rank <= 10
"""


def session_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's click count and share of clicks per category."""
    return audiences.compute_session_category_shares(read_actions(spark, data_dir))


SESSION_CLICK_COUNTS_SQL = f"""{ACTION_VIEWS}
SELECT category_id, session_id, click_count,
    click_count / sum(click_count) OVER (PARTITION BY session_id) AS session_share
FROM session_ranks
"""


def rank_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions by click count for each category."""
    return audiences.rank_sessions(
        audiences.session_click_counts(click_actions(spark, data_dir))
    )


RANK_SESSIONS_SQL = (
    f"{ACTION_VIEWS} SELECT * FROM session_ranks WHERE session_rank <= 10"
)


def nest_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clicked category, listing its ten most active sessions."""
    return audiences.summarize_category_audiences(read_actions(spark, data_dir))


NEST_TOP_SESSIONS_SQL = f"""{ACTION_VIEWS}
SELECT category_id, count(*) AS session_count,
    string_agg('(' || session_id || ',' || click_count || ')', ', ' ORDER BY session_rank)
        FILTER (session_rank <= 10) AS top_sessions,
    (sum(click_count) FILTER (session_rank <= 10))::BIGINT AS top_click_count
FROM session_ranks GROUP BY category_id
"""


def category_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories that visitors most often switch to from each category."""
    return audiences.category_switches(read_actions(spark, data_dir))


CATEGORY_SWITCHES_SQL = f"""{ACTION_VIEWS},
followed AS (
    SELECT category_id, lead(category_id) OVER {SESSION_WINDOW} AS next_category_id,
        count(*) OVER (PARTITION BY category_id) AS click_count
    FROM clicks
)
SELECT category_id, next_category_id, count(*) AS switch_count,
    count(*) / click_count AS switch_rate,
    row_number() OVER (
        PARTITION BY category_id ORDER BY switch_count DESC, next_category_id) AS switch_rank
FROM followed WHERE category_id <> next_category_id
GROUP BY category_id, next_category_id, click_count QUALIFY switch_rank <= 5
"""

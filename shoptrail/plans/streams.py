"""Queries that replay the full log through each streaming job and return its final output.

The log is replayed in several batches, and the job restarts from its checkpoint for each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from shoptrail.functions.actions import is_click
from shoptrail.plans.log_views import (
    ACTION_VIEWS,
    COUNT_AGGREGATES,
    IS_PATH_STEP,
    LINE_VIEWS,
)
from shoptrail.sources.archive import arrival_batches, file_deliveries
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.storage.action_tables import ACTIONS
from shoptrail.storage.batches import BatchStore
from shoptrail.storage.scratch import scratch_path, scratch_scope
from shoptrail.streaming import conversion, hourly, ingest, leaderboards, sessions
from shoptrail.streaming.replay import StartJob, replay_actions, replay_lines


def _replay_stream(spark: SparkSession, data_dir: str, start: StartJob) -> BatchStore:
    output_dir = scratch_path(spark, "output")
    batches = arrival_batches(read_actions(spark, data_dir))
    with scratch_scope(spark):
        replay_actions(batches, scratch_path(spark, "inbox"), start, output_dir)
    return BatchStore(spark, output_dir)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log files into the action table and return daily summary counts."""
    output_dir = scratch_path(spark, "output")
    batches = file_deliveries(read_table(spark, data_dir, "action_lines"))
    with scratch_scope(spark):
        replay_lines(
            batches, scratch_path(spark, "inbox"), ingest.start_log_ingest, output_dir
        )
    return (
        BatchStore(spark, output_dir)
        .read(ACTIONS)
        .groupBy("action_date")
        .agg(
            count("*").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
            count_if(is_click()).alias("click_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )


STREAM_LOG_INGEST_SQL = f"""{LINE_VIEWS}
SELECT action_date, count(*) AS action_count, count(DISTINCT session_id) AS session_count,
    count(*) FILTER (click_category_id <> -1) AS click_count,
    count(DISTINCT file_name) AS file_count
FROM parsed GROUP BY action_date
"""


def stream_dedupe_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate actions resent by clients."""
    return _replay_stream(spark, data_dir, ingest.start_dedupe_actions).read(
        ingest.DISTINCT_ACTIONS
    )


STREAM_DEDUPE_ACTIONS_SQL = """
SELECT DISTINCT action_date, user_id, session_id, page_id, action_time,
    coalesce(search_keyword, 'null') AS search_keyword,
    coalesce(click_category_id, -1) AS click_category_id,
    coalesce(click_product_id, -1) AS click_product_id,
    coalesce(order_category_ids, 'null') AS order_category_ids,
    coalesce(order_product_ids, 'null') AS order_product_ids,
    coalesce(pay_category_ids, 'null') AS pay_category_ids,
    coalesce(pay_product_ids, 'null') AS pay_product_ids, city_id
FROM visit_actions
"""


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final leaderboard of the ten most popular categories."""
    store = _replay_stream(spark, data_dir, leaderboards.start_top_categories)
    return store.read(leaderboards.TOP_CATEGORIES)


STREAM_TOP_CATEGORIES_SQL = (
    f"{ACTION_VIEWS} SELECT * FROM league WHERE category_rank <= 10"
)


def stream_top_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ranking of the most active sessions in each of the top ten categories."""
    store = _replay_stream(spark, data_dir, leaderboards.start_top_category_sessions)
    return store.read(leaderboards.TOP_CATEGORY_SESSIONS)


STREAM_TOP_CATEGORY_SESSIONS_SQL = f"""{ACTION_VIEWS}
SELECT session_ranks.* FROM session_ranks JOIN league USING (category_id)
WHERE category_rank <= 10 AND session_rank <= 10
"""


def stream_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked products per one-hour window, sliding every 15 minutes."""
    return _replay_stream(spark, data_dir, leaderboards.start_hot_products).read(
        leaderboards.HOT_PRODUCTS
    )


STREAM_HOT_PRODUCTS_SQL = f"""{ACTION_VIEWS},
windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, acted_at) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start, product_id
    FROM product_clicks WHERE acted_at IS NOT NULL
)
SELECT *, row_number() OVER (
    PARTITION BY window_start ORDER BY click_count DESC, product_id) AS product_rank
FROM (SELECT window_start, product_id, count(*) AS click_count FROM windows GROUP BY ALL)
QUALIFY product_rank <= 3
"""


def stream_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final conversion rates for pages 1 to 6, with late actions in event-time order."""
    store = _replay_stream(spark, data_dir, conversion.start_page_conversion)
    return store.read(conversion.CONVERSION_RATES)


STREAM_PAGE_CONVERSION_SQL = f"{ACTION_VIEWS} SELECT * FROM rates WHERE {IS_PATH_STEP}"


def stream_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts per category, excluding rows that arrived over two hours late."""
    return _replay_stream(spark, data_dir, hourly.start_hourly_category_counts).read(
        hourly.HOURLY_COUNTS
    )


STREAM_HOURLY_CATEGORY_COUNTS_SQL = f"""{ACTION_VIEWS}
SELECT date_trunc('hour', acted_at) AS window_start, category_id, {COUNT_AGGREGATES}
FROM mentions WHERE received_at <= acted_at + INTERVAL 2 HOUR GROUP BY ALL
"""


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session windows per session ID, using a 30-minute inactivity gap."""
    return _replay_stream(spark, data_dir, sessions.start_session_windows).read(
        sessions.SESSION_WINDOWS
    )


STREAM_SESSION_WINDOWS_SQL = f"""{ACTION_VIEWS},
pauses AS (
    SELECT *, acted_at - lag(acted_at) OVER (PARTITION BY session_id ORDER BY acted_at) AS pause
    FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY session_id ORDER BY acted_at) AS stretch_no
    FROM pauses
)
SELECT session_id, min(acted_at) AS started_at, max(acted_at) AS ended_at,
    count(*) AS action_count, count(*) FILTER (action_type = 'click') AS click_count
FROM numbered GROUP BY session_id, stretch_no
"""


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ordered product to its first payment in the same session within one hour."""
    store = _replay_stream(spark, data_dir, sessions.start_order_payment_match)
    return store.read(sessions.PAYMENT_MATCHES).drop("ordered_at")


STREAM_ORDER_PAYMENT_MATCH_SQL = f"""{ACTION_VIEWS}
SELECT o.action_seq AS order_seq, product_id, session_id, p.action_seq AS pay_seq,
    date_diff('second', o.acted_at, p.acted_at) AS seconds_to_pay
FROM purchases o JOIN purchases p USING (session_id, product_id)
WHERE o.action_type = 'order' AND p.action_type = 'pay' AND seconds_to_pay BETWEEN 0 AND 3600
QUALIFY row_number() OVER (PARTITION BY order_seq, product_id ORDER BY p.acted_at, pay_seq) = 1
"""


def stream_click_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per session and hour with at least 15 clicks within one minute."""
    return _replay_stream(spark, data_dir, sessions.start_click_burst_alerts).read(
        sessions.BURST_ALERTS
    )


STREAM_CLICK_BURST_ALERTS_SQL = f"""{ACTION_VIEWS},
loads AS (
    SELECT session_id, acted_at, count(*) OVER (PARTITION BY session_id ORDER BY acted_at
        RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW) AS recent_clicks
    FROM clicks WHERE acted_at IS NOT NULL
)
SELECT session_id, date_trunc('hour', acted_at) AS window_start, min(acted_at) AS alert_at,
    max(recent_clicks) AS peak_clicks
FROM loads WHERE recent_clicks >= 15 GROUP BY ALL
"""

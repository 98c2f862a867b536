"""User journey queries: funnels over predefined steps and navigation paths mined from the log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import funnels, routes
from shoptrail.plans.log_views import ACTION_VIEWS, SESSION_WINDOW
from shoptrail.sources.tables import read_actions, read_table


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each stage of the click, order, payment funnel per category."""
    return funnels.category_purchase_funnel(read_actions(spark, data_dir))


CATEGORY_PURCHASE_FUNNEL_SQL = f"""{ACTION_VIEWS},
steps AS (
    SELECT session_id, category_id, action_type, rank() OVER {SESSION_WINDOW} AS place FROM mentions
),
clicked AS (SELECT * FROM steps WHERE action_type = 'click'),
ordered AS (
    SELECT * FROM steps s SEMI JOIN clicked c
        ON (c.session_id, c.category_id) = (s.session_id, s.category_id) AND c.place < s.place
    WHERE action_type = 'order'
),
paid AS (
    SELECT * FROM steps s SEMI JOIN ordered o
        ON (o.session_id, o.category_id) = (s.session_id, s.category_id) AND o.place < s.place
    WHERE action_type = 'pay'
)
SELECT category_id,
    count(DISTINCT session_id) AS click_sessions,
    count(DISTINCT session_id) FILTER (action_type = 'order') AS order_sessions,
    count(DISTINCT session_id) FILTER (action_type = 'pay') AS pay_sessions,
    pay_sessions / click_sessions AS pay_rate
FROM (FROM clicked UNION ALL FROM ordered UNION ALL FROM paid) GROUP BY category_id
"""

_PATH_STEPS_CTE = """steps AS (
    SELECT *, row_number() OVER (PARTITION BY path_id ORDER BY step_no) AS depth FROM page_paths
),
stops AS MATERIALIZED (SELECT session_id, place, page_id FROM moves)"""


def ordered_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each step of each tracked path in order, allowing gaps."""
    return funnels.ordered_page_funnel(
        read_actions(spark, data_dir), read_table(spark, data_dir, "page_paths")
    )


ORDERED_PAGE_FUNNEL_SQL = f"""{ACTION_VIEWS}, {_PATH_STEPS_CTE},
reached AS (
    SELECT path_id, depth, session_id, min(place) AS place
    FROM steps JOIN stops USING (page_id) WHERE depth = 1 GROUP BY ALL
    UNION ALL
    SELECT s.path_id, s.depth, r.session_id, min(m.place)
    FROM reached r JOIN steps s ON s.path_id = r.path_id AND s.depth = r.depth + 1
    JOIN stops m ON m.session_id = r.session_id AND m.page_id = s.page_id AND m.place > r.place
    GROUP BY ALL
)
SELECT *, session_count / nullif(
    first(session_count) OVER (PARTITION BY path_id ORDER BY step_no), 0) AS reach_rate
FROM (SELECT path_id, step_no, page_id, count(session_id) AS session_count
      FROM steps LEFT JOIN reached USING (path_id, depth) GROUP BY ALL)
"""


def direct_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tracked path is followed from its start to each step without gaps."""
    return funnels.direct_page_funnel(
        read_actions(spark, data_dir), read_table(spark, data_dir, "page_paths")
    )


DIRECT_PAGE_FUNNEL_SQL = f"""{ACTION_VIEWS}, {_PATH_STEPS_CTE},
runs AS (
    SELECT path_id, depth, session_id, place FROM steps JOIN stops USING (page_id) WHERE depth = 1
    UNION ALL
    SELECT s.path_id, s.depth, r.session_id, m.place
    FROM runs r JOIN steps s ON s.path_id = r.path_id AND s.depth = r.depth + 1
    JOIN stops m ON m.session_id = r.session_id AND m.page_id = s.page_id AND m.place = r.place + 1
)
SELECT path_id, step_no, page_id, count(session_id) AS run_count,
    count(DISTINCT session_id) AS session_count
FROM steps LEFT JOIN runs USING (path_id, depth) GROUP BY ALL
"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's full page sequence in chunks of up to 10,000 pages."""
    return routes.session_paths(read_actions(spark, data_dir))


SESSION_PATHS_SQL = f"""{ACTION_VIEWS}
SELECT session_id, (place - 1) // 10000 + 1 AS piece_no, count(*) AS page_count,
    string_agg(page_id, ',' ORDER BY place) AS page_list
FROM moves GROUP BY ALL
"""


def top_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent sequences of consecutive pages for each length from 3 to 5."""
    return routes.top_page_sequences(read_actions(spark, data_dir))


TOP_PAGE_SEQUENCES_SQL = f"""{ACTION_VIEWS},
ahead AS (
    SELECT session_id, list(page_id) OVER (
        PARTITION BY session_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS visited
    FROM moves
),
routes AS (
    SELECT page_count, array_to_string(visited[1:page_count], ',') AS page_list,
        count(*) AS occurrence_count, count(DISTINCT session_id) AS session_count
    FROM (SELECT *, unnest(range(3, len(visited) + 1)) AS page_count FROM ahead) GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY page_count ORDER BY occurrence_count DESC, page_list) AS route_rank
FROM routes QUALIFY route_rank <= 20
"""


def frequent_page_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequential page patterns that occur in at least 2% of sessions, allowing gaps."""
    return routes.find_frequent_page_patterns(read_actions(spark, data_dir))


FREQUENT_PAGE_PATTERNS_SQL = f"""{ACTION_VIEWS},
stops AS MATERIALIZED (SELECT session_id, place, page_id FROM moves),
total AS MATERIALIZED (SELECT count(DISTINCT session_id) FROM actions),
held AS (
    SELECT session_id, [page_id] AS pattern, min(place) AS place FROM stops GROUP BY ALL
    UNION ALL
    SELECT * FROM (
        SELECT h.session_id, list_append(pattern, page_id) AS longer, min(m.place)
        FROM held h JOIN stops m ON m.session_id = h.session_id AND m.place > h.place
        WHERE len(pattern) < 6 GROUP BY ALL
    )
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, (FROM total) / 50)
)
SELECT array_to_string(pattern, ',') AS page_list, len(pattern) AS page_count,
    count(*) AS session_count, count(*) / (FROM total) AS session_share
FROM held WHERE len(pattern) > 1 GROUP BY pattern
"""

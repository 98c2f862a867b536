"""Session, user and search analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import search, sessions, users
from shoptrail.jobs.extracts import export_session_sample
from shoptrail.plans.log_views import ACTION_VIEWS, SESSION_WINDOW
from shoptrail.sources.tables import read_actions, table_path
from shoptrail.storage.scratch import scratch_path


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its action counts, entry and exit pages, and duration."""
    return sessions.session_summary(read_actions(spark, data_dir))


SESSION_SUMMARY_SQL = f"""{ACTION_VIEWS}
SELECT session_id, count(*) AS action_count, count(DISTINCT nullif(user_id, 0)) AS user_count,
    count(*) FILTER (action_type = 'click') AS click_rows,
    count(*) FILTER (action_type = 'order') AS order_rows,
    count(*) FILTER (action_type = 'pay') AS pay_rows,
    arg_min(page_id, place) AS entry_page, arg_max(page_id, place) AS exit_page,
    min(acted_at) AS started_at,
    date_diff('second', min(acted_at), max(acted_at)) AS duration_seconds
FROM moves GROUP BY session_id
"""


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, and sessions with an order, per action-count and duration bucket."""
    return sessions.session_length_distribution(read_actions(spark, data_dir))


SESSION_LENGTH_DISTRIBUTION_SQL = f"""{ACTION_VIEWS},
measures AS (
    SELECT unnest(['actions', 'seconds']) AS measure_name,
        unnest([count(*), date_diff('second', min(acted_at), max(acted_at))]) AS amount,
        bool_or(action_type = 'order') AS has_order
    FROM timed GROUP BY session_id
)
SELECT measure_name,
    CASE WHEN amount = 0 THEN 0 ELSE pow(2, floor(log2(amount)))::BIGINT END AS band_floor,
    count(*) AS session_count,
    count(*) / (SELECT count(DISTINCT session_id) FROM timed) AS session_share,
    count(*) FILTER (has_order) AS ordering_sessions
FROM measures GROUP BY measure_name, band_floor
"""


def stratified_session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 5% sample of each day's sessions and export it with its actions."""
    actions_path = table_path(data_dir, "visit_actions")
    return export_session_sample(spark, actions_path, scratch_path(spark, "sample"))


def user_visits_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each signed-in user's actions into visits, splitting at gaps over 30 minutes."""
    return users.user_visits(read_actions(spark, data_dir))


USER_VISITS_BY_GAP_SQL = f"""{ACTION_VIEWS},
pauses AS (
    SELECT *, date_diff('second',
        lag(acted_at) OVER (PARTITION BY user_id ORDER BY acted_at), acted_at) AS pause
    FROM timed WHERE user_id <> 0
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800)
        OVER (PARTITION BY user_id ORDER BY acted_at) AS visit_no
    FROM pauses
)
SELECT user_id, visit_no, min(acted_at) AS started_at, max(acted_at) AS ended_at,
    count(*) AS action_count, count(DISTINCT session_id) AS session_count,
    max(pause) FILTER (pause > 1800) AS seconds_since_previous
FROM numbered GROUP BY ALL
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort of new users in each later week."""
    return users.weekly_retention(read_actions(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""{ACTION_VIEWS},
active AS (
    SELECT DISTINCT user_id, date_trunc('week', acted_at)::DATE AS monday
    FROM timed WHERE user_id <> 0
),
cohorts AS (
    SELECT user_id, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_users
    FROM active GROUP BY user_id
)
SELECT cohort_week, (monday - cohort_week) // 7 AS weeks_later, count(*) AS active_users,
    cohort_users, count(*) / cohort_users AS retention_rate
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_week, weeks_later, cohort_users
"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared sessions, such as households."""
    return users.linked_user_groups(read_actions(spark, data_dir))


LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE
logins AS (SELECT DISTINCT session_id, user_id FROM visit_actions WHERE user_id <> 0),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM logins a JOIN logins b USING (session_id)
    WHERE trim(session_id, ' ') NOT IN ('', 'null', '00000000-0000-0000-0000-000000000000')
),
reached AS (
    SELECT user_id, user_id AS relative FROM logins
    UNION
    SELECT other, relative FROM reached JOIN links ON one = user_id WHERE relative < other
)
SELECT user_id, min(relative) AS group_id, count(*) OVER (PARTITION BY min(relative)) AS group_size
FROM reached GROUP BY user_id
"""


def category_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers who pay again on a later day, and the mean gap in days, per category."""
    return users.category_repeat_buyers(read_actions(spark, data_dir))


CATEGORY_REPEAT_BUYERS_SQL = f"""{ACTION_VIEWS},
pay_days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY category_id, user_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT category_id, user_id, acted_at::DATE AS day FROM mentions
          WHERE action_type = 'pay' AND user_id <> 0 AND acted_at IS NOT NULL)
)
SELECT category_id, count(DISTINCT user_id) AS buyer_count,
    count(DISTINCT user_id) FILTER (gap > 0) AS repeat_buyers,
    repeat_buyers / buyer_count AS repeat_rate, avg(gap) AS mean_days_between
FROM pay_days GROUP BY category_id
"""


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate and most-clicked category for each search term."""
    return search.search_click_through(read_actions(spark, data_dir))


SEARCH_CLICK_THROUGH_SQL = f"""{ACTION_VIEWS},
searches AS (SELECT session_id, place, action_seq, term FROM moves WHERE term IS NOT NULL),
credited AS (
    SELECT s.term, s.action_seq, c.click_category_id
    FROM (SELECT * FROM moves WHERE action_type = 'click') c
    ASOF JOIN searches s ON c.session_id = s.session_id AND c.place > s.place
),
favourites AS (
    SELECT term, click_category_id AS top_category_id FROM credited GROUP BY term, click_category_id
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT s.term, count(DISTINCT s.action_seq) AS search_count,
    count(DISTINCT c.action_seq) AS clicked_searches, count(c.action_seq) AS click_count,
    clicked_searches / search_count AS click_rate, top_category_id
FROM searches s LEFT JOIN credited c ON c.action_seq = s.action_seq
LEFT JOIN favourites f ON f.term = s.term
GROUP BY s.term, top_category_id
"""


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top follow-up terms after searches with no click, for use as suggestions."""
    return search.search_reformulations(read_actions(spark, data_dir))


SEARCH_REFORMULATIONS_SQL = f"""{ACTION_VIEWS},
retries AS (
    SELECT session_id, term, lead(term) OVER w AS next_term, lead(action_type, 2) OVER w AS outcome
    FROM typed WHERE term IS NOT NULL OR action_type = 'click' WINDOW w AS {SESSION_WINDOW}
    QUALIFY term <> next_term AND lead(action_type) OVER w IS DISTINCT FROM 'click'
)
SELECT term, next_term, count(DISTINCT session_id) AS session_count,
    count(DISTINCT session_id) FILTER (outcome = 'click') AS rescued_sessions,
    row_number() OVER (PARTITION BY term
        ORDER BY session_count DESC, rescued_sessions DESC, next_term) AS retry_rank
FROM retries GROUP BY term, next_term QUALIFY retry_rank <= 3
"""

"""Category popularity queries: overall, over time and by location."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import actions as action_views
from shoptrail.analytics import categories, places, trends
from shoptrail.jobs.daily_counts import DAILY_COUNTS, apply_batch
from shoptrail.plans.log_views import ACTION_VIEWS, COUNT_AGGREGATES, POPULARITY_ORDER
from shoptrail.schema import COUNT_COLUMNS
from shoptrail.sources.archive import arrival_batches
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.storage.batches import BatchStore
from shoptrail.storage.scratch import scratch_path


def _read_category_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.extract_category_mentions(read_actions(spark, data_dir))


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks, orders and payments, each labelled with a single action type."""
    return action_views.classify_actions(read_actions(spark, data_dir))


CLASSIFY_ACTIONS_SQL = f"""{ACTION_VIEWS}
SELECT * EXCLUDE (acted_at, term) FROM typed WHERE action_type IS NOT NULL
"""


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with one row per category mention."""
    mentions = _read_category_mentions(spark, data_dir)
    return mentions.select(
        "action_seq", "item_no", "session_id", "category_id", "action_type"
    )


EXPLODE_CATEGORIES_SQL = f"""{ACTION_VIEWS}
SELECT action_seq, item_no, session_id, category_id, action_type FROM mentions
"""


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each mention's action type as three counts that can be summed at any grain."""
    indicators = categories.encode_action_indicators(
        _read_category_mentions(spark, data_dir)
    )
    return indicators.select("action_seq", "item_no", "category_id", *COUNT_COLUMNS)


CATEGORY_INDICATORS_SQL = f"""{ACTION_VIEWS}
SELECT action_seq, item_no, category_id, {COUNT_AGGREGATES} FROM mentions GROUP BY ALL
"""


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per category and action type, in long format."""
    return categories.count_mentions_by_action_type(
        _read_category_mentions(spark, data_dir)
    )


CATEGORY_ACTION_COUNTS_SQL = f"""{ACTION_VIEWS}
SELECT category_id, action_type, count(*) AS action_count FROM mentions GROUP BY ALL
"""


def pivot_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format counts to one row per category."""
    return categories.pivot_category_counts(category_action_counts(spark, data_dir))


PIVOT_CATEGORY_COUNTS_SQL = (
    f"{ACTION_VIEWS} SELECT * EXCLUDE (category_rank) FROM league"
)


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular categories in the typed action table."""
    return categories.top_categories(read_actions(spark, data_dir))


RANK_CATEGORIES_SQL = f"{ACTION_VIEWS} SELECT * FROM league WHERE category_rank <= 10"


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full category ranking report, with names, counts, ratios and ranks."""
    return categories.build_category_ranking_report(
        read_actions(spark, data_dir), read_table(spark, data_dir, "categories")
    )


CATEGORY_COUNTS_SQL = f"""{ACTION_VIEWS}
SELECT l.category_id, category_name, click_count, order_count, pay_count,
    order_count / nullif(click_count, 0) AS orders_per_click,
    pay_count / nullif(order_count, 0) AS pays_per_order, category_rank
FROM league l LEFT JOIN categories c ON c.category_id::VARCHAR = l.category_id
"""


def category_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily counts per category and action type by upserting batches in arrival order."""
    store = BatchStore(spark, scratch_path(spark, "daily-counts"))
    for batch_no, actions in enumerate(arrival_batches(read_actions(spark, data_dir))):
        apply_batch(store, f"arrivals-{batch_no}", actions)
    return store.read(DAILY_COUNTS)


CATEGORY_COUNTS_UPSERT_SQL = f"""{ACTION_VIEWS}
SELECT action_date, category_id, action_type, count(*) AS action_count,
    max(received_at) AS last_received_at
FROM mentions GROUP BY ALL
"""


def top_categories_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories after deduplicating actions and removing bot sessions."""
    return categories.top_categories_without_robots(read_actions(spark, data_dir))


TOP_CATEGORIES_WITHOUT_ROBOTS_SQL = f"""{ACTION_VIEWS},
kept AS (SELECT * FROM mentions WHERE acted_at IS NOT NULL AND action_seq IN (FROM originals)),
robots AS (
    SELECT session_id FROM kept WHERE action_type = 'click'
    GROUP BY session_id, date_trunc('minute', acted_at) HAVING count(*) >= 15
)
SELECT *, row_number() OVER (ORDER BY {POPULARITY_ORDER}, category_id) AS category_rank
FROM (SELECT category_id, {COUNT_AGGREGATES} FROM kept WHERE session_id NOT IN (FROM robots) GROUP BY ALL)
QUALIFY category_rank <= 10
"""


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts over each category and all its descendants."""
    return categories.roll_up_category_tree(
        read_actions(spark, data_dir), read_table(spark, data_dir, "categories")
    )


CATEGORY_TREE_ROLLUP_SQL = f"""{ACTION_VIEWS},
subtrees AS (
    SELECT category_id AS root, category_id AS member FROM categories
    UNION
    SELECT root, category_id FROM subtrees JOIN categories ON parent_id = member
)
SELECT root AS category_id, count(DISTINCT member) AS subtree_size, {COUNT_AGGREGATES}
FROM subtrees LEFT JOIN mentions m ON m.category_id = member::VARCHAR
GROUP BY root
"""


def daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular categories for each day."""
    return trends.daily_top_categories(read_actions(spark, data_dir))


DAILY_TOP_CATEGORIES_SQL = f"""{ACTION_VIEWS}
SELECT *, row_number() OVER (
    PARTITION BY action_date ORDER BY {POPULARITY_ORDER}, category_id) AS category_rank
FROM (SELECT action_date, category_id, {COUNT_AGGREGATES} FROM mentions GROUP BY ALL)
QUALIFY category_rank <= 10
"""


def weekly_category_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that entered, stayed in or left each week's top ten."""
    return trends.compute_weekly_rank_changes(read_actions(spark, data_dir))


WEEKLY_CATEGORY_RANK_CHANGES_SQL = f"""{ACTION_VIEWS},
weekly AS (
    SELECT week_start, category_id, row_number() OVER (
        PARTITION BY week_start ORDER BY {POPULARITY_ORDER}, category_id) AS place
    FROM (SELECT date_trunc('week', acted_at)::DATE AS week_start, category_id, {COUNT_AGGREGATES}
          FROM mentions WHERE acted_at IS NOT NULL GROUP BY ALL)
),
compared AS (
    SELECT w.week_start, category_id,
        max(place) FILTER (r.week_start = w.week_start) AS category_rank,
        max(place) FILTER (r.week_start < w.week_start) AS previous_rank
    FROM (SELECT DISTINCT week_start FROM weekly) w
    JOIN weekly r ON r.week_start BETWEEN w.week_start - 7 AND w.week_start
    GROUP BY ALL HAVING min(place) <= 10
)
SELECT *, CASE WHEN category_rank <= 10 AND previous_rank <= 10 THEN 'stayed'
    WHEN category_rank <= 10 THEN 'entered' ELSE 'left' END AS movement
FROM compared
"""


def trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a category's clicks were at least twice its prior 7-day average."""
    return trends.trending_categories(read_actions(spark, data_dir))


TRENDING_CATEGORIES_SQL = f"""{ACTION_VIEWS},
daily AS (
    SELECT acted_at::DATE AS action_day, category_id, count(*) AS click_count
    FROM clicks WHERE acted_at IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(p.click_count), 0)::BIGINT FROM daily p
               WHERE p.category_id = d.category_id
                 AND p.action_day BETWEEN d.action_day - 7 AND d.action_day - 1) AS prior_clicks
    FROM daily d
)
SELECT *, 7 * click_count / nullif(prior_clicks, 0) AS growth FROM compared
WHERE click_count >= 10 AND 7 * click_count >= 2 * prior_clicks
  AND action_day >= (SELECT min(action_day) + 7 FROM daily)
"""


def top_categories_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular categories per city, per sales area and overall."""
    return places.top_categories_by_place(
        read_actions(spark, data_dir), read_table(spark, data_dir, "cities")
    )


TOP_CATEGORIES_BY_PLACE_SQL = f"""{ACTION_VIEWS},
placed AS (
    SELECT unnest(['city', 'area', 'all']) AS place_level,
        unnest([city_id::VARCHAR, coalesce(area, 'unknown'), 'all']) AS place,
        category_id, action_type
    FROM mentions LEFT JOIN cities USING (city_id)
)
SELECT *, row_number() OVER (
    PARTITION BY place_level, place ORDER BY {POPULARITY_ORDER}, category_id) AS category_rank
FROM (SELECT place_level, place, category_id, {COUNT_AGGREGATES} FROM placed GROUP BY ALL)
QUALIFY category_rank <= 10
"""

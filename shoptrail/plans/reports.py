"""Text reports built from the typed action table."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import reports
from shoptrail.analytics.audiences import top_category_sessions
from shoptrail.analytics.categories import top_categories
from shoptrail.analytics.page_flow import DEFAULT_PATH, page_conversion
from shoptrail.jobs import publish
from shoptrail.plans.log_views import ACTION_VIEWS, IS_PATH_STEP
from shoptrail.sources.tables import read_actions, table_path
from shoptrail.storage.scratch import scratch_path


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one report line for each of the ten most popular categories."""
    return reports.category_report(top_categories(read_actions(spark, data_dir)))


CATEGORY_REPORT_SQL = f"""{ACTION_VIEWS}
SELECT category_rank AS line_no,
    'CategoryCountInfo(' || concat_ws(',', category_id, click_count, order_count, pay_count) || ')'
        AS line_text
FROM league WHERE category_rank <= 10
"""


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one report line per top category, listing its most active sessions."""
    return reports.session_report(top_category_sessions(read_actions(spark, data_dir)))


SESSION_REPORT_SQL = f"""{ACTION_VIEWS}
SELECT row_number() OVER (ORDER BY category_rank) AS line_no,
    '(' || category_id || ',List('
        || string_agg('(' || session_id || ',' || s.click_count || ')', ', ' ORDER BY session_rank)
        || '))' AS line_text
FROM session_ranks s JOIN league USING (category_id)
WHERE category_rank <= 10 AND session_rank <= 10
GROUP BY category_id, category_rank
"""


def conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one report line for each step of the default path (pages 1 to 6)."""
    return reports.conversion_report(
        page_conversion(read_actions(spark, data_dir)), DEFAULT_PATH
    )


CONVERSION_REPORT_SQL = f"""{ACTION_VIEWS},
spelled AS (
    SELECT *, conversion_rate::VARCHAR AS plain,
        ltrim(replace(split_part(plain, 'e', 1), '.', ''), '0') AS digits,
        digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
            || 'E' || floor(log10(conversion_rate))::INTEGER AS scientific
    FROM rates WHERE {IS_PATH_STEP}
)
SELECT row_number() OVER (ORDER BY from_page) AS line_no,
    from_page || '-' || to_page || '=' || if(conversion_rate < 0.001, scientific, plain)
        AS line_text
FROM spelled
"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three reports in one restartable run and return their lines."""
    actions_path = table_path(data_dir, "visit_actions")
    return publish.publish_reports(spark, actions_path, scratch_path(spark, "reports"))


PUBLISH_REPORTS_SQL = f"""
SELECT 'categories' AS report_name, * FROM ({CATEGORY_REPORT_SQL})
UNION ALL SELECT 'sessions', * FROM ({SESSION_REPORT_SQL})
UNION ALL SELECT 'conversion', * FROM ({CONVERSION_REPORT_SQL})
"""

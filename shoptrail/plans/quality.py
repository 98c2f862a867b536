"""Data quality query for the action log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import quality
from shoptrail.plans.log_views import ACTION_VIEWS
from shoptrail.sources.tables import read_actions, read_table


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of malformed, late, duplicate, ambiguous and unmatched rows."""
    return quality.log_quality_report(
        read_actions(spark, data_dir),
        read_table(spark, data_dir, "categories"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "cities"),
    )


LOG_QUALITY_REPORT_SQL = f"""{ACTION_VIEWS}
SELECT received_at::DATE AS received_day, count(*) AS row_count,
    count(*) FILTER (acted_at IS NULL) AS bad_time,
    count(acted_at) FILTER (action_date <> action_time[1:10]) AS wrong_date,
    count(*) FILTER (received_at > acted_at + INTERVAL 1 HOUR) AS late_rows,
    count(*) FILTER (list_count([nullif(click_category_id, -1)::VARCHAR,
        nullif(order_category_ids, 'null'), nullif(pay_category_ids, 'null')]) > 1)
        AS several_kinds,
    count(*) FILTER (action_seq NOT IN (FROM originals)) AS resent_rows,
    count(*) FILTER (click_category_id <> -1
        AND click_category_id NOT IN (SELECT category_id FROM categories)) AS unknown_category,
    count(*) FILTER (click_product_id <> -1
        AND click_product_id NOT IN (SELECT product_id FROM products)) AS unknown_product,
    count(*) FILTER (city_id NOT IN (SELECT city_id FROM cities)) AS unknown_city
FROM typed GROUP BY received_day
"""

"""Approximate queries that accept a small, bounded error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import estimates
from shoptrail.jobs.extracts import store_user_sketches
from shoptrail.sources.tables import read_actions, table_path
from shoptrail.storage.scratch import scratch_path


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and sessions that clicked each category."""
    return estimates.estimate_category_reach(read_actions(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active users from stored daily sketches."""
    actions_path = table_path(data_dir, "visit_actions")
    sketches = store_user_sketches(spark, actions_path, scratch_path(spark, "sketches"))
    return estimates.estimate_rolling_active_users(sketches)


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of the ten most clicked categories."""
    return estimates.estimate_category_audience_overlap(read_actions(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration by session start date."""
    return estimates.estimate_session_duration_quantiles(read_actions(spark, data_dir))


def approx_frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent search terms (heavy hitters) without counting every term."""
    return estimates.find_frequent_search_terms(read_actions(spark, data_dir))

"""Time-based train/test splits of the log, so models are evaluated only on unseen days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shoptrail.analytics.actions import filter_valid_time_actions


def is_before(column: str, cutoff_date: date) -> Column:
    return col(column).cast("date") < lit(cutoff_date)


def actions_before(actions: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the training set: actions with a valid timestamp before ``cutoff_date``."""
    return (
        filter_valid_time_actions(actions)
        .filter(is_before("acted_at", cutoff_date))
        .drop("acted_at")
    )

"""Weekly point-in-time profiles of signed-in users, using only data available at week start."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    dense_rank,
    explode,
    greatest,
    lit,
    min_by,
    next_day,
    nvl2,
    struct,
    when,
)

from shoptrail.analytics.actions import filter_valid_time_actions
from shoptrail.functions.actions import is_click, is_signed_in
from shoptrail.storage.scratch import materialize

RECENT_DAYS = 28

_PROFILE_KEYS = ["snapshot_day", "user_id"]


def get_snapshot_days(actions: DataFrame) -> list[date]:
    """Return the Monday after each week in which a signed-in user's action was received."""
    mondays = (
        _prepare_user_actions(actions)
        .select(_next_monday(col("received_at")))
        .distinct()
    )
    return sorted(monday for (monday,) in mondays.collect())


def user_profiles(actions: DataFrame, snapshot_days: Collection[date]) -> DataFrame:
    """Build user profiles per Monday snapshot from actions that occurred and arrived before it."""
    snapshots = lit(sorted(snapshot_days)).cast("array<date>")
    activity = materialize(
        _prepare_user_actions(actions)
        .groupBy(
            "user_id",
            "session_id",
            "city_id",
            when(is_click(), col("click_category_id")).alias("category_id"),
            col("acted_at").cast("date").alias("day"),
            _next_monday(greatest("acted_at", "received_at")).alias("known_from"),
        )
        .agg(
            count("*").alias("rows"),
            F.min("acted_at").alias("first_seen"),
            F.max("acted_at").alias("last_seen"),
        )
    )
    eligible_snapshots = F.filter(
        snapshots, lambda snapshot: snapshot >= col("known_from")
    )
    lookback_snapshots = F.filter(
        eligible_snapshots, lambda snapshot: datediff(snapshot, "day") <= RECENT_DAYS
    )
    recent_activity = activity.withColumn("snapshot_day", explode(lookback_snapshots))
    recent_counts = recent_activity.groupBy(_PROFILE_KEYS).agg(
        count_distinct("session_id").alias("sessions_28d"),
        F.sum(nvl2("category_id", "rows", lit(0))).alias("clicks_28d"),
    )
    daily_activity = activity.groupBy("user_id", "day", "known_from").agg(
        *_first_last_seen_aggs()
    )
    return (
        _compute_lifetime_stats(
            daily_activity.withColumn("snapshot_day", explode(eligible_snapshots))
        )
        .join(recent_counts, _PROFILE_KEYS, "left")
        .fillna(0)
        .join(
            _compute_profile_mode(recent_activity, "category_id", "top_category_id"),
            _PROFILE_KEYS,
            "left",
        )
        .join(
            _compute_profile_mode(recent_activity, "city_id", "home_city_id"),
            _PROFILE_KEYS,
            "left",
        )
    )


def _prepare_user_actions(actions: DataFrame) -> DataFrame:
    """Filter to signed-in actions with valid timestamps.

    Rows loaded from log files have no ``received_at``, so it defaults to ``acted_at``.
    """
    valid_actions = filter_valid_time_actions(actions.filter(is_signed_in()))
    return valid_actions.withColumn("received_at", coalesce("received_at", "acted_at"))


def _next_monday(timestamp: Column) -> Column:
    return next_day(timestamp.cast("date"), "Monday")


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _compute_lifetime_stats(daily_activity: DataFrame) -> DataFrame:
    """Compute first and last seen times, active days and the longest streak per profile.

    Streaks use gaps and islands: the date minus its dense rank is constant for consecutive days.
    """
    day_rank = dense_rank().over(Window.partitionBy(_PROFILE_KEYS).orderBy("day"))
    return (
        daily_activity.withColumn("streak", date_sub("day", day_rank))
        .groupBy(*_PROFILE_KEYS, "streak")
        .agg(
            *_first_last_seen_aggs(),
            (datediff(F.max("day"), F.min("day")) + 1).alias("days"),
        )
        .groupBy(_PROFILE_KEYS)
        .agg(
            *_first_last_seen_aggs(),
            F.sum("days").alias("active_days"),
            F.max("days").cast("long").alias("longest_streak"),
        )
    )


def _compute_profile_mode(
    recent_activity: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Return the most frequent value of ``column`` per profile, breaking ties by smallest value."""
    return (
        recent_activity.dropna(subset=column)
        .groupBy(*_PROFILE_KEYS, column)
        .agg(F.sum("rows").alias("rows"))
        .groupBy(_PROFILE_KEYS)
        .agg(min_by(column, struct(-col("rows"), column)).alias(output_col))
    )

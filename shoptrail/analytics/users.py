"""User-level analytics for signed-in users across sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    size,
    trim,
    try_divide,
    when,
)

from shoptrail.analytics.actions import filter_valid_time_actions
from shoptrail.analytics.categories import extract_category_mentions
from shoptrail.functions.actions import is_pay, is_signed_in
from shoptrail.functions.times import MINUTE, seconds_between, week_start
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import join_skewed, with_group_size
from shoptrail.operators.sequences import Sequences
from shoptrail.schema import COOKIELESS_SESSION
from shoptrail.storage.scratch import materialize

VISIT_GAP_SECONDS = 30 * MINUTE

# Placeholder session ids shared by unrelated users.
PLACEHOLDER_SESSIONS = ("", "null", COOKIELESS_SESSION)


def user_visits(actions: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Split each user's actions into visits at gaps over ``gap_seconds``, ignoring session ids."""
    user_actions = filter_valid_time_actions(actions.filter(is_signed_in())).select(
        "user_id", "acted_at", "action_seq", "session_id"
    )
    gap = seconds_between(col("previous_at"), col("acted_at"))
    is_visit_start = gap.isNull() | (gap > gap_seconds)
    return (
        Sequences.of(user_actions, ["user_id"], ["acted_at", "action_seq"])
        .with_previous("acted_at", "previous_at")
        .with_running_count(is_visit_start, "visit_no")
        .rows.groupBy("user_id", "visit_no")
        .agg(
            F.min("acted_at").alias("started_at"),
            F.max("acted_at").alias("ended_at"),
            count("*").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
            F.max(when(is_visit_start, gap)).alias("seconds_since_previous"),
        )
    )


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention rates for cohorts of users first seen in the same week."""
    active_weeks = collect_set(week_start(col("acted_at")))
    users = (
        filter_valid_time_actions(actions.filter(is_signed_in()))
        .groupBy("user_id")
        .agg(active_weeks.alias("weeks"))
        .withColumn("cohort_week", array_min("weeks"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("long")
    return (
        users.withColumn("week", explode("weeks"))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention_rate", col("active_users") / col("cohort_users"))
    )


def linked_user_groups(actions: DataFrame) -> DataFrame:
    """Group accounts connected by shared sessions, using the minimum user id as the group id.

    Each user in a session gets an edge only to that session's minimum user id, which yields the
    same connected components as linking every pair.
    """
    logins = materialize(
        actions.filter(is_signed_in()).select("session_id", "user_id").distinct()
    )
    valid_logins = logins.filter(~trim("session_id").isin(*PLACEHOLDER_SESSIONS))
    shared_sessions = (
        valid_logins.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), count("*").alias("user_count"))
        .filter(col("user_count") > 1)
    )
    edges = join_skewed(valid_logins, shared_sessions, "session_id").withColumnRenamed(
        "user_id", "source"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    members = (
        logins.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select("user_id", coalesce("component", "user_id").alias("group_id"))
    )
    return with_group_size(materialize(members), "group_id", "group_size")


def category_repeat_buyers(actions: DataFrame) -> DataFrame:
    """Compute buyer counts, repeat rate and mean days between purchases for each category.

    Purchases are deduplicated by day, so a resent or split payment does not count as a repeat.
    """
    payments = filter_valid_time_actions(actions.filter(is_signed_in() & is_pay()))
    buyers = (
        extract_category_mentions(payments)
        .groupBy("category_id", "user_id")
        .agg(collect_set(col("acted_at").cast("date")).alias("days"))
    )
    repeat_count = size("days") - 1
    span_days = datediff(array_max("days"), array_min("days"))
    return buyers.groupBy("category_id").agg(
        count("*").alias("buyer_count"),
        count_if(repeat_count > 0).alias("repeat_buyers"),
        (count_if(repeat_count > 0) / count("*")).alias("repeat_rate"),
        try_divide(F.sum(span_days), F.sum(repeat_count)).alias("mean_days_between"),
    )

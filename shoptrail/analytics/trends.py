"""Daily and weekly trends in category popularity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    lit,
    try_divide,
    unix_date,
    when,
)

from shoptrail.analytics.actions import (
    filter_category_clicks,
    filter_valid_time_actions,
)
from shoptrail.analytics.categories import (
    aggregate_category_counts,
    rank_all_categories,
    rank_categories,
)
from shoptrail.functions.times import week_start
from shoptrail.storage.scratch import materialize


def daily_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories for each client-reported ``action_date``."""
    return rank_categories(
        aggregate_category_counts(actions, ["action_date"]), n, ["action_date"]
    )


def compute_weekly_rank_changes(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the categories that 'entered', 'stayed' in or 'left' the top ``n`` each week.

    Both ranks cover all categories, so the report also shows how far a category rose or fell.
    """
    weekly_actions = filter_valid_time_actions(actions).withColumn(
        "week_start", week_start(col("acted_at"))
    )
    ranked = rank_all_categories(
        aggregate_category_counts(weekly_actions, ["week_start"]), ["week_start"]
    )
    ranks = materialize(ranked.select("week_start", "category_id", "category_rank"))
    previous_ranks = ranks.select(
        date_add("week_start", 7).alias("week_start"),
        "category_id",
        col("category_rank").alias("previous_rank"),
    )
    active_weeks = ranks.filter(col("category_rank") == 1).select("week_start")
    is_top = col("category_rank") <= n
    was_top = col("previous_rank") <= n
    movement = (
        when(is_top & was_top, "stayed").when(is_top, "entered").otherwise("left")
    )
    return (
        ranks.join(previous_ranks, ["week_start", "category_id"], "full")
        .filter(is_top | was_top)
        .join(active_weeks, "week_start", "left_semi")
        .withColumn("movement", movement)
    )


def count_daily_clicks(actions: DataFrame) -> DataFrame:
    """Return ``(action_day, category_id, click_count)`` for clicks with valid timestamps."""
    return (
        filter_valid_time_actions(filter_category_clicks(actions))
        .groupBy(col("acted_at").cast("date").alias("action_day"), "category_id")
        .agg(count("*").alias("click_count"))
    )


def trending_categories(
    actions: DataFrame,
    lookback_days: int = 7,
    min_growth: int = 2,
    min_clicks: int = 10,
) -> DataFrame:
    """Find days when a category's clicks were at least ``min_growth`` times its trailing average.

    The first ``lookback_days`` days of the log are excluded because their history is incomplete.
    """
    daily_clicks = materialize(count_daily_clicks(actions))
    first_day = daily_clicks.agg(F.min("action_day")).scalar()
    lookback_window = (
        Window.partitionBy("category_id")
        .orderBy(unix_date("action_day"))
        .rangeBetween(-lookback_days, -1)
    )
    scaled_clicks = lookback_days * col("click_count")
    return (
        daily_clicks.withColumn(
            "prior_clicks", coalesce(F.sum("click_count").over(lookback_window), lit(0))
        )
        .filter(col("action_day") >= date_add(first_day, lookback_days))
        .filter(col("click_count") >= min_clicks)
        .filter(scaled_clicks >= min_growth * col("prior_clicks"))
        .withColumn("growth", try_divide(scaled_clicks, "prior_clicks"))
    )

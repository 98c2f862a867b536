"""Forecast daily clicks per category.

Per-category counts are too noisy to estimate weekly seasonality, so the forecast multiplies three
more stable factors: the shop-wide weekday baseline, the shop's recent level relative to that
baseline, and the category's share of clicks since its first click. All are estimated from the full
history with exponential time decay. Spikes from sales or bots do not carry over to the next week,
because the shop-wide factors are medians and each category's outlier days are clipped.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    dayofweek,
    explode,
    floor,
    lead,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from shoptrail.analytics.trends import count_daily_clicks
from shoptrail.storage.scratch import materialize

# Half-lives of the decay weights, in days.
WEEKDAY_HALF_LIFE = 28
LEVEL_HALF_LIFE = 5
SHARE_HALF_LIFE = 21

# Days with no clicks shop-wide are filled with 0. Gaps between clicks longer than this are skipped,
# since they indicate a bad timestamp on the earlier click or missing log data.
LONGEST_CLOSURE_DAYS = 6

_FULL_WEIGHT = 2**20
_TYPICAL_VARIATION = 0.2


def forecast_category_clicks(
    actions: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return ``forecast_clicks`` based on days before ``start_date``, and any ``actual_clicks``."""
    daily_clicks = materialize(count_daily_clicks(actions))
    history = daily_clicks.filter(col("action_day") < start_date)
    shop_daily = materialize(_aggregate_daily_shop_clicks(history, start_date))

    baseline = _weighted_median(col("shop_clicks"), WEEKDAY_HALF_LIFE)
    weekday_baselines = shop_daily.groupBy("weekday").agg(
        baseline.alias("usual_clicks")
    )
    level = _weighted_median(try_divide("shop_clicks", "usual_clicks"), LEVEL_HALF_LIFE)
    recent_level = shop_daily.join(weekday_baselines, "weekday").agg(level).scalar()

    # Fall back to the overall baseline, since a log shorter than a week is missing some weekdays.
    forecast = (
        coalesce("usual_clicks", shop_daily.agg(baseline).scalar())
        * recent_level
        * col("share")
    )
    forecast_days = sequence(
        lit(start_date), lit(start_date + timedelta(horizon_days - 1))
    )
    return (
        _estimate_category_shares(history, shop_daily)
        .withColumn("action_day", explode(forecast_days))
        .withColumn("weekday", dayofweek("action_day"))
        .join(weekday_baselines, "weekday", "left")
        .join(daily_clicks, ["category_id", "action_day"], "left")
        .select(
            "category_id",
            col("action_day").alias("forecast_day"),
            coalesce("click_count", lit(0)).alias("actual_clicks"),
            coalesce(forecast, lit(0.0)).alias("forecast_clicks"),
        )
    )


def _decay_weight(half_life: int) -> Column:
    """Return an integer weight that decays exponentially with ``age``, to a minimum of 1."""
    return floor(_FULL_WEIGHT * 0.5 ** (col("age") / half_life)) + 1


def _weighted_median(value: Column, half_life: int) -> Column:
    return percentile(value, 0.5, _decay_weight(half_life))


def _aggregate_daily_shop_clicks(history: DataFrame, start_date: date) -> DataFrame:
    """Return each day's ``shop_clicks`` and ``clicks_since``, the weighted sum from that day on."""
    day = col("action_day")
    date_window = Window.orderBy("action_day")
    next_day = lead("action_day").over(date_window)
    fill_until = (
        when(next_day.isNull(), lit(start_date - timedelta(1)))
        .when(
            datediff(next_day, day) - 1 <= LONGEST_CLOSURE_DAYS, date_sub(next_day, 1)
        )
        .otherwise(day)
    )
    weighted_clicks = col("shop_clicks") * _decay_weight(SHARE_HALF_LIFE).cast("double")
    return (
        history.groupBy("action_day")
        .agg(F.sum("click_count").alias("clicks"))
        .withColumn("quiet_until", fill_until)
        .select(
            "clicks",
            posexplode(sequence(day, "quiet_until")).alias("quiet", "action_day"),
        )
        .select(
            "action_day",
            dayofweek(day).alias("weekday"),
            datediff(lit(start_date), day).alias("age"),
            when(col("quiet") == 0, col("clicks")).otherwise(0).alias("shop_clicks"),
        )
        .withColumn("clicks_since", F.sum(weighted_clicks).over(Window.orderBy("age")))
    )


def _estimate_category_shares(history: DataFrame, shop_daily: DataFrame) -> DataFrame:
    """Estimate each category's click ``share``, using a first pass to clip daily outliers."""

    def compute_shares(daily_clicks: DataFrame, clicks: Column) -> DataFrame:
        weighted_clicks = clicks * _decay_weight(SHARE_HALF_LIFE).cast("double")
        share = F.sum(weighted_clicks) / F.max("clicks_since")
        return daily_clicks.groupBy("category_id").agg(share.alias("share"))

    daily_clicks = history.join(shop_daily, "action_day")
    expected = col("share") * col("shop_clicks")
    upper_bound = (1 + _TYPICAL_VARIATION) * expected + 2 * sqrt(expected)
    initial_shares = compute_shares(daily_clicks, col("click_count"))
    return compute_shares(
        daily_clicks.join(initial_shares, "category_id"),
        least("click_count", upper_bound),
    )

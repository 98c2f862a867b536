"""Page usage metrics: traffic, dwell time and landing page conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from shoptrail.analytics.actions import (
    SESSION_ORDER,
    to_session_sequences,
    filter_valid_time_actions,
)
from shoptrail.analytics.sessions import session_summary
from shoptrail.functions.times import MINUTE, seconds_between

MAX_DWELL_SECONDS = 30 * MINUTE

_Z_95 = 1.96


def page_traffic_summary(actions: DataFrame) -> DataFrame:
    """Summarize views, sessions, entries, exits and bounces for each page."""
    sort_key = struct(*SESSION_ORDER)
    sessions = actions.groupBy("session_id").agg(
        array(min_by("page_id", sort_key), max_by("page_id", sort_key)).alias(
            "end_pages"
        ),
        (count("*") == 1).alias("bounced"),
    )
    is_entry = col("end_no") == 0
    entry_exit_counts = (
        sessions.select("bounced", posexplode("end_pages").alias("end_no", "page_id"))
        .groupBy("page_id")
        .agg(
            count_if(is_entry).alias("entry_count"),
            count_if(~is_entry).alias("exit_count"),
            count_if(is_entry & col("bounced")).alias("bounce_count"),
        )
    )
    return (
        actions.groupBy("page_id")
        .agg(
            count("*").alias("view_count"),
            count_distinct("session_id").alias("session_count"),
        )
        .join(entry_exit_counts, "page_id", "left")
        .fillna(0, ["entry_count", "exit_count", "bounce_count"])
        .withColumn("exit_rate", col("exit_count") / col("view_count"))
        .withColumn("bounce_rate", try_divide("bounce_count", "entry_count"))
    )


def page_dwell_times(
    actions: DataFrame, max_stay: int = MAX_DWELL_SECONDS
) -> DataFrame:
    """Compute each page's mean, median and p90 dwell time (seconds until the next action).

    Gaps above ``max_stay`` are excluded as inactivity. Percentiles are exact and come from a
    histogram with one row per page and second, which avoids sorting a high-traffic page's raw rows.
    """
    sequences = to_session_sequences(
        filter_valid_time_actions(actions), "page_id", "acted_at"
    )
    dwell_seconds = seconds_between(col("acted_at"), col("left_at"))
    histogram = (
        sequences.with_next("acted_at", "left_at")
        .rows.filter(dwell_seconds <= max_stay)
        .groupBy("page_id", dwell_seconds.alias("stay"))
        .count()
    )
    page_window = Window.partitionBy("page_id")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(page_window.orderBy("stay")),
            "total": F.sum("count").over(page_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("up_to") >= percent * col("total"), col("stay")))

    return cumulative.groupBy("page_id").agg(
        F.sum("count").alias("stay_count"),
        (F.sum(col("stay") * col("count")) / F.sum("count")).alias("mean_seconds"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )


def landing_page_conversion(actions: DataFrame) -> DataFrame:
    """Count the sessions that order and pay for each landing page.

    ``order_rate_floor`` is the lower bound of the order rate's 95% Wilson interval. Sorting by it
    prevents a page with a tiny sample from outranking a high-volume page by chance.
    """
    landing_pages = (
        session_summary(actions)
        .groupBy("entry_page")
        .agg(
            count("*").alias("session_count"),
            count_if(col("order_rows") > 0).alias("ordering_sessions"),
            count_if(col("pay_rows") > 0).alias("paying_sessions"),
        )
    )
    successes = col("ordering_sessions")
    trials = col("session_count")
    rate = successes / trials
    margin = _Z_95 * sqrt(successes * (1 - rate) + _Z_95**2 / 4)
    lower_bound = greatest(successes + _Z_95**2 / 2 - margin, lit(0)) / (
        trials + _Z_95**2
    )
    return landing_pages.withColumns(
        {"order_rate": rate, "order_rate_floor": lower_bound}
    )

"""Session-level size and duration metrics, and session sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from shoptrail.analytics.actions import (
    SESSION_ORDER,
    filter_valid_time_actions,
    with_action_timestamp,
)
from shoptrail.functions.actions import is_click, is_order, is_pay, is_signed_in
from shoptrail.functions.times import floor_time, seconds_between
from shoptrail.operators.joins import broadcast_if_small, join_skewed
from shoptrail.operators.sequences import Sequences
from shoptrail.storage.scratch import materialize


def _duration() -> Column:
    return seconds_between(F.min("acted_at"), F.max("acted_at")).alias(
        "duration_seconds"
    )


def session_summary(actions: DataFrame) -> DataFrame:
    """Return one row per session, using only aggregates to avoid collecting or sorting its rows."""
    sort_key = struct(*SESSION_ORDER)
    return (
        with_action_timestamp(actions)
        .groupBy("session_id")
        .agg(
            count("*").alias("action_count"),
            count_distinct(when(is_signed_in(), col("user_id"))).alias("user_count"),
            count_if(is_click()).alias("click_rows"),
            count_if(is_order()).alias("order_rows"),
            count_if(is_pay()).alias("pay_rows"),
            min_by("page_id", sort_key).alias("entry_page"),
            max_by("page_id", sort_key).alias("exit_page"),
            F.min("acted_at").alias("started_at"),
            _duration(),
        )
    )


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return each session's start day, duration, action count and ``has_order`` flag.

    Only actions with valid timestamps are included.
    """
    return (
        filter_valid_time_actions(actions)
        .groupBy("session_id")
        .agg(
            F.min("acted_at").cast("date").alias("start_day"),
            _duration(),
            count("*").alias("action_count"),
            bool_or(is_order()).alias("has_order"),
        )
    )


def _histogram_bucket(measure_name: str, column: str) -> Column:
    power_of_two = F.pow(2, length(F.bin(column)) - 1).cast("long")
    lower_bound = when(col(column) > 0, power_of_two).otherwise(0)
    return struct(
        lit(measure_name).alias("measure_name"), lower_bound.alias("band_floor")
    )


def session_length_distribution(actions: DataFrame) -> DataFrame:
    """Count sessions, and those with orders, in power-of-two buckets of 'actions' and 'seconds'."""
    buckets = array(
        _histogram_bucket("actions", "action_count"),
        _histogram_bucket("seconds", "duration_seconds"),
    )
    total_sessions = F.sum("session_count").over(Window.partitionBy("measure_name"))
    return (
        summarize_sessions(actions)
        .select(inline(buckets), "has_order")
        .groupBy("measure_name", "band_floor")
        .agg(count("*").alias("session_count"), count_if("has_order").alias("ordering"))
        .select(
            "measure_name",
            "band_floor",
            "session_count",
            (col("session_count") / total_sessions).alias("session_share"),
            col("ordering").alias("ordering_sessions"),
        )
    )


def aggregate_activity_spans(actions: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each session's actions into time buckets too short to contain an inactivity gap."""
    time_bucket = floor_time(col("acted_at"), gap_seconds).alias("period")
    return (
        filter_valid_time_actions(actions)
        .groupBy("session_id", time_bucket)
        .agg(
            F.min("acted_at").alias("started_at"),
            F.max("acted_at").alias("ended_at"),
            count("*").alias("action_count"),
            count_if(is_click()).alias("click_count"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a session's spans that overlap or are at most ``gap_seconds`` apart.

    The window is safe for skewed sessions because the span count grows with duration, not rows.
    """
    session_window = Window.partitionBy("session_id").orderBy("started_at", "ended_at")
    prior_max_end = F.max("ended_at").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("pause", seconds_between(prior_max_end, col("started_at")))
        .withColumn(
            "stretch_no", count_if(col("pause") > gap_seconds).over(session_window)
        )
        .groupBy("session_id", "stretch_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("action_count").alias("action_count"),
            F.sum("click_count").alias("click_count"),
        )
        .drop("stretch_no")
    )


def _session_hash_fraction(seed: int) -> Column:
    """Hash the session id to a deterministic pseudorandom value between 0 and 1."""
    return xxhash64(lit(seed), "session_id") / 2.0**64 + 0.5


def sample_sessions_by_day(
    actions: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` sessions, stratified by start day and rounded up.

    The sessions with the lowest id hashes are selected for each day, so the sample is unbiased by
    session length and reproducible regardless of row order.
    """
    hash_fraction = _session_hash_fraction(seed).alias("lot")
    sessions = materialize(
        summarize_sessions(actions).select("start_day", "session_id", hash_fraction)
    )
    daily_counts = sessions.groupBy("start_day").agg(count("*").alias("day_sessions"))
    ranked = (
        Sequences.of(sessions, ["start_day"], ["lot", "session_id"])
        .with_position("place")
        .rows
    )
    is_sampled = (col("place") - 1) * one_in < col("day_sessions")
    sample = materialize(
        join_skewed(ranked, daily_counts, "start_day").filter(is_sampled)
    )
    numbered_sample = Sequences.of(sample, ["start_day"], ["session_id"]).with_position(
        "pick_no"
    )
    return numbered_sample.rows.select(
        "start_day", "pick_no", "session_id", "day_sessions"
    )


def filter_sampled_actions(
    actions: DataFrame, sample: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Return all actions of the sessions ``sample_sessions_by_day`` selected with these arguments.

    Nearly all sampled sessions have low hashes, so only low-hash actions are shuffled. High-hash
    sessions are sampled only on days with few sessions, and are few enough to broadcast.
    """
    has_low_hash = _session_hash_fraction(seed) < 1.2 / one_in
    sampled_ids = sample.select("session_id")
    low_hash_actions = actions.filter(has_low_hash).join(
        sampled_ids.filter(has_low_hash), "session_id", "left_semi"
    )
    high_hash_actions = actions.join(
        broadcast_if_small(sampled_ids.filter(~has_low_hash)), "session_id", "left_semi"
    )
    return low_hash_actions.unionByName(high_hash_actions).select(actions.columns)

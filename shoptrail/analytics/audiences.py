"""Session click activity per category and transitions between categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    count,
    desc,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
)

from shoptrail.analytics.actions import filter_category_clicks, to_session_sequences
from shoptrail.analytics.categories import top_categories
from shoptrail.operators.joins import join_skewed
from shoptrail.operators.ranking import top_per_group
from shoptrail.storage.scratch import materialize


def filter_clicks_by_categories(clicks: DataFrame, categories: DataFrame) -> DataFrame:
    """Semi-join clicks to ``categories``. Spark broadcasts a top-N input, as its size is known."""
    return clicks.join(categories.select("category_id"), "category_id", "left_semi")


def session_click_counts(clicks: DataFrame) -> DataFrame:
    """Return ``(category_id, session_id, click_count)``, using map-side partial aggregation."""
    return clicks.groupBy("category_id", "session_id").agg(
        count("*").alias("click_count")
    )


def rank_sessions(session_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sessions per category by click count, with ``session_rank``."""
    order_by = [desc("click_count"), "session_id"]
    return top_per_group(session_counts, ["category_id"], order_by, k, "session_rank")


def nest_top_sessions(ranked: DataFrame) -> DataFrame:
    """Collect the output of ``rank_sessions`` into one sorted ``sessions`` array per category."""
    struct_cols = ["session_rank", "session_id", "click_count"]
    return ranked.groupBy(ranked.drop(*struct_cols).columns).agg(
        sort_array(collect_list(struct(*struct_cols))).alias("sessions")
    )


def format_session_list(sessions: Column) -> Column:
    """Format an array from ``nest_top_sessions`` as a string such as ``(s1,2), (s2,1)``."""
    entries = transform(
        sessions,
        lambda entry: format_string("(%s,%d)", entry.session_id, entry.click_count),
    )
    return array_join(entries, ", ")


def top_category_sessions(actions: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """Return the top ``k`` sessions by click count for each of the top ``n`` categories."""
    return get_top_sessions_per_category(
        actions, materialize(top_categories(actions, n)), k
    )


def get_top_sessions_per_category(
    actions: DataFrame, ranking: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` sessions by clicks per category in ``ranking``, with both ranks."""
    counts = session_click_counts(
        filter_clicks_by_categories(filter_category_clicks(actions), ranking)
    )
    return rank_sessions(counts, k).join(
        ranking.select("category_id", "category_rank"), "category_id"
    )


def compute_session_category_shares(actions: DataFrame) -> DataFrame:
    """Compute clicks per session and category, and their share of the session's total clicks."""
    counts = session_click_counts(filter_category_clicks(actions))
    totals = counts.groupBy("session_id").agg(
        F.sum("click_count").alias("session_clicks")
    )
    share = col("click_count") / col("session_clicks")
    return join_skewed(counts, totals, "session_id").select(
        *counts.columns, share.alias("session_share")
    )


def summarize_category_audiences(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the session count and the top ``k`` sessions for each clicked category."""
    counts = materialize(session_click_counts(filter_category_clicks(actions)))
    audience_sizes = counts.groupBy("category_id").agg(
        count("*").alias("session_count")
    )
    top_click_count = aggregate(
        "sessions.click_count",
        lit(0).cast("long"),
        lambda total, clicks: total + clicks,
    )
    return audience_sizes.join(
        nest_top_sessions(rank_sessions(counts, k)), "category_id"
    ).select(
        "category_id",
        "session_count",
        format_session_list(col("sessions")).alias("top_sessions"),
        top_click_count.alias("top_click_count"),
    )


def category_switches(actions: DataFrame, k: int = 5) -> DataFrame:
    """Return each category's top ``k`` in-session click transitions to other categories.

    As in page conversion, the ``switch_rate`` denominator is all clicks on the source category.
    """
    transitions = materialize(
        to_session_sequences(filter_category_clicks(actions), "category_id")
        .with_next("category_id", "next_category_id")
        .rows.groupBy("category_id", "next_category_id")
        .agg(count("*").alias("switch_count"))
    )
    totals = transitions.groupBy("category_id").agg(
        F.sum("switch_count").alias("click_count")
    )
    switches = transitions.filter(col("category_id") != col("next_category_id"))
    order_by = [desc("switch_count"), "next_category_id"]
    rate = col("switch_count") / col("click_count")
    return (
        top_per_group(switches, ["category_id"], order_by, k, "switch_rank")
        .join(totals, "category_id")
        .select(*transitions.columns, rate.alias("switch_rate"), "switch_rank")
    )

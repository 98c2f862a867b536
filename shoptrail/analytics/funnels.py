"""Cumulative funnel analysis: the number of sessions that reach each step."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from shoptrail.analytics.actions import SESSION_ORDER, to_session_sequences
from shoptrail.analytics.categories import extract_category_mentions
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.subsequences import match_pattern_prefixes
from shoptrail.storage.scratch import materialize


def category_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count sessions at each stage of the click -> order -> payment funnel, per category.

    A session completes the funnel if its last payment follows its first post-click order.
    """
    keys = ["session_id", "category_id"]
    mentions = extract_category_mentions(actions).select(
        *keys, *SESSION_ORDER, "action_type"
    )
    action_type = col("action_type")
    sort_key = struct(*SESSION_ORDER)
    session_progress = (
        Sequences.of(mentions, keys, SESSION_ORDER)
        .with_running_count(action_type == "click", "clicks_so_far")
        .rows.filter(col("clicks_so_far") > 0)
        .groupBy(keys)
        .agg(
            F.min(when(action_type == "order", sort_key)).alias("first_order"),
            F.max(when(action_type == "pay", sort_key)).alias("last_pay"),
        )
    )
    stage_counts = session_progress.groupBy("category_id").agg(
        count("*").alias("click_sessions"),
        count("first_order").alias("order_sessions"),
        count_if(col("first_order") < col("last_pay")).alias("pay_sessions"),
    )
    return stage_counts.withColumn(
        "pay_rate", col("pay_sessions") / col("click_sessions")
    )


def ordered_page_funnel(actions: DataFrame, paths: DataFrame) -> DataFrame:
    """Count sessions that reach each path step in order, allowing other pages between steps."""
    path_actions = actions.join(paths, "page_id", "left_semi")
    depth_counts = (
        match_pattern_prefixes(
            path_actions,
            "session_id",
            SESSION_ORDER,
            "page_id",
            _build_path_patterns(paths),
        )
        .groupBy("pattern_id", "depth")
        .agg(count("*").alias("session_count"))
    )
    entry_count = F.max("session_count").over(Window.partitionBy("path_id"))
    funnel = _accumulate_step_counts(paths, depth_counts, ["session_count"])
    return funnel.withColumn("reach_rate", try_divide("session_count", entry_count))


def direct_page_funnel(actions: DataFrame, paths: DataFrame) -> DataFrame:
    """Count runs and sessions that reach each path step with no other pages between steps.

    Every action on a path's first page starts a run. Its depth is the length of the common prefix
    of the path and the session's page sequence from that action onward.
    """
    patterns = materialize(_build_path_patterns(paths))
    max_length = patterns.agg(F.max(size("pattern"))).first()[0] or 1
    lookahead = (
        to_session_sequences(actions, "page_id")
        .with_upcoming("page_id", max_length, "upcoming")
        .rows
    )
    visited = concat(array("page_id"), "upcoming")
    matches = zip_with(
        "pattern", visited, lambda expected, actual: expected.eqNullSafe(actual)
    )
    depth = array_position(array_append(matches, False), False) - 1
    session_run_counts = (
        lookahead.join(patterns.withColumn("page_id", get("pattern", 0)), "page_id")
        .groupBy("pattern_id", "session_id", depth.alias("depth"))
        .count()
    )
    max_depth = F.max("depth").over(Window.partitionBy("pattern_id", "session_id"))
    depth_counts = (
        session_run_counts.withColumn("is_deepest", col("depth") == max_depth)
        .groupBy("pattern_id", "depth")
        .agg(
            F.sum("count").alias("run_count"),
            count_if("is_deepest").alias("session_count"),
        )
    )
    return _accumulate_step_counts(paths, depth_counts, ["run_count", "session_count"])


def _build_path_patterns(paths: DataFrame) -> DataFrame:
    pages = sort_array(collect_list(struct("step_no", "page_id")))["page_id"]
    return paths.groupBy(col("path_id").alias("pattern_id")).agg(pages.alias("pattern"))


def _accumulate_step_counts(
    paths: DataFrame, depth_counts: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Convert counts by final depth to counts reaching each step, via a reverse cumulative sum."""
    path_window = Window.partitionBy("path_id").orderBy("step_no")
    suffix_window = path_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    step_counts = [
        coalesce(F.sum(c).over(suffix_window), lit(0)).alias(c) for c in count_cols
    ]
    return (
        paths.withColumn("depth", row_number().over(path_window))
        .join(
            depth_counts.withColumnRenamed("pattern_id", "path_id"),
            ["path_id", "depth"],
            "left",
        )
        .select("path_id", "step_no", "page_id", *step_counts)
    )

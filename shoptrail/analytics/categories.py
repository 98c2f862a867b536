"""Category popularity counts and rankings.

A mention is a reference to a category: one per click, and one per token in the category list of an
order or payment. Category ids are strings because the lists are not normalized: '7' and '07' are
distinct categories.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, posexplode, try_divide

from shoptrail.analytics.actions import (
    classify_actions,
    distinct_actions,
    filter_valid_time_actions,
)
from shoptrail.functions.actions import mentioned_categories
from shoptrail.functions.popularity import (
    popularity_sort_order,
    summed_counts,
    action_type_indicators,
)
from shoptrail.functions.times import MINUTE, floor_time
from shoptrail.operators.graphs import find_ancestors
from shoptrail.operators.ranking import top_per_group, top_rows
from shoptrail.operators.sequences import Sequences
from shoptrail.schema import ACTION_TYPES, COUNT_COLUMNS
from shoptrail.storage.scratch import materialize

BOT_CLICKS_PER_MINUTE = 15


def explode_categories(classified: DataFrame) -> DataFrame:
    """Explode to one row per mention, with ``category_id`` and 1-based position ``item_no``."""
    mentions = classified.select(
        "*", posexplode(mentioned_categories()).alias("item_no", "category_id")
    )
    return mentions.withColumn("item_no", col("item_no").cast("long") + 1)


def extract_category_mentions(actions: DataFrame) -> DataFrame:
    return explode_categories(classify_actions(actions))


def encode_action_indicators(mentions: DataFrame) -> DataFrame:
    """One-hot encode each mention's action type into the three count columns."""
    return mentions.withColumns(action_type_indicators())


def category_counts(indicators: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum indicators or finer-grained counts by ``group_cols`` and category."""
    return indicators.groupBy(*group_cols, "category_id").agg(*summed_counts())


def aggregate_category_counts(
    actions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count clicks, orders and payments per category in one scan, shuffling only partial sums."""
    return category_counts(
        encode_action_indicators(extract_category_mentions(actions)), group_cols
    )


def count_mentions_by_action_type(mentions: DataFrame) -> DataFrame:
    """Return mention counts in long format: ``(category_id, action_type, action_count)``."""
    return mentions.groupBy("category_id", "action_type").agg(
        count("*").alias("action_count")
    )


def pivot_category_counts(long_counts: DataFrame) -> DataFrame:
    """Pivot long-format counts to one row per category, filling missing action types with 0."""
    pivoted = long_counts.groupBy("category_id").pivot(
        "action_type", list(ACTION_TYPES)
    )
    return pivoted.sum("action_count").fillna(0).toDF("category_id", *COUNT_COLUMNS)


def rank_categories(
    counts: DataFrame, n: int = 10, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` categories, overall or per ``group_cols``, with ``category_rank``."""
    order_by = popularity_sort_order("category_id")
    if group_cols:
        return top_per_group(counts, group_cols, order_by, n, "category_rank")
    return top_rows(counts, order_by, n, "category_rank")


def rank_all_categories(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Assign a ``category_rank`` to every category.

    Dirty category lists make the cardinality unbounded, so ranking is distributed across tasks.
    """
    negated = {f"minus_{column}": -col(column) for column in COUNT_COLUMNS}
    ordered = Sequences.of(
        materialize(counts).withColumns(negated), group_cols, [*negated, "category_id"]
    )
    return ordered.with_position("category_rank").rows.select(
        *counts.columns, "category_rank"
    )


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by clicks, breaking ties by orders, payments, then id."""
    return rank_categories(aggregate_category_counts(actions), n)


def top_categories_pivoted(long_counts: DataFrame, n: int = 10) -> DataFrame:
    """Compute ``top_categories`` from precomputed long-format counts, without reading the log."""
    return rank_categories(pivot_category_counts(long_counts), n)


def build_category_ranking_report(
    actions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Report the name, counts, conversion ratios and rank of every mentioned category."""
    names = categories.select(col("category_id").cast("string"), "category_name")
    return (
        rank_all_categories(aggregate_category_counts(actions))
        .join(names, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            *COUNT_COLUMNS,
            try_divide("order_count", "click_count").alias("orders_per_click"),
            try_divide("pay_count", "order_count").alias("pays_per_order"),
            "category_rank",
        )
    )


def top_categories_without_robots(
    actions: DataFrame, n: int = 10, robot_clicks: int = BOT_CLICKS_PER_MINUTE
) -> DataFrame:
    """Rank categories over deduplicated actions with valid timestamps, excluding bot sessions.

    A bot session has at least ``robot_clicks`` clicks in a single calendar minute. Sessions are
    pre-aggregated before the anti join, so even the longest session contributes few rows to it.
    """
    mentions = extract_category_mentions(
        filter_valid_time_actions(distinct_actions(classify_actions(actions)))
    )
    minute = floor_time(col("acted_at"), MINUTE).alias("minute")
    indicators = materialize(
        encode_action_indicators(mentions).select(
            "session_id", minute, "category_id", *COUNT_COLUMNS
        )
    )
    bots = (
        indicators.filter(col("click_count") > 0)
        .groupBy("session_id", "minute")
        .count()
        .filter(col("count") >= robot_clicks)
        .select("session_id")
        .distinct()
    )
    human_counts = category_counts(indicators, ["session_id"]).join(
        bots, "session_id", "left_anti"
    )
    return rank_categories(category_counts(human_counts), n)


def roll_up_category_tree(actions: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the subtree size and rolled-up action counts for each category in ``categories``."""
    tree = categories.select(
        col("category_id").alias("node"), col("parent_id").alias("parent")
    )
    return (
        find_ancestors(tree)
        .withColumn("category_id", col("node").cast("string"))
        .join(aggregate_category_counts(actions), "category_id", "left")
        .groupBy("ancestor")
        .agg(count("*").alias("subtree_size"), *summed_counts())
        .fillna(0, list(COUNT_COLUMNS))
        .withColumnRenamed("ancestor", "category_id")
    )

"""Page conversion rates and lift for A/B test variants.

The session is the randomization unit, and views within a session are not independent. Each rate is
therefore treated as a ratio of two sums over sessions, with variance estimated by the delta method.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from shoptrail.analytics.page_flow import DEFAULT_PATH, build_page_transitions

CONTROL = "control"

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96
_VARIANT_STEP_KEYS = ("experiment_id", "variant", "from_page", "to_page")


def get_valid_assignments(assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments, keeping sessions with exactly one variant in a given experiment."""
    return (
        assignments.dropna()
        .groupBy("experiment_id", "session_id")
        .agg(F.min("variant").alias("variant"), F.max("variant").alias("last_variant"))
        .filter(col("variant") == col("last_variant"))
        .drop("last_variant")
    )


def compute_conversion_lift(
    actions: DataFrame, assignments: DataFrame, path: Sequence[int] = DEFAULT_PATH
) -> DataFrame:
    """Compute the conversion rate and absolute ``lift`` over control per variant and path step.

    Lift is null for the control variant and when there is no control. The confidence interval also
    requires at least two sessions in both the variant and the control.
    """
    # Count sessions by (views, hops), which leaves only a few rows per variant and step.
    histogram = (
        _count_session_steps(actions, path)
        .join(get_valid_assignments(assignments), "session_id")
        .groupBy(*_VARIANT_STEP_KEYS, "views", "hops")
        .count()
    )
    views = expr("sum(count * views)")
    conversions = expr("sum(count * hops)")
    sessions = F.sum("count")
    variant_window = Window.partitionBy(*_VARIANT_STEP_KEYS)
    squared_errors = expr("sum(count * pow(hops - rate * views, 2))")
    variant_stats = (
        histogram.withColumn(
            "rate", conversions.over(variant_window) / views.over(variant_window)
        )
        .groupBy(*_VARIANT_STEP_KEYS)
        .agg(
            sessions.alias("session_count"),
            views.alias("view_count"),
            conversions.alias("hop_count"),
            (conversions / views).alias("conversion_rate"),
            (try_divide(sessions, sessions - 1) * squared_errors / views**2).alias(
                "variance"
            ),
        )
    )

    is_control = col("variant") == CONTROL
    step_window = Window.partitionBy("experiment_id", "from_page", "to_page")
    control = F.max(when(is_control, struct("conversion_rate", "variance"))).over(
        step_window
    )
    lift = when(~is_control, col("conversion_rate") - col("control.conversion_rate"))
    margin = _Z_95 * sqrt(col("variance") + col("control.variance"))
    return (
        variant_stats.withColumn("control", control)
        .withColumns(
            {"lift": lift, "lift_low": lift - margin, "lift_high": lift + margin}
        )
        .drop("control", "variance")
    )


def _count_session_steps(actions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Count source page ``views`` and transitions to the target (``hops``) per session and step."""
    steps = lit([list(step) for step in sorted(set(pairwise(path)))]).cast(
        "array<array<long>>"
    )
    outgoing_steps = F.filter(steps, lambda step: step[0] == col("from_page"))
    return (
        build_page_transitions(actions)
        .withColumnRenamed("to_page", "next_page")
        .withColumn("to_page", explode(transform(outgoing_steps, lambda step: step[1])))
        .groupBy("session_id", "from_page", "to_page")
        .agg(
            count("*").alias("views"),
            expr("count_if(next_page = to_page)").alias("hops"),
        )
    )

"""Approximate metrics that use mergeable sketches to avoid shuffling the full action log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from shoptrail.analytics.actions import (
    filter_category_clicks,
    filter_valid_time_actions,
)
from shoptrail.analytics.audiences import filter_clicks_by_categories
from shoptrail.analytics.sessions import summarize_sessions
from shoptrail.functions.actions import is_search, is_signed_in, normalized_keyword

# Sketches with 2^14 buckets have a standard error of 0.8% and are exact at low cardinalities.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_TASKS_PER_MERGE = 1_000


def _merge_group() -> Column:
    """Return the first-stage grouping key for a two-stage sketch merge.

    Each scan task emits one sketch per key. Without this, one task would merge all sketches for a
    given key.
    """
    return floor(spark_partition_id() / _TASKS_PER_MERGE).alias("merge_group")


def _signed_in_user_id() -> Column:
    return when(is_signed_in(), col("user_id"))


def _estimate_distinct_count(sketches: Column) -> Column:
    """Return an aggregate that merges HyperLogLog sketches and estimates the distinct count.

    An unmerged sketch uses an estimator that depends on input order. Merging it with itself makes
    the estimate depend only on the set of values.
    """
    merged = hll_union_agg(sketches)
    return hll_sketch_estimate(hll_union(merged, merged))


def estimate_category_reach(actions: DataFrame) -> DataFrame:
    """Return the exact click count and approximate distinct users and sessions per category."""
    return (
        filter_category_clicks(actions)
        .groupBy("category_id", _merge_group())
        .agg(
            count("*").alias("clicks"),
            hll_sketch_agg(_signed_in_user_id(), SKETCH_BITS).alias("users"),
            # Hash session ids first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("session_id"), SKETCH_BITS).alias("sessions"),
        )
        .groupBy("category_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            _estimate_distinct_count(col("users")).alias("user_estimate"),
            _estimate_distinct_count(col("sessions")).alias("session_estimate"),
        )
    )


def build_daily_user_sketches(actions: DataFrame) -> DataFrame:
    """Build daily HLL sketches (at most 16 kB each) for estimating users over any date range."""
    return (
        filter_valid_time_actions(actions.filter(is_signed_in()))
        .groupBy(col("acted_at").cast("date").alias("action_day"), _merge_group())
        .agg(
            count("*").alias("actions"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
        .groupBy("action_day")
        .agg(
            F.sum("actions").alias("action_count"),
            hll_union_agg("users").alias("user_sketch"),
        )
    )


def estimate_active_users(
    sketches: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Return one row with the estimated ``active_users`` for an inclusive date range."""
    period_sketches = sketches.filter(col("action_day").between(start_date, end_date))
    return period_sketches.agg(
        _estimate_distinct_count(col("user_sketch")).alias("active_users")
    )


def estimate_rolling_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate trailing n-day active users (``users_<n>d``) for each day that has a sketch."""
    age_days = explode(sequence(lit(0), lit(max(window_days) - 1)))
    estimates = [
        _estimate_distinct_count(when(col("age") < days, col("user_sketch"))).alias(
            f"users_{days}d"
        )
        for days in window_days
    ]
    same_day_count = F.sum(when(col("age") == 0, col("action_count")))
    return (
        sketches.withColumn("age", age_days)
        .groupBy(date_add("action_day", "age").alias("action_day"))
        .agg(same_day_count.alias("action_count"), *estimates)
        .filter(col("action_count").isNotNull())
    )


def estimate_category_audience_overlap(actions: DataFrame, n: int = 10) -> DataFrame:
    """Estimate user union and intersection sizes for pairs of the ``n`` most clicked categories.

    Uses theta sketches because they support intersection. At most ``n`` sketches are paired.
    """
    clicks = filter_category_clicks(actions)
    top_n = (
        clicks.groupBy("category_id")
        .count()
        .orderBy(desc("count"), "category_id")
        .limit(n)
    )
    audiences = (
        filter_clicks_by_categories(clicks, top_n)
        .groupBy("category_id", _merge_group())
        .agg(theta_sketch_agg(_signed_in_user_id(), SKETCH_BITS).alias("users"))
        .groupBy("category_id")
        .agg(theta_union_agg("users", SKETCH_BITS).alias("users"))
    )
    following_window = Window.orderBy("category_id").rowsBetween(1, n)
    pairs = audiences.withColumn(
        "others", collect_list(struct("category_id", "users")).over(following_window)
    ).withColumn("other", explode("others"))
    union_size = theta_sketch_estimate(theta_union("users", "other.users", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("users", "other.users")
    )
    return pairs.select(
        col("category_id").alias("category_a"),
        col("other.category_id").alias("category_b"),
        union_size.alias("either_users"),
        least(intersection_size, union_size).alias("shared_users"),
    )


def estimate_session_duration_quantiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count sessions and estimate duration percentiles (``p<n>_seconds``) per start day."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles = percentile_approx("duration_seconds", fractions, QUANTILE_ACCURACY)
    return (
        summarize_sessions(actions)
        .groupBy("start_day")
        .agg(
            count("*").alias("session_count"),
            *(
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def find_frequent_search_terms(
    actions: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find search terms with support of at least ``1 / inverse_support`` (heavy hitters).

    Terms with half that support or less are never returned. The frequent-items sketch is sized to
    keep the error below a quarter of that support, and the cutoff is midway between the two bounds.
    """
    max_tracked = 20 * inverse_support
    top_k = 2 * inverse_support
    sketch = expr(f"approx_top_k_accumulate(term, {max_tracked})")
    top_terms = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        actions.filter(is_search())
        .select(normalized_keyword().alias("term"))
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("searches"))
        # Group by a constant: a global aggregate would run the combine on empty partitions and fail.
        .groupBy(lit("all"))
        .agg(top_terms.alias("leaders"), F.sum("searches").alias("total_searches"))
        .select(inline("leaders").alias("term", "search_estimate"), "total_searches")
        .filter(
            4 * inverse_support * col("search_estimate") >= 3 * col("total_searches")
        )
    )

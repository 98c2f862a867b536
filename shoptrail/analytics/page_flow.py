"""Page transitions and the conversion rates derived from them.

A hop is a transition from an action to the next action in its session, regardless of action type
or page. The conversion rate from page a to page b is the number of hops from a to b divided by the
number of actions on a, including those that end a session. Steps with no hops are omitted.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from shoptrail.analytics.actions import (
    filter_category_clicks,
    to_session_sequences,
    filter_valid_time_actions,
)
from shoptrail.analytics.audiences import filter_clicks_by_categories
from shoptrail.analytics.categories import top_categories
from shoptrail.operators.joins import join_skewed
from shoptrail.operators.ranking import top_per_group

DEFAULT_PATH = (1, 2, 3, 4, 5, 6)
EXIT = "exit"


def build_page_transitions(actions: DataFrame, *columns: str) -> DataFrame:
    """Return ``from_page`` and ``to_page`` per action; ``to_page`` is null at session end."""
    transitions = to_session_sequences(actions, "page_id", *columns).with_next(
        "page_id", "to_page"
    )
    return transitions.rows.withColumnRenamed("page_id", "from_page")


def build_page_hops(actions: DataFrame) -> DataFrame:
    """Build the edge table: one row per hop, numbered within its session by ``hop_no``."""
    transitions = (
        to_session_sequences(actions, "page_id")
        .with_position("hop_no")
        .with_next("page_id", "to_page")
    )
    return transitions.rows.filter(col("to_page").isNotNull()).select(
        "action_seq",
        "session_id",
        "hop_no",
        col("page_id").alias("from_page"),
        "to_page",
    )


def _path_steps(path: Sequence[int]) -> Column:
    steps = [list(step) for step in sorted(set(pairwise(path)))]
    return lit(steps).cast("array<array<bigint>>")


def is_path_step(path: Sequence[int]) -> Column:
    """Return whether ``from_page`` and ``to_page`` are consecutive on the path. Never null."""
    return array_contains(_path_steps(path), array("from_page", "to_page"))


def filter_path_hops(hops: DataFrame, path: Sequence[int]) -> DataFrame:
    return hops.filter(is_path_step(path))


def get_path_transitions(transitions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Return transitions from the path's non-final pages, with a null ``to_page`` if off-path."""
    outgoing = transitions.filter(col("from_page").isin(list(path[:-1])))
    return outgoing.withColumn("to_page", when(is_path_step(path), col("to_page")))


def filter_path_page_actions(actions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Filter to actions on the path's pages.

    Use the result only to count views. Hops must be built from all actions: a visitor who goes
    from page 3 to page 4 via page 20 has not taken the step from 3 to 4.
    """
    return actions.filter(col("page_id").isin(list(path)))


def page_view_counts(actions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return actions.groupBy(*per, "page_id").agg(count("*").alias("view_count"))


def count_hops(transitions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    hops = transitions.filter(col("to_page").isNotNull())
    return hops.groupBy(*per, "from_page", "to_page").agg(count("*").alias("hop_count"))


def attach_page_views(
    hop_counts: DataFrame, view_counts: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Join each hop count to the ``view_count`` of its source page, defaulting to 1."""
    source_views = view_counts.withColumnRenamed("page_id", "from_page")
    return join_skewed(hop_counts, source_views, [*per, "from_page"], "left").select(
        *hop_counts.columns, coalesce("view_count", lit(1)).alias("view_count")
    )


def conversion_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumn("conversion_rate", col("hop_count") / col("view_count"))


def count_path_steps(
    actions: DataFrame, path: Sequence[int], per: Sequence[str] = ()
) -> DataFrame:
    """Return ``hop_count`` and ``view_count`` for each step of the path."""
    hop_counts = count_hops(
        filter_path_hops(build_page_transitions(actions, *per), path), per
    )
    return attach_page_views(
        hop_counts, page_view_counts(filter_path_page_actions(actions, path), per), per
    )


def page_conversion(
    actions: DataFrame, path: Sequence[int] = DEFAULT_PATH, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the conversion rate for each step of the path.

    ``per`` groups the rates by columns of the hop's source action, such as its date.
    Hops and views come from a single aggregation, so the log is scanned once.
    """
    steps = get_path_transitions(build_page_transitions(actions, *per), path)
    counts = steps.groupBy(*per, "from_page", "to_page").agg(
        count("*").alias("hop_count")
    )
    return compute_conversion_rates(counts, per)


def page_transition_rates(actions: DataFrame) -> DataFrame:
    """Compute the site's transition matrix: the conversion rates between all page pairs."""
    hop_counts = count_hops(build_page_transitions(actions))
    return conversion_rates(attach_page_views(hop_counts, page_view_counts(actions)))


def multi_path_conversion(actions: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute step conversion rates for multiple paths, given as ``(path_id, step_no, page_id)``.

    The log is first aggregated to the transition matrix, so extra paths add no log processing.
    """
    next_page = lead("page_id").over(Window.partitionBy("path_id").orderBy("step_no"))
    steps = paths.select(
        "path_id",
        "step_no",
        col("page_id").alias("from_page"),
        next_page.alias("to_page"),
    )
    rates = page_transition_rates(actions)
    return steps.join(rates, ["from_page", "to_page"]).select(
        "path_id", "step_no", *rates.columns
    )


def top_category_page_conversion(
    actions: DataFrame, n: int = 10, path: Sequence[int] = DEFAULT_PATH
) -> DataFrame:
    """Compute path conversion rates for sessions that clicked each of the top ``n`` categories.

    Both sides of the join are pre-aggregated to a few rows per session, regardless of its length.
    """
    category_sessions = (
        filter_clicks_by_categories(
            filter_category_clicks(actions), top_categories(actions, n)
        )
        .select("category_id", "session_id")
        .distinct()
    )
    steps = get_path_transitions(build_page_transitions(actions), path)
    session_step_counts = steps.groupBy("session_id", "from_page", "to_page").count()
    transition_counts = (
        session_step_counts.join(category_sessions, "session_id")
        .groupBy("category_id", "from_page", "to_page")
        .agg(F.sum("count").alias("hop_count"))
    )
    return compute_conversion_rates(transition_counts, ["category_id"])


def compute_conversion_rates(
    transition_counts: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute rates from each step's ``hop_count``; null ``to_page`` rows count all other views."""
    view_count = F.sum("hop_count").over(Window.partitionBy(*per, "from_page"))
    has_hops = col("to_page").isNotNull() & (col("hop_count") > 0)
    return conversion_rates(
        transition_counts.withColumn("view_count", view_count).filter(has_hops)
    )


def find_path_drop_offs(
    actions: DataFrame, path: Sequence[int] = DEFAULT_PATH, k: int = 5
) -> DataFrame:
    """Return the top ``k`` drop-off destinations for each non-final page of the path."""
    destination = coalesce(col("to_page").cast("string"), lit(EXIT))
    drop_offs = (
        build_page_transitions(actions)
        .filter(col("from_page").isin(list(path[:-1])) & ~is_path_step(path))
        .groupBy("from_page", destination.alias("destination"))
        .agg(count("*").alias("drop_count"))
    )
    totals = drop_offs.groupBy("from_page").agg(F.sum("drop_count").alias("all_drops"))
    order_by = [desc("drop_count"), "destination"]
    share = col("drop_count") / col("all_drops")
    return (
        top_per_group(drop_offs, ["from_page"], order_by, k, "destination_rank")
        .join(totals, "from_page")
        .select(*drop_offs.columns, share.alias("drop_share"), "destination_rank")
    )


def conversion_drop_alerts(
    actions: DataFrame,
    path: Sequence[int] = DEFAULT_PATH,
    lookback_days: int = 7,
    min_deviations: float = 2.0,
) -> DataFrame:
    """Find days when a step's conversion rate fell significantly below its lookback-window rate.

    ``z_score`` comes from a two-proportion z-test. Unlike a daily rate table, this includes steps
    with zero hops, since they may be broken.
    """
    transitions = build_page_transitions(filter_valid_time_actions(actions), "acted_at")
    daily_counts = (
        transitions.withColumn("step", explode(_path_steps(path)))
        .filter(col("from_page") == col("step")[0])
        .groupBy(col("acted_at").cast("date").alias("action_day"), "step")
        .agg(
            count_if(col("to_page") == col("step")[1]).alias("hops"),
            count("*").alias("views"),
        )
    )
    lookback_window = (
        Window.partitionBy("step")
        .orderBy(unix_date("action_day"))
        .rangeBetween(-lookback_days, -1)
    )
    hops, views = col("hops"), col("views")
    prior_hops = col("prior_hops")
    prior_views = col("prior_views")
    pooled_rate = (hops + prior_hops) / (views + prior_views)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / views + 1 / prior_views)
    )
    return (
        daily_counts.withColumn("prior_hops", F.sum("hops").over(lookback_window))
        .withColumn("prior_views", F.sum("views").over(lookback_window))
        .select(
            "action_day",
            col("step")[0].alias("from_page"),
            col("step")[1].alias("to_page"),
            (hops / views).alias("conversion_rate"),
            (prior_hops / prior_views).alias("prior_rate"),
            try_divide(hops / views - prior_hops / prior_views, standard_error).alias(
                "z_score"
            ),
        )
        .filter(col("z_score") <= -min_deviations)
    )

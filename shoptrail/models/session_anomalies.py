"""Session anomaly scoring relative to all other sessions rather than by fixed rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from shoptrail.analytics.actions import to_session_sequences
from shoptrail.functions.actions import is_order, is_pay, mentioned_products
from shoptrail.functions.times import seconds_between, parse_strict_timestamp
from shoptrail.models.scaling import standard_scores
from shoptrail.operators.joins import join_skewed
from shoptrail.operators.tasks import bounded_tasks
from shoptrail.storage.scratch import materialize

SIGNALS = ("pace", "route", "basket", "payment")

# Smooth each session with this many average transitions, so that one outlier does not flag it.
_PRIOR_TRANSITIONS = 10


def session_anomaly_scores(actions: DataFrame) -> DataFrame:
    """Return one row per session with a z-score, ``<signal>_score``, for each signal.

    - pace: short intervals between actions.
    - route: rare page transitions.
    - basket: many products in the largest order or payment.
    - payment: more payments than orders.

    ``anomaly_score`` is the L2 norm of the positive scores, and ``main_signal`` is the signal with
    the highest score.
    """
    with bounded_tasks(actions.sparkSession, actions.count()):
        sessions = materialize(_compute_session_metrics(actions))
    mean_pace, mean_surprisal = sessions.agg(
        try_divide(F.sum("haste"), F.sum("timed_hops")),
        try_divide(F.sum("surprise"), F.sum("hops")),
    ).first()
    features = [
        _smoothed_excess("haste", "timed_hops", mean_pace),
        _smoothed_excess("surprise", "hops", mean_surprisal),
        log1p("largest_basket"),
        log1p(greatest("surplus_payments", lit(0))),
    ]
    scores = dict(zip(SIGNALS, standard_scores(sessions, features), strict=True))
    squared_scores = [F.pow(greatest(score, lit(0.0)), 2) for score in scores.values()]
    named_scores = [
        struct(z.alias("z"), lit(name).alias("name")) for name, z in scores.items()
    ]
    return sessions.select(
        "session_id",
        "action_count",
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        sqrt(sum(squared_scores)).alias("anomaly_score"),
        greatest(*named_scores)["name"].alias("main_signal"),
    )


def _smoothed_excess(
    total_col: str, count_col: str, global_mean: float | None
) -> Column:
    excess = coalesce(total_col, lit(0.0)) - col(count_col) * (global_mean or 0.0)
    return excess / (col(count_col) + _PRIOR_TRANSITIONS)


def _compute_session_metrics(actions: DataFrame) -> DataFrame:
    transitions = materialize(_aggregate_session_transitions(actions))
    transition_counts = (
        transitions.filter(col("to_page").isNotNull())
        .groupBy("from_page", "to_page")
        .agg(F.sum("move_count").alias("hop_count"))
    )
    page_totals = transition_counts.groupBy("from_page").agg(
        F.sum("hop_count").alias("departures")
    )
    surprisals = join_skewed(transition_counts, page_totals, "from_page").select(
        "from_page",
        "to_page",
        log(col("departures") / col("hop_count")).alias("surprise"),
    )
    return (
        join_skewed(transitions, surprisals, ["from_page", "to_page"], "left")
        .groupBy("session_id")
        .agg(
            F.sum("move_count").alias("action_count"),
            F.sum("timed_hops").alias("timed_hops"),
            F.sum("haste").alias("haste"),
            (F.sum("move_count") - 1).alias("hops"),
            F.sum(col("move_count") * col("surprise")).alias("surprise"),
            F.max("basket").alias("largest_basket"),
            F.sum("payment_balance").alias("surplus_payments"),
        )
    )


def _aggregate_session_transitions(actions: DataFrame) -> DataFrame:
    """Aggregate each session's actions by current page and next page."""
    basket_size = when(is_order() | is_pay(), array_size(mentioned_products()))
    enriched_actions = actions.withColumns(
        {
            "basket": coalesce(basket_size, lit(0)),
            "payment_balance": is_pay().cast("int") - is_order().cast("int"),
            "stop": struct(
                "page_id", parse_strict_timestamp(col("action_time")).alias("at")
            ),
        }
    )
    pace = -log1p(seconds_between(col("stop.at"), col("next_stop.at")))
    return (
        to_session_sequences(enriched_actions, "stop", "basket", "payment_balance")
        .with_next("stop", "next_stop")
        .rows.groupBy(
            "session_id",
            col("stop.page_id").alias("from_page"),
            col("next_stop.page_id").alias("to_page"),
        )
        .agg(
            count("*").alias("move_count"),
            count(pace).alias("timed_hops"),
            F.sum(pace).alias("haste"),
            F.max("basket").alias("basket"),
            F.sum("payment_balance").alias("payment_balance"),
        )
    )

"""Predict whether a session will place an order, based on its first three actions.

The model is a logistic regression on the pages, types and timing of those actions, and on how often
the user ordered in other sessions. Features are hashed, so model size does not grow with the
number of pages and unseen pages do not cause errors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    log1p,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from shoptrail.analytics.actions import SESSION_ORDER, filter_valid_time_actions
from shoptrail.functions.actions import action_type, is_order, is_search, is_signed_in
from shoptrail.functions.times import seconds_between
from shoptrail.models.logistic import positive_class_probability, fit_classifier
from shoptrail.operators.ranking import top_per_group
from shoptrail.storage.files import atomic_folder, literal
from shoptrail.storage.scratch import materialize

INITIAL_ACTION_COUNT = 3

# Smoothing prior: a user's history gets 50% weight at this many sessions.
_PRIOR_SESSIONS = 5
# L2 regularization strength, expressed as a prior precision so it is independent of the log size.
_PRIOR_PRECISION = 20


@dataclass(frozen=True)
class OrderPropensityModel:
    classifier: PipelineModel
    user_records: DataFrame

    @classmethod
    def fit(cls, actions: DataFrame) -> OrderPropensityModel:
        sessions = materialize(get_session_prefixes(actions))
        label = col("has_order").cast("double")
        session_count, order_rate = sessions.agg(count("*"), avg(label)).first()
        residual = label - (order_rate or 0)
        user_records = materialize(
            sessions.filter(is_signed_in())
            .groupBy("user_id")
            .agg(
                count("*").alias("past_sessions"),
                F.sum(residual).alias("order_surplus"),
            )
        )
        # Exclude each session from its own user's history to avoid target leakage.
        leave_one_out = {
            "past_sessions": col("past_sessions") - 1,
            "order_surplus": col("order_surplus") - residual,
        }
        examples = (
            _get_undecided_sessions(sessions, user_records)
            .withColumns(leave_one_out)
            .withColumns(_feature_columns())
            .select(label.alias("label"), *_feature_columns())
        )
        return cls(
            fit_classifier(examples, _PRIOR_PRECISION / (session_count + 1)),
            user_records,
        )

    def predict(self, actions: DataFrame) -> DataFrame:
        """Return ``order_probability`` and the actual ``has_order`` for each session.

        Only sessions with a full-length prefix that contains no order are scored.
        """
        sessions = _get_undecided_sessions(
            get_session_prefixes(actions), self.user_records
        )
        return self.classifier.transform(
            sessions.withColumns(_feature_columns())
        ).select(
            "session_id",
            "started_at",
            "has_order",
            positive_class_probability().alias("order_probability"),
        )

    def save(self, path: str) -> None:
        with atomic_folder(self.user_records.sparkSession, path) as staging_dir:
            self.classifier.save(f"{staging_dir}/classifier")
            self.user_records.write.parquet(f"{staging_dir}/user_records")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrderPropensityModel:
        classifier = PipelineModel.load(literal(f"{path}/classifier"))
        return cls(classifier, spark.read.parquet(literal(f"{path}/user_records")))


def get_session_prefixes(actions: DataFrame) -> DataFrame:
    """Return the ``pages`` and ``kinds`` of each session's first actions, and its ``has_order``.

    Actions with invalid timestamps are ignored.
    """
    kind = coalesce(action_type(), when(is_search(), "search").otherwise("view"))
    valid_actions = filter_valid_time_actions(actions).withColumn("kind", kind)
    steps = sort_array(collect_list(struct("step_no", "page_id", "kind")))
    prefixes = (
        top_per_group(
            valid_actions,
            ["session_id"],
            SESSION_ORDER,
            INITIAL_ACTION_COUNT,
            "step_no",
        )
        .groupBy("session_id")
        .agg(
            max_by("user_id", "step_no").alias("user_id"),
            F.min("acted_at").alias("started_at"),
            seconds_between(F.min("acted_at"), F.max("acted_at")).alias(
                "opening_seconds"
            ),
            steps["page_id"].cast("array<string>").alias("pages"),
            steps["kind"].alias("kinds"),
        )
    )
    order_sessions = valid_actions.filter(is_order()).select(
        "session_id", lit(True).alias("has_order")
    )
    return prefixes.join(order_sessions.distinct(), "session_id", "left").fillna(
        {"has_order": False}
    )


def _get_undecided_sessions(sessions: DataFrame, user_records: DataFrame) -> DataFrame:
    is_undecided = (size("kinds") == INITIAL_ACTION_COUNT) & ~array_contains(
        "kinds", "order"
    )
    return sessions.filter(is_undecided).join(user_records, "user_id", "left")


def _feature_columns() -> dict[str, Column]:
    user_bias = col("order_surplus") / (col("past_sessions") / _PRIOR_SESSIONS + 1)
    return {
        **{f"page_{step}": get("pages", step) for step in range(INITIAL_ACTION_COUNT)},
        **{f"kind_{step}": get("kinds", step) for step in range(INITIAL_ACTION_COUNT)},
        "route": array_join("pages", ","),
        "pace": log1p("opening_seconds"),
        "user_lean": coalesce(user_bias, lit(0.0)),
    }

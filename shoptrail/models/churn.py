"""Predict whether a signed-in user will be inactive for the next two weeks.

The model is trained on a snapshot of users two weeks before the end of the log, labelled by whether
they then churned. Features are time-decayed, so they are comparable across logs of any length.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    every,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from shoptrail.analytics.actions import filter_valid_time_actions
from shoptrail.functions.actions import is_pay, is_signed_in
from shoptrail.models.logistic import positive_class_probability, fit_classifier
from shoptrail.storage.files import atomic_folder, literal

INACTIVITY_DAYS = 14

_HALF_LIVES = (3, 10, 30)
_REG_PARAM = 1e-3
# Use this quantile of the action dates as the end of the log, so bad timestamps cannot shift it.
_LOG_END_QUANTILE = 0.999


@dataclass(frozen=True)
class ChurnModel:
    classifier: PipelineModel

    @classmethod
    def fit(cls, actions: DataFrame, as_of_date: date | None = None) -> ChurnModel:
        """Train on actions before ``as_of_date``, which defaults to the day after the log ends."""
        users = _build_user_features(
            actions,
            (as_of_date or _get_day_after_log_end(actions))
            - timedelta(INACTIVITY_DAYS),
        )
        label = col("has_churned").cast("double").alias("label")
        return cls(fit_classifier(users.select(label, *_feature_columns()), _REG_PARAM))

    def predict(self, actions: DataFrame, as_of_date: date | None = None) -> DataFrame:
        """Return the churn probability and outcome so far for users seen before ``as_of_date``."""
        predictions = self.classifier.transform(
            _build_user_features(actions, as_of_date or _get_day_after_log_end(actions))
        )
        probability = positive_class_probability().alias("churn_probability")
        return predictions.select("user_id", "idle_days", "has_churned", probability)

    def save(self, path: str) -> None:
        with atomic_folder(SparkSession.active(), path) as staging_dir:
            self.classifier.save(f"{staging_dir}/classifier")

    @classmethod
    def load(cls, _spark: SparkSession, path: str) -> ChurnModel:
        return cls(PipelineModel.load(literal(f"{path}/classifier")))


def _get_day_after_log_end(actions: DataFrame) -> date:
    last_day = percentile_approx(col("acted_at").cast("date"), _LOG_END_QUANTILE)
    return (
        filter_valid_time_actions(actions).agg(last_day).first()[0] or date.today()
    ) + timedelta(1)


def _build_user_features(actions: DataFrame, as_of_date: date) -> DataFrame:
    """Build user features from activity before ``as_of_date``, and labels from later activity."""
    days_ago = datediff(lit(as_of_date), col("acted_at").cast("date")).cast("long")
    return (
        filter_valid_time_actions(actions.filter(is_signed_in()))
        .filter(days_ago > -INACTIVITY_DAYS)
        .groupBy("user_id", when(days_ago > 0, days_ago).alias("age"))
        .agg(count("*").alias("rows"), count_if(is_pay()).alias("pays"))
        .groupBy("user_id")
        .agg(
            F.min("age").alias("idle_days"),
            every(col("age").isNotNull()).alias("has_churned"),
            *(feature.alias(name) for name, feature in _feature_columns().items()),
        )
        .filter(col("idle_days").isNotNull())
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature aggregations over a user's active days.

    Days on or after the as-of date have a null ``age`` and are ignored.
    """

    def log_decayed_sum(value: Column, half_life: int) -> Column:
        return log1p(F.sum(value * 0.5 ** (col("age") / half_life)))

    return {
        "idleness": log(F.min("age")),
        "volume": log_decayed_sum(col("rows"), _HALF_LIVES[-1]),
        "buying": log_decayed_sum(col("pays"), _HALF_LIVES[-1]),
        **{
            f"presence_{half_life}": log_decayed_sum(lit(1), half_life)
            for half_life in _HALF_LIVES
        },
    }

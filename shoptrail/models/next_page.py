"""Predict the page a visitor will open next, for prefetching.

The model is a rule table that backs off from the most specific context to the least: previous and
current page, current page only, then a global default. A rule of the first kind is kept only if it
significantly outperforms the page-level rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, sqrt, struct, when

from shoptrail.analytics.actions import to_session_sequences, filter_valid_time_actions
from shoptrail.operators.joins import join_skewed
from shoptrail.storage.files import atomic_folder, literal
from shoptrail.storage.scratch import materialize

# Minimum sign-test z-score for a more specific rule to override the page-level rule.
_MIN_COUNT_MARGIN = 3


@dataclass(frozen=True)
class NextPageModel:
    """Next-page predictor backed by a rule table.

    ``rules`` has ``previous_page``, ``page_id`` and ``predicted_page``; null keys match any page.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, actions: DataFrame) -> NextPageModel:
        transitions = _extract_page_transitions(actions).groupBy(
            "previous_page", "page_id", "next_page"
        )
        counts = materialize(transitions.count())
        page_rules = _predict_pages_by_context(counts, "page_id")
        default_rule = _predict_pages_by_context(counts)

        matches_page_rule = col("next_page") == col("predicted_page")
        top_count = F.max("count")
        baseline_count = F.sum(when(matches_page_rule, col("count")).otherwise(0))
        route_rules = (
            join_skewed(
                counts.filter(col("previous_page").isNotNull()), page_rules, "page_id"
            )
            .groupBy("previous_page", "page_id")
            .agg(
                _most_frequent_next_page(),
                ((top_count - baseline_count) / sqrt(top_count + baseline_count)).alias(
                    "lead"
                ),
            )
            .filter(col("lead") >= _MIN_COUNT_MARGIN)
            .drop("lead")
        )
        fallback_rules = page_rules.unionByName(default_rule, allowMissingColumns=True)
        return cls(
            materialize(
                route_rules.unionByName(fallback_rules, allowMissingColumns=True)
            )
        )

    def predict(self, actions: DataFrame) -> DataFrame:
        """Return ``predicted_page`` and the actual ``next_page`` for each action.

        Actions with an invalid timestamp or no next page are excluded.
        """
        any_previous = col("previous_page").isNull()
        any_page = col("page_id").isNull()
        route_rules = self.rules.filter(~any_previous).withColumnRenamed(
            "predicted_page", "by_route"
        )
        page_rules = self.rules.filter(any_previous & ~any_page).select(
            "page_id", col("predicted_page").alias("by_page")
        )
        default_page = self.rules.filter(any_page).select("predicted_page").scalar()
        return (
            _extract_page_transitions(actions)
            .join(route_rules, ["previous_page", "page_id"], "left")
            .join(page_rules, "page_id", "left")
            .withColumn("predicted_page", coalesce("by_route", "by_page", default_page))
            .select("action_seq", "acted_at", "page_id", "next_page", "predicted_page")
        )

    def save(self, path: str) -> None:
        with atomic_folder(self.rules.sparkSession, path) as staging_dir:
            self.rules.write.parquet(f"{staging_dir}/rules")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextPageModel:
        return cls(spark.read.parquet(literal(f"{path}/rules")))


def _extract_page_transitions(actions: DataFrame) -> DataFrame:
    return (
        to_session_sequences(filter_valid_time_actions(actions), "acted_at", "page_id")
        .with_previous("page_id", "previous_page")
        .with_next("page_id", "next_page")
        .rows.filter(col("next_page").isNotNull())
    )


def _most_frequent_next_page() -> Column:
    return min_by("next_page", struct(-col("count"), "next_page")).alias(
        "predicted_page"
    )


def _predict_pages_by_context(counts: DataFrame, *context_cols: str) -> DataFrame:
    totals = counts.groupBy(*context_cols, "next_page").agg(
        F.sum("count").alias("count")
    )
    return totals.groupBy(*context_cols).agg(_most_frequent_next_page())

"""Search keyword classification, trained on the clicks that immediately follow searches.

Features are extracted from a keyword at three levels: full text, words and character trigrams.
Each feature votes for its most frequently clicked category, weighted by confidence. Word and
trigram features let the model handle misspellings and new combinations of words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    inline,
    lit,
    md5,
    min_by,
    regexp_extract_all,
    size,
    split,
    struct,
    try_divide,
)

from shoptrail.analytics.actions import (
    to_session_sequences,
    filter_valid_time_actions,
    fill_null_sentinels,
)
from shoptrail.functions.actions import is_present, normalized_keyword
from shoptrail.operators.joins import join_skewed
from shoptrail.schema import NULL_SENTINELS
from shoptrail.storage.files import atomic_folder, literal
from shoptrail.storage.scratch import materialize

# Each level's weight is split evenly among its features. Level 'any' is a single fallback feature
# shared by all keywords, with a weight so small that it decides only when no other is known.
_LEVEL_WEIGHTS = {"keyword": 2.0, "word": 2.0, "trigram": 2.0, "any": 1e-9}


@dataclass(frozen=True)
class SearchCategoryModel:
    """Weighted voting classifier that maps search keywords to categories.

    ``votes`` holds the ``category`` and confidence (``firmness``) for each known ``level`` and
    feature (``cue``).
    """

    votes: DataFrame

    @classmethod
    def fit(cls, actions: DataFrame) -> SearchCategoryModel:
        click_counts = (
            clicked_searches(actions).groupBy("term", "clicked_category").count()
        )
        top_category = min_by(
            "clicked_category", struct(-col("clicks"), "clicked_category")
        )
        confidence = F.pow(F.max("clicks") / (F.sum("clicks") + 1), 2)
        votes = (
            _explode_features(click_counts)
            .groupBy("level", "cue", "clicked_category")
            .agg(F.sum("count").alias("clicks"))
            .groupBy("level", "cue")
            .agg(top_category.alias("category"), confidence.alias("firmness"))
        )
        return cls(materialize(votes))

    def predict(self, actions: DataFrame) -> DataFrame:
        """Return the rows that have a ``search_keyword``, with ``predicted_category`` added."""
        searches = actions.filter(is_present("search_keyword"))
        # Key features by a hash of the term to avoid copying a long keyword once per character.
        term = normalized_keyword()
        normalized = searches.withColumns({"term": term, "term_id": md5(term)})
        # Decimal sums are order-independent, so near ties resolve deterministically.
        vote = (col("say") * col("firmness")).cast("decimal(28,18)")
        top_category = min_by("category", struct(-col("score"), "category"))
        predictions = (
            _explode_features(normalized.select("term_id", "term").distinct())
            .join(self.votes, ["level", "cue"])
            .groupBy("term_id", "category")
            .agg(F.sum(vote).alias("score"))
            .groupBy("term_id")
            .agg(top_category.alias("predicted_category"))
        )
        joined = join_skewed(normalized, predictions, "term_id", "left")
        return joined.select(*searches.columns, "predicted_category")

    def save(self, path: str) -> None:
        with atomic_folder(self.votes.sparkSession, path) as staging_dir:
            self.votes.write.parquet(f"{staging_dir}/votes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SearchCategoryModel:
        return cls(spark.read.parquet(literal(f"{path}/votes")))


def clicked_searches(actions: DataFrame) -> DataFrame:
    """Return searches immediately followed by a click, labeled with its ``clicked_category``.

    Only actions with valid timestamps are considered.
    """
    valid_actions = fill_null_sentinels(filter_valid_time_actions(actions))
    was_clicked = col("clicked_category") != NULL_SENTINELS["click_category_id"]
    return (
        to_session_sequences(
            valid_actions, "acted_at", "search_keyword", "click_category_id"
        )
        .with_next("click_category_id", "clicked_category")
        .rows.filter(is_present("search_keyword") & was_clicked)
        .withColumn("term", normalized_keyword())
        .select("action_seq", "acted_at", "search_keyword", "term", "clicked_category")
    )


def _build_level_struct(level: str, features: Column) -> Column:
    return struct(
        lit(level).alias("level"),
        lit(_LEVEL_WEIGHTS[level]).alias("level_say"),
        array_distinct(features).alias("cues"),
    )


def _explode_features(terms: DataFrame) -> DataFrame:
    padded = concat(lit(" "), "term", lit(" "))
    levels = array(
        _build_level_struct("keyword", array("term")),
        _build_level_struct("word", split("term", " ")),
        _build_level_struct(
            "trigram", regexp_extract_all(padded, lit("(?s)(?=(...))."))
        ),
        _build_level_struct("any", array(lit(""))),
    )
    return terms.select("*", inline(levels)).select(
        *terms.columns,
        "level",
        try_divide("level_say", size("cues")).alias("say"),
        explode("cues").alias("cue"),
    )

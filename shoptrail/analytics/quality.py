"""Data quality metrics for the action log, used to assess the reliability of daily reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from shoptrail.analytics.actions import with_action_timestamp, fill_null_sentinels
from shoptrail.functions.actions import is_click, is_present, is_product_click
from shoptrail.functions.times import HOUR, seconds
from shoptrail.operators.tasks import bounded_tasks
from shoptrail.schema import CATEGORY_FIELDS, LOG_FIELDS
from shoptrail.storage.scratch import materialize


def log_quality_report(
    actions: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    late_seconds: int = HOUR,
) -> DataFrame:
    """Count malformed, late, ambiguous, duplicate and unmatched rows per ``received_day``."""
    df = actions.withColumn("received_day", col("received_at").cast("date"))
    report = (
        _check_row_quality(df, late_seconds)
        .join(_count_distinct_actions(df), "received_day", "left")
        .withColumn("resent_rows", col("row_count") - coalesce("originals", lit(0)))
        .drop("originals")
    )
    category_id = when(is_click(), col("click_category_id"))
    product_id = when(is_product_click(), col("click_product_id"))
    lookups = {
        "unknown_category": (category_id, categories.select("category_id")),
        "unknown_product": (product_id, products.select("product_id")),
        "unknown_city": (col("city_id"), cities.select("city_id")),
    }
    # Nearly all actions are distinct, so each deduplication task holds all of its input rows.
    with bounded_tasks(actions.sparkSession, actions.count()):
        return materialize(
            report.join(
                _count_unmatched_ids(df, lookups), "received_day", "left"
            ).fillna(0)
        )


def _check_row_quality(df: DataFrame, late_seconds: int) -> DataFrame:
    """Count the rows that fail each row-level check, per day."""
    acted_at = col("acted_at")
    expected_date = acted_at.cast("date").cast("string")
    action_type_count = sum(is_present(field).cast("int") for field in CATEGORY_FIELDS)
    return (
        with_action_timestamp(df)
        .groupBy("received_day")
        .agg(
            count("*").alias("row_count"),
            count_if(acted_at.isNull()).alias("bad_time"),
            count_if(col("action_date") != expected_date).alias("wrong_date"),
            count_if(col("received_at") > acted_at + seconds(late_seconds)).alias(
                "late_rows"
            ),
            count_if(action_type_count > 1).alias("several_kinds"),
        )
    )


def _count_distinct_actions(df: DataFrame) -> DataFrame:
    """Count first occurrences of actions per day. All other rows are duplicates."""
    return (
        fill_null_sentinels(df)
        .groupBy(*LOG_FIELDS)
        .agg(min_by("received_day", "action_seq").alias("received_day"))
        .groupBy("received_day")
        .agg(count("*").alias("originals"))
    )


def _count_unmatched_ids(
    df: DataFrame, lookups: Mapping[str, tuple[Column, DataFrame]]
) -> DataFrame:
    """Count rows whose id is missing from the corresponding lookup table, per day and check.

    All checks share one scan, and rows are aggregated by day and id before the join.
    """
    key_structs = [
        struct(lit(check), key.alias("key")) for check, (key, _) in lookups.items()
    ]
    lookup_dfs = [
        ids.select(lit(check), ids[0], lit(True)) for check, (_, ids) in lookups.items()
    ]
    valid_keys = (
        reduce(DataFrame.union, lookup_dfs).distinct().toDF("fault", "key", "is_listed")
    )
    return (
        df.select("received_day", inline(array(*key_structs)).alias("fault", "key"))
        .dropna(subset="key")
        .groupBy("received_day", "fault", "key")
        .count()
        .join(valid_keys, ["fault", "key"], "left")
        .filter(col("is_listed").isNull())
        .groupBy("received_day")
        .pivot("fault", list(lookups))
        .sum("count")
    )

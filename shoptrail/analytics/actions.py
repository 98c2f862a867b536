"""Action log transformations shared by the analytics modules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.functions.actions import (
    action_type,
    clicked_category,
    is_click,
    is_product_click,
)
from shoptrail.functions.times import parse_strict_timestamp
from shoptrail.operators.sequences import Sequences
from shoptrail.schema import NULL_SENTINELS, LOG_FIELDS

# Sort on the raw time string so that rows with malformed timestamps still have a defined order.
SESSION_ORDER = ("action_time", "action_seq")


def to_session_sequences(actions: DataFrame, *columns: str) -> Sequences:
    """Build one ordered action sequence per session id, retaining ``columns``."""
    projected = actions.select("session_id", *SESSION_ORDER, *columns)
    return Sequences.of(projected, ["session_id"], SESSION_ORDER)


def with_action_timestamp(actions: DataFrame) -> DataFrame:
    """Add ``acted_at``, which is null where ``action_time`` is malformed."""
    return actions.withColumn("acted_at", parse_strict_timestamp(col("action_time")))


def filter_valid_time_actions(actions: DataFrame) -> DataFrame:
    """Return actions with a valid timestamp, parsed into ``acted_at``."""
    return with_action_timestamp(actions).filter(col("acted_at").isNotNull())


def classify_actions(actions: DataFrame) -> DataFrame:
    """Return clicks, orders and payments, each labelled with a single ``action_type``."""
    return actions.withColumn("action_type", action_type()).filter(
        col("action_type").isNotNull()
    )


def filter_category_clicks(actions: DataFrame) -> DataFrame:
    """Return category clicks, adding the clicked category as the string column ``category_id``."""
    return actions.filter(is_click()).withColumn("category_id", clicked_category())


def product_clicks(actions: DataFrame) -> DataFrame:
    """Return product clicks, adding the clicked product as ``product_id``."""
    return actions.filter(is_product_click()).withColumn(
        "product_id", col("click_product_id")
    )


def fill_null_sentinels(actions: DataFrame) -> DataFrame:
    """Replace nulls with sentinel values so that redelivered copies of an action compare equal."""
    return actions.fillna(NULL_SENTINELS)


def distinct_actions(actions: DataFrame) -> DataFrame:
    """Deduplicate actions on ``LOG_FIELDS``, returning only those columns."""
    return fill_null_sentinels(actions).select(*LOG_FIELDS).distinct()

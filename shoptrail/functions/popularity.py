"""Column expressions for ranking popularity by clicks, then orders, then payments."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from shoptrail.schema import ACTION_TYPES, COUNT_COLUMNS


def action_type_indicators() -> dict[str, Column]:
    """Map each count column to a 0/1 indicator for the ``action_type`` it counts."""
    return {
        column: (col("action_type") == action_type).cast("long")
        for action_type, column in zip(ACTION_TYPES, COUNT_COLUMNS, strict=True)
    }


def summed_counts() -> list[Column]:
    return [F.sum(column).alias(column) for column in COUNT_COLUMNS]


def popularity_sort_order(tie_breaker: str) -> list[Column]:
    return [*(desc(column) for column in COUNT_COLUMNS), asc(tie_breaker)]

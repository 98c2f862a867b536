"""Schemas for the action log and related tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ANONYMOUS_USER = 0
COOKIELESS_SESSION = "00000000-0000-0000-0000-000000000000"

# Action types that reference categories, in priority order, and their columns.
ACTION_TYPES = ("click", "order", "pay")
CATEGORY_FIELDS = ("click_category_id", "order_category_ids", "pay_category_ids")
COUNT_COLUMNS = ("click_count", "order_count", "pay_count")
COUNTS_DDL = ", ".join(f"{column} bigint" for column in COUNT_COLUMNS)

# The sentinel that represents a missing value in each optional log field.
NULL_SENTINELS = {
    "search_keyword": "null",
    "click_category_id": -1,
    "click_product_id": -1,
    "order_category_ids": "null",
    "order_product_ids": "null",
    "pay_category_ids": "null",
    "pay_product_ids": "null",
}


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The tab-separated fields of a log line, in order.
LOG_TYPES = {
    "action_date": StringType(),
    "user_id": LongType(),
    "session_id": StringType(),
    "page_id": LongType(),
    "action_time": StringType(),
    "search_keyword": StringType(),
    "click_category_id": LongType(),
    "click_product_id": LongType(),
    "order_category_ids": StringType(),
    "order_product_ids": StringType(),
    "pay_category_ids": StringType(),
    "pay_product_ids": StringType(),
    "city_id": LongType(),
}
LOG_FIELDS = tuple(LOG_TYPES)
NUMERIC_FIELDS = tuple(name for name in LOG_FIELDS if LOG_TYPES[name] == LongType())
LOG_DDL = ", ".join(f"{name} {LOG_TYPES[name].simpleString()}" for name in LOG_FIELDS)

ACTION_SCHEMA = _build_schema(
    action_seq=LongType(), **LOG_TYPES, received_at=TimestampNTZType()
)

TABLE_SCHEMAS = {
    "visit_actions": ACTION_SCHEMA,
    "action_lines": _build_schema(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "page_paths": _build_schema(
        path_id=LongType(), step_no=LongType(), page_id=LongType()
    ),
    "products": _build_schema(
        product_id=LongType(), category_id=LongType(), product_name=StringType()
    ),
    "categories": _build_schema(
        category_id=LongType(), parent_id=LongType(), category_name=StringType()
    ),
    "cities": _build_schema(
        city_id=LongType(), city_name=StringType(), area=StringType()
    ),
    "product_prices": _build_schema(
        price_id=LongType(),
        product_id=LongType(),
        valid_from=TimestampNTZType(),
        price_cents=LongType(),
    ),
    "experiment_assignments": _build_schema(
        assignment_id=LongType(),
        experiment_id=LongType(),
        session_id=StringType(),
        variant=StringType(),
    ),
    "erasure_requests": _build_schema(
        request_id=LongType(), user_id=LongType(), requested_at=TimestampNTZType()
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, expected_schema: StructType) -> None:
    """Raise a single error listing all missing or mistyped columns. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))

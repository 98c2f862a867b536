"""Per-key streaming history, with a cost that scales with batch size rather than history size.

Spark's state store holds each key's rows, up to a limit (``DEFAULT_MAX_STATE_ROWS`` by default),
and emits them whenever a batch updates the key. For a key that overflows the limit, such as the
session shared by all cookieless clients, it provides only the days, and the job looks up the rows
in a table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_set,
    concat,
    count,
    current_timestamp,
    expr,
    flatten,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    unix_millis,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from shoptrail.functions.times import day_label

MAX_STATE_ROWS_SETTING = "spark.shoptrail.maxStateRows"
DEFAULT_MAX_STATE_ROWS = 1_000

_STATE_FORMAT_VERSION = 2
_STATE_COLUMNS = ("kept", "days", "row_count", "batch_time")


class HistoryBatch(NamedTuple):
    """A micro-batch from ``with_history_state``, split into input rows and per-key state."""

    # The input rows of this batch.
    new: DataFrame
    # Updated keys within the row limit, each with a ``history``: an unordered array of all its rows
    # so far. Each element has the non-key columns, then an ``is_new`` flag for this batch's rows.
    remembered: DataFrame
    # Updated keys over the limit, each with the sorted ``days`` and ``row_count`` of all its rows.
    crowded: DataFrame


def state_rows(stream: DataFrame) -> int:
    """Return the maximum number of rows retained per key in the state store."""
    return int(
        stream.sparkSession.conf.get(
            MAX_STATE_ROWS_SETTING, str(DEFAULT_MAX_STATE_ROWS)
        )
    )


def get_state_layout(stream: DataFrame) -> list[int]:
    """Return the state format version and row limit, which are part of a job's identity."""
    return [_STATE_FORMAT_VERSION, state_rows(stream)]


def with_history_state(
    stream: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Union the stream with its per-key state. Use in update mode with ``split_history_batch``."""
    max_state_rows = state_rows(stream)
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    batch_time = unix_millis(current_timestamp())
    values = [*(col(name) for name in stream.columns if name not in keys), batch_time]
    row_json = to_json(struct(*(value.alias(str(i)) for i, value in enumerate(values))))
    # The sketch is exact up to its capacity, and stops growing beyond that.
    item_counts = expr(f"approx_top_k(packed, {max_state_rows}, {2 * max_state_rows})")
    repeated_items = transform(
        item_counts, lambda row: array_repeat(row["item"], row["count"].cast("int"))
    )
    history_json = concat(lit("["), array_join(flatten(repeated_items), ","), lit("]"))
    state_df = (
        stream.withColumn("packed", row_json)
        .groupBy(*keys)
        .agg(
            when(count("*") <= max_state_rows, history_json).alias("kept"),
            sort_array(collect_set(day_label(col(time_column)))).alias("days"),
            count("*").alias("row_count"),
        )
        .withColumn("batch_time", batch_time)
    )
    return stream.unionByName(state_df, allowMissingColumns=True)


def split_history_batch(batch_df: DataFrame, keys: Sequence[str]) -> HistoryBatch:
    is_state_row = col("row_count").isNotNull()
    has_history = col("kept").isNotNull()
    new_rows = batch_df.filter(~is_state_row).drop(*_STATE_COLUMNS)
    value_columns = [name for name in new_rows.columns if name not in keys]
    fields = batch_df.select(*value_columns, "batch_time").schema
    json_schema = StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(fields)]
    )
    history = transform(
        from_json("kept", ArrayType(json_schema)),
        lambda row: struct(
            *(row[str(i)].alias(name) for i, name in enumerate(value_columns)),
            (row[str(len(value_columns))] == col("batch_time")).alias("is_new"),
        ),
    )
    return HistoryBatch(
        new_rows,
        batch_df.filter(has_history).select(*keys, history.alias("history")),
        batch_df.filter(is_state_row & ~has_history).select(*keys, "days", "row_count"),
    )

"""Readers for the shop's Parquet tables, stored in a single folder as ``<name>.parquet``."""

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, struct

from shoptrail.functions.times import day_label
from shoptrail.schema import (
    ACTION_SCHEMA,
    TABLE_SCHEMAS,
    SchemaMismatchError,
    require_columns,
)
from shoptrail.storage import files
from shoptrail.storage.action_tables import ACTION_TABLES
from shoptrail.storage.batches import BatchStore, Table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_actions")


def create_local_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings, using JSON to avoid Python workers."""
    parsed_rows = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def read_validated_actions(
    spark: SparkSession, path: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read actions from a batch store or Parquet table, optionally filtered to ``days``.

    Fails fast if a column is missing or has the wrong type.
    """
    if BatchStore(spark, path).has_batch(0):
        return read_stored_actions(spark, path, days)
    actions = spark.read.parquet(
        files.literal(path) if files.exists(spark, path) else path
    )
    require_columns(actions, ACTION_SCHEMA)
    if days is not None:
        actions = actions.filter(day_label(col("action_date")).isin(list(days)))
    return actions.select(ACTION_SCHEMA.names)


def get_action_table(store: BatchStore) -> Table:
    """Return the definition of the store's action table. There must be exactly one."""
    stored_tables = [table for table in ACTION_TABLES if store.holds(table)]
    if len(stored_tables) != 1:
        raise SchemaMismatchError(
            f"{store.root} holds {len(stored_tables)} action tables instead of one"
        )
    return stored_tables[0]


def read_stored_actions(
    spark: SparkSession, root: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read a store's actions with the columns analytics need, optionally filtered to ``days``."""
    store = BatchStore(spark, root)
    return as_typed_actions(store.read(get_action_table(store), days))


def as_typed_actions(actions: DataFrame) -> DataFrame:
    """Add a file-and-line ``action_seq`` sort key and a null ``received_at`` to log file rows."""
    if "action_seq" in actions.columns:
        return actions
    null_timestamp = lit(None).cast("timestamp_ntz")
    missing_columns = {
        "action_seq": struct("file_name", "line_no"),
        "received_at": null_timestamp,
    }
    return actions.withColumns(missing_columns).select(ACTION_SCHEMA.names)


def stream_actions(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream actions from Parquet files arriving in a folder."""
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)

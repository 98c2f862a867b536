"""Table definitions for storing the action log, each partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shoptrail.functions.times import verbatim_day_label
from shoptrail.schema import LOG_DDL, LOG_FIELDS
from shoptrail.storage.batches import Table


def _merge_duplicates(actions: DataFrame) -> DataFrame:
    return (
        actions.groupBy(*LOG_FIELDS)
        .agg(
            F.min(struct("file_name", "line_no")).alias("first_copy"),
            F.sum("copy_count").alias("copy_count"),
        )
        .select("first_copy.*", *LOG_FIELDS, "copy_count")
    )


# One row per valid log line.
ACTIONS = Table(
    "actions", f"file_name string, line_no bigint, {LOG_DDL}", day_column="action_date"
)

# Deduplicated actions, each with its occurrence count and the position of its first occurrence.
MERGED_ACTIONS = Table(
    "merged_actions",
    f"{ACTIONS.schema}, copy_count bigint",
    day_column="action_date",
    combine=_merge_duplicates,
)

# Typed actions, stored exactly as received.
RECEIVED_ACTIONS = Table(
    "received_actions",
    f"action_seq bigint, {LOG_DDL}, received_at timestamp_ntz",
    day_column="action_date",
    label=verbatim_day_label,
)

ACTION_TABLES = (RECEIVED_ACTIONS, ACTIONS, MERGED_ACTIONS)

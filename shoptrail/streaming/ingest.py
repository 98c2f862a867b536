"""Streaming ingestion into the action table: parse incoming files and deduplicate actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.actions import fill_null_sentinels
from shoptrail.jobs.ingest import append_log
from shoptrail.schema import LOG_DDL, LOG_FIELDS
from shoptrail.session import spark_settings
from shoptrail.sources.log_files import with_row_id
from shoptrail.sources.parsing import ParsedLog
from shoptrail.storage.batches import Batch, BatchStore, Table
from shoptrail.streaming.runner import start_job

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

# Sorting clusters each session's actions together, which improves compression.
DISTINCT_ACTIONS = Table(
    "distinct_actions",
    LOG_DDL,
    day_column="action_date",
    lookup_by=("session_id", "action_time"),
)


def start_log_ingest(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming line exactly once to the action table or the quarantine table."""

    def process_batch(batch_df: DataFrame, _store: BatchStore, batch: Batch) -> None:
        append_log(ParsedLog(with_row_id(batch_df)), batch)

    return start_job(
        lines, output_dir, process_batch, interval, ["log_ingest"], stage_rows=False
    )


def start_dedupe_actions(
    actions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and append actions, regardless of how late the duplicates arrive.

    The state store tracks the batch in which each action was first seen. Unlike ``dropDuplicates``,
    aggregation combines duplicates before the shuffle, so a heavily repeated action causes no skew.
    """

    def process_batch(batch_df: DataFrame, _store: BatchStore, batch: Batch) -> None:
        # The day-partitioned write needs adaptive execution, which the stream's session disables.
        aqe_settings = {
            _ADAPTIVE_SETTING: actions.sparkSession.conf.get(_ADAPTIVE_SETTING)
        }
        with spark_settings(batch_df.sparkSession, aqe_settings):
            batch.write(DISTINCT_ACTIONS, batch_df.filter("is_new"))

    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    timestamped_actions = fill_null_sentinels(actions).withColumn(
        "batch_time", current_timestamp()
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    distinct_actions = timestamped_actions.groupBy(*LOG_FIELDS).agg(
        is_new.alias("is_new")
    )
    job_identity = ["dedupe_actions"]
    return start_job(
        distinct_actions,
        output_dir,
        process_batch,
        interval,
        job_identity,
        "update",
        stage_rows=False,
    )

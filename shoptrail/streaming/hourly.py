"""Hourly category counts by event time, with rows that arrive too late quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.actions import with_action_timestamp
from shoptrail.analytics.categories import category_counts, aggregate_category_counts
from shoptrail.functions.times import HOUR, floor_time, seconds
from shoptrail.schema import COUNTS_DDL, LOG_DDL
from shoptrail.storage.batches import Batch, BatchStore, Table, collect_day_labels
from shoptrail.storage.scratch import materialize
from shoptrail.streaming.runner import start_job

HOURLY_COUNTS = Table(
    "hourly_counts",
    f"window_start timestamp_ntz, category_id string, {COUNTS_DDL}",
    day_column="window_start",
    replaces=True,
)
QUARANTINED_ACTIONS = Table(
    "set_aside",
    f"action_seq bigint, {LOG_DDL}, received_at timestamp_ntz, reason string",
)


def start_hourly_category_counts(
    actions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    late_seconds: int = 2 * HOUR,
) -> StreamingQuery:
    """Maintain click, order and payment counts per category and hour.

    A row is marked 'too_late' based on its ``received_at`` rather than a watermark, so a backlog
    or replay produces the same counts. Excluded rows are written to the quarantine table.
    """
    acted_at = col("acted_at")
    is_too_late = col("received_at") > acted_at + seconds(late_seconds)
    quarantine_reason = when(acted_at.isNull(), "bad_time").when(
        is_too_late, "too_late"
    )

    def process_batch(batch_df: DataFrame, store: BatchStore, batch: Batch) -> None:
        valid_actions = batch_df.filter(col("reason").isNull())
        windowed_actions = valid_actions.withColumn(
            "window_start", floor_time(acted_at, HOUR)
        )
        new_counts = materialize(
            aggregate_category_counts(windowed_actions, ["window_start"])
        )
        existing_counts = store.read(
            HOURLY_COUNTS, collect_day_labels(new_counts, "window_start")
        )
        batch.write(
            HOURLY_COUNTS,
            category_counts(existing_counts.unionByName(new_counts), ["window_start"]),
        )
        batch.write(QUARANTINED_ACTIONS, batch_df.filter(col("reason").isNotNull()))

    tagged_actions = with_action_timestamp(actions).withColumn(
        "reason", quarantine_reason
    )
    return start_job(
        tagged_actions,
        output_dir,
        process_batch,
        interval,
        ["hourly_counts", late_seconds],
    )

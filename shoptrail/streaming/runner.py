"""Exactly-once output for the streaming jobs.

Spark may redeliver a micro-batch after a restart. Each one is committed to the job's
``BatchStore`` under Spark's batch ID, which makes the write idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.session import spark_settings
from shoptrail.storage import files
from shoptrail.storage.batches import Batch, BatchStore
from shoptrail.storage.scratch import scratch_path, scratch_scope

ApplyBatch = Callable[[DataFrame, BatchStore, Batch], None]

# The jobs accept arbitrarily late rows, so state is stored on disk unless the caller overrides it.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The key count is only a metric, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing speeds up commits, but every restart must replay the changelog key by key.
# An availableNow job saves snapshots instead, and resumes directly from those.
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def start_job(
    stream: DataFrame,
    output_dir: str,
    process_batch: ApplyBatch,
    interval: str | None,
    job_identity: Sequence[str | int],
    output_mode: str = "append",
    stage_rows: bool = True,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, store, batch)`` once per micro-batch and commit its writes.

    With an ``interval`` such as '1 minute', the job runs until stopped. Without one, it processes
    the available input and terminates. ``job_identity`` is the job's name and the options that
    affect its output; an output directory can only be resumed with its original identity.

    Rows are staged in a scratch table so that ``process_batch`` can read them repeatedly. Disable
    ``stage_rows`` if it reads them only once.
    """
    spark = stream.sparkSession
    store = BatchStore(spark, output_dir)
    checkpoint_dir = f"{output_dir}/_checkpoint"
    if store.next_batch_no() and not files.exists(spark, checkpoint_dir):
        raise FileExistsError(
            f"{output_dir} holds batches, but no checkpoint to resume from"
        )
    files.claim_folder(spark, output_dir, job_identity)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # Spark saves the state of an aggregation only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark), store.commit(batch_id) as batch:
            if stage_rows:
                staging_path = scratch_path(spark, "micro-batch")
                batch_df.write.parquet(staging_path)
                # Use the caller's session: it has adaptive execution on, and the stream's may not.
                batch_df = spark.read.schema(batch_df.schema).parquet(
                    files.literal(staging_path)
                )
            process_batch(batch_df, store, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    defaults = _ROCKSDB_STATE_SETTINGS | {
        _CHANGELOG_SETTING: "true" if interval else "false"
    }
    missing_settings = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with spark_settings(spark, missing_settings):
        return writer.start()

"""Replay archived data through a streaming job to backfill its output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.slices import partitions_for
from shoptrail.session import SHUFFLE_PARTITIONS_SETTING, spark_settings
from shoptrail.sources.archive import restore_log_files
from shoptrail.sources.log_files import stream_action_lines
from shoptrail.sources.tables import stream_actions

StartJob = Callable[[DataFrame, str], StreamingQuery]


def replay_actions(
    batches: Sequence[DataFrame], input_dir: str, start_query: StartJob, output_dir: str
) -> None:
    """Append each batch of actions to ``input_dir`` and resume the job until it catches up.

    Each state store partition adds overhead per batch, so the count is sized to the archive.
    """
    spark = batches[0].sparkSession
    num_partitions = partitions_for(
        spark, sum(batch_df.count() for batch_df in batches)
    )
    with spark_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}):
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir, compression="zstd")
            start_query(stream_actions(spark, input_dir), output_dir).awaitTermination()


def replay_lines(
    batches: Sequence[DataFrame], input_dir: str, start_query: StartJob, output_dir: str
) -> None:
    """Write each batch of lines to ``input_dir`` as text and run the job until it catches up."""
    for batch_df in batches:
        restore_log_files(batch_df, input_dir)
        start_query(
            stream_action_lines(batch_df.sparkSession, input_dir), output_dir
        ).awaitTermination()

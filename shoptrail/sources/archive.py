"""Replay archived data as it originally arrived, to backfill or rebuild job output."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    lag,
    lit,
    octet_length,
    when,
    width_bucket,
)

from shoptrail.functions.times import epoch_seconds
from shoptrail.operators.slices import partitions_for, rows_per_slice
from shoptrail.sources.log_files import segment_partition_columns


def restore_log_files(
    lines: DataFrame, folder: str, segment_lines: int | None = None
) -> None:
    """Append archived ``(file_name, line_no, line_text)`` rows to ``folder`` as text files.

    Consecutive lines are written in segments of at most ``segment_lines``, which defaults to a
    fraction of the rows per task. This lets many tasks write a large file in parallel, while every
    line keeps its archived file name and line number when read back.
    """
    spark = lines.sparkSession
    line_count, max_name_bytes = lines.agg(
        F.count("*"), F.max(octet_length("file_name"))
    ).first()
    segment_lines = segment_lines or rows_per_slice(spark, line_count)
    block = floor(col("line_no") / segment_lines)
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    is_consecutive = lag("line_no").over(block_window).eqNullSafe(col("line_no") - 1)
    first_line = F.max("run_start").over(block_window)
    partition_columns = segment_partition_columns(
        col("file_name"), first_line, max_name_bytes or 0
    )
    # Creating a file has overhead regardless of its size, so small partitions are not coalesced.
    (
        lines.withColumn("block", block)
        .repartition(partitions_for(spark, line_count), "file_name", "block")
        .withColumn("run_start", when(~is_consecutive, col("line_no")))
        .withColumns(partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select("line_text", *partition_columns)
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(folder)
    )


def file_deliveries(lines: DataFrame, count: int = 3) -> list[DataFrame]:
    """Split archived lines into ``count`` batches of whole files by file name hash, unordered."""
    return _split_by_range(lines, crc32("file_name"), 0, 2**32, count)


def arrival_batches(
    rows: DataFrame, count: int = 3, arrived_at: str = "received_at"
) -> list[DataFrame]:
    """Split rows into ``count`` batches covering equal intervals of arrival time."""
    arrival_seconds = epoch_seconds(col(arrived_at))
    earliest, latest = rows.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    return _split_by_range(
        rows, arrival_seconds, earliest or 0, (latest or 0) + 1, count
    )


def _split_by_range(
    rows: DataFrame, value: Column, low: int, high: int, count: int
) -> list[DataFrame]:
    bucket = width_bucket(value, lit(low), lit(high), count)
    return [rows.filter(bucket == bucket_no) for bucket_no in range(1, count + 1)]

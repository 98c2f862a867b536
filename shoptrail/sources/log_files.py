"""Read raw log files, tracking each line's source file and position.

A log file is either a single text file or a series of segments written in parallel (see
``segment_partition_columns``). Large files are read in parallel splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    unhex,
    url_decode,
    when,
    xxhash64,
)

from shoptrail.operators.joins import broadcast_if_small
from shoptrail.storage.scratch import materialize

LINE_POSITION_COLUMNS = ("file_path", "split_start", "row_id")

# Each split's row holds three numbers and a file name, so the broadcast is capped at about 200 MB.
_MAX_BROADCAST_SPLITS = 2_000_000

_NAME_BYTES_PER_FOLDER = 100
_SEGMENT_PATH = r"/((?:name\d+=x[0-9A-F]*/)*segment=[0-9A-F]*)_(-?\d+)/[^/]*$"


def segment_partition_columns(
    file_name: Column, first_line: Column, max_name_bytes: int
) -> dict[str, Column]:
    """Build the partition columns for the file segment starting at ``first_line``.

    The file name is hex-encoded so that file system escaping and case folding cannot alter it. If
    ``max_name_bytes`` is too long for one folder name, names are split across nested folders.
    """
    chunk_width = 2 * _NAME_BYTES_PER_FOLDER
    chunk_starts = range(1, max(2 * max_name_bytes, 2), chunk_width)
    *leading_chunks, last_chunk = (
        substring(F.hex(file_name), start, chunk_width) for start in chunk_starts
    )
    name_columns = {
        f"name{i}": concat(lit("x"), chunk) for i, chunk in enumerate(leading_chunks)
    }
    return name_columns | {"segment": concat_ws("_", last_chunk, first_line)}


def origin(uri: Column) -> Column:
    """Parse a log file or segment URI into a ``(file_name, first_line, folder)`` struct."""
    encoded_name, first_line = (
        regexp_extract(uri, _SEGMENT_PATH, group) for group in (1, 2)
    )
    decoded_name = unhex(
        regexp_replace(encoded_name, r"name\d+=x|segment=|/", "")
    ).cast("string")
    # A plus sign is literal in a URI. Escape it, or form decoding would turn it into a space.
    path = url_decode(replace(uri, lit("+"), lit("%2B")))
    is_segment = encoded_name != ""
    return struct(
        when(is_segment, decoded_name).otherwise(substring_index(path, "/", -1)),
        when(is_segment, first_line.cast("long")).otherwise(1),
        regexp_replace(path, f"{_SEGMENT_PATH}|/[^/]*$", ""),
    ).cast("struct<file_name string, first_line long, folder string>")


def list_log_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_id``, ``path``, ``version`` and origin per file or segment without opening it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    uri = col("_metadata.file_path")
    version = xxhash64("length", "modificationTime").alias("version")
    return files_df.select(_file_id(uri), "path", version, inline(array(origin(uri))))


def read_action_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files, folders or globs into ``line_text`` and ``LINE_POSITION_COLUMNS``.

    Blank lines are included.
    """
    return with_row_id(
        _with_split_metadata(spark.read.text(paths, recursiveFileLookup=True))
    )


def stream_action_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a folder. Pass each micro-batch to ``with_row_id``."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_split_metadata(reader.text(folder, recursiveFileLookup=True))


def with_row_id(lines: DataFrame) -> DataFrame:
    """Add a ``row_id`` that is valid for one scan only. Materialize the result before reuse."""
    return lines.withColumn("row_id", monotonically_increasing_id())


class LineNumbers:
    """Computes line numbers from the complete, materialized output of a scan.

    Row IDs are contiguous within a split. Offsetting them by the cumulative line count of earlier
    splits gives line numbers, so no task needs to read a whole file. The offsets are computed once
    and stored in ``splits``, along with any extra per-split ``aggregations``.
    """

    def __init__(self, lines: DataFrame, *aggregations: Column) -> None:
        file_window = Window.partitionBy("file_id").orderBy("split_start")
        global_window = Window.orderBy("origin", "file_id", "split_start")
        running_count = F.sum("line_count")
        next_row_id = col("last_row_id") + 1
        self.splits = materialize(
            lines.groupBy("file_path", "split_start")
            .agg(
                count("*").alias("line_count"),
                F.max("row_id").alias("last_row_id"),
                *aggregations,
            )
            .select(
                "*",
                origin(col("file_path")).alias("origin"),
                _file_id(col("file_path")),
            )
            .withColumn("file_name", col("origin.file_name"))
            .withColumn("seq_shift", running_count.over(global_window) - next_row_id)
            .withColumn(
                "shift",
                running_count.over(file_window)
                - next_row_id
                + col("origin.first_line"),
            )
        )
        offsets = self.splits.select(
            "file_id", "split_start", "file_name", "shift", "seq_shift"
        )
        self._shifts = broadcast_if_small(offsets, _MAX_BROADCAST_SPLITS)

    def attach(self, lines: DataFrame) -> DataFrame:
        """Replace the position columns with ``file_id, file_name, line_no, action_seq``.

        ``lines`` may be any subset of the scanned lines.
        """
        lines_with_file_id = lines.select("*", _file_id(col("file_path")))
        return lines_with_file_id.join(self._shifts, ["file_id", "split_start"]).select(
            "file_id",
            "file_name",
            (col("row_id") + col("shift")).alias("line_no"),
            (col("row_id") + col("seq_shift")).alias("action_seq"),
            *lines.drop(*LINE_POSITION_COLUMNS).columns,
        )


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace the position columns of a complete, materialized scan with ``file_name, line_no``."""
    return LineNumbers(lines).attach(lines).drop("file_id", "action_seq")


def _file_id(uri: Column) -> Column:
    return xxhash64(uri).alias("file_id")


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )

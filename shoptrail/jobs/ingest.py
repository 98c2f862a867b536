"""Load raw log files into a typed action table partitioned by day.

The three loaders differ in how they handle invalid and duplicate records. All track processed
files in a manifest, read only new files, and commit rows atomically with their manifest entries.
They can therefore be rerun on a growing directory or safely interrupted at any point.
See ``deliveries`` for how file name collisions are resolved.
"""

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.jobs.deliveries import resolve_file_names
from shoptrail.jobs.quarantine import QUARANTINE_SCHEMA
from shoptrail.sources.log_files import list_log_files, read_action_lines
from shoptrail.sources.parsing import ParsedLog
from shoptrail.sources.tables import create_local_table
from shoptrail.storage import files
from shoptrail.storage.action_tables import ACTIONS, MERGED_ACTIONS
from shoptrail.storage.batches import Batch, BatchStore, Table
from shoptrail.storage.scratch import scratch_scope

LOADED = "loaded"
FAILED = "failed"

# Each batch collects its file list on the driver, so larger backlogs are split across batches.
FILES_PER_BATCH = 200_000


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = max_by(struct(*entries.columns), "batch_no").alias("entry")
    return entries.groupBy("file_name").agg(latest).select("entry.*")


QUARANTINE = Table("quarantine", QUARANTINE_SCHEMA)
MANIFEST = Table(
    "manifest",
    "file_name string, line_count bigint, bad_line_count bigint, first_bad_line bigint, "
    "load_status string, loaded_rows bigint, batch_no bigint",
    combine=_get_latest_entries,
)
# Files and segments that later runs can skip, each with the log file it contains or duplicates.
SETTLED_FILES = Table(
    "settled_files",
    "file_id bigint, version bigint, base_name string, folder string, digest string, "
    "file_name string, is_copy boolean",
)

LoadFn = Callable[[ParsedLog, Batch], DataFrame]


def ingest_action_log(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Append valid lines from new log files to the action table and quarantine invalid lines."""

    def load(log: ParsedLog, batch: Batch) -> DataFrame:
        append_log(log, batch)
        return _build_manifest_entries(log)

    store = BatchStore(spark, output_dir)
    _load_new_files(store, input_path, load)
    return store.read(ACTIONS)


def read_ingested_actions(
    spark: SparkSession,
    root: str,
    days: Collection[str] | None = None,
    table: Table = ACTIONS,
) -> DataFrame:
    """Read all columns of the ingested actions and add the ``action_seq`` used by analytics."""
    actions = BatchStore(spark, root).read(table, days)
    return actions.withColumn("action_seq", struct("file_name", "line_no"))


def append_log(log: ParsedLog, batch: Batch) -> None:
    batch.write(ACTIONS, log.numbered_actions())
    batch.write(QUARANTINE, log.rejects())


def strict_log_load(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Load each new log file only if all its lines are valid, and return the manifest.

    Failed files are retried on the next run, so they can be fixed in place.
    """

    def load(log: ParsedLog, batch: Batch) -> DataFrame:
        is_valid = col("bad_line_count") == 0
        failed_files = broadcast(log.files().filter(~is_valid).select("file_name"))
        batch.write(
            ACTIONS, log.numbered_actions().join(failed_files, "file_name", "left_anti")
        )
        row_counts = (
            batch.read(ACTIONS)
            .groupBy("file_name")
            .agg(count("*").alias("loaded_rows"))
        )
        return (
            log.files()
            .withColumn("load_status", when(is_valid, LOADED).otherwise(FAILED))
            .join(row_counts, "file_name", "left")
            .fillna({"loaded_rows": 0})
        )

    store = BatchStore(spark, output_dir)
    _load_new_files(store, input_path, load)
    return store.read(MANIFEST).drop("batch_no")


def merge_log_files(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Merge new log files into a deduplicated table with one row per action.

    Each row records its copy count and first occurrence. Both merge incrementally, as a sum and a
    minimum, so a run writes only the rows from its own files without reading stored actions.
    """

    def load(log: ParsedLog, batch: Batch) -> DataFrame:
        actions = log.numbered_actions().withColumn("copy_count", lit(1))
        batch.write(MERGED_ACTIONS, MERGED_ACTIONS.combined(actions))
        batch.write(QUARANTINE, log.rejects())
        return _build_manifest_entries(log)

    store = BatchStore(spark, output_dir)
    _load_new_files(store, input_path, load)
    return store.read(MERGED_ACTIONS)


def _build_manifest_entries(log: ParsedLog) -> DataFrame:
    valid_line_count = col("line_count") - col("bad_line_count")
    return log.files().withColumns(
        {"load_status": lit(LOADED), "loaded_rows": valid_line_count}
    )


def _load_new_files(store: BatchStore, input_path: str, load_fn: LoadFn) -> None:
    all_files = list_log_files(store.spark, input_path).withColumnRenamed(
        "file_name", "base_name"
    )
    new_files = all_files.join(
        store.read(SETTLED_FILES), ["file_id", "version"], "left_anti"
    )
    batch_count = math.ceil(new_files.count() / FILES_PER_BATCH)
    for bucket in range(batch_count):
        is_in_bucket = pmod(xxhash64("base_name"), batch_count) == bucket
        _load_batch(store, input_path, new_files.filter(is_in_bucket), load_fn)


def _load_batch(
    store: BatchStore, input_path: str, new_files: DataFrame, load_fn: LoadFn
) -> None:
    """Run ``load_fn`` on the files and commit its writes with the manifest entries it returns."""
    spark = store.spark
    incoming_files = new_files.collect()
    if not incoming_files:
        return
    loaded_files = (
        store.read(SETTLED_FILES).filter(~col("is_copy")).drop("file_id", "version")
    )
    same_name_files = (
        loaded_files.join(new_files, "base_name", "left_semi").distinct().collect()
    )

    with scratch_scope(spark), store.commit(store.next_batch_no()) as batch:
        log = ParsedLog(
            read_action_lines(
                spark, [files.literal(file.path) for file in incoming_files]
            )
        )
        root = files.qualify_path(spark, input_path)
        resolved_rows = resolve_file_names(
            incoming_files, log.digests(), same_name_files, root
        )
        resolved_files = create_local_table(spark, resolved_rows, SETTLED_FILES.schema)

        entries = load_fn(log.renamed(resolved_files.filter(~col("is_copy"))), batch)
        batch.write(MANIFEST, entries.withColumn("batch_no", lit(batch.number)))
        failed_files = batch.read(MANIFEST).filter(col("load_status") == FAILED)
        batch.write(
            SETTLED_FILES,
            resolved_files.join(failed_files, "file_name", "left_anti").coalesce(1),
        )

"""Maintenance jobs for a stored action table: appends, compaction and user erasure.

Each change is committed as one batch, so readers see every row exactly once and an interrupted job
can be rerun. Superseded files are deleted only if the same run wrote them. The library never
deletes older files: it logs and returns their directories for the store's owner to delete.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, input_file_name

from shoptrail.jobs.daily_counts import (
    DAILY_COUNTS,
    merge_daily_counts,
    apply_once,
    count_mentions,
)
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.schema import ANONYMOUS_USER, TABLE_SCHEMAS, require_columns
from shoptrail.sources.tables import (
    get_action_table,
    as_typed_actions,
    read_validated_actions,
)
from shoptrail.storage.action_tables import RECEIVED_ACTIONS
from shoptrail.storage.batches import Batch, BatchStore, Table, collect_day_labels
from shoptrail.storage.scratch import materialize, scratch_scope

ROWS_PER_FILE = 1_000_000

APPLIED_REQUESTS = Table(
    "applied_requests", "request_id bigint, requested_at timestamp_ntz"
)

_log = logging.getLogger(__name__)


def store_actions(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Idempotently add a batch of typed actions and its daily counts to a store."""
    actions = read_validated_actions(spark, input_path)
    store_batch(BatchStore(spark, output_dir), input_path.rstrip("/"), actions)


def store_batch(store: BatchStore, batch_name: str, actions: DataFrame) -> None:
    def write(batch: Batch) -> None:
        batch.write(RECEIVED_ACTIONS, actions)
        merge_daily_counts(batch, actions)

    apply_once(store, batch_name, write)


def compact_actions(
    spark: SparkSession, store_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact small files in a store's action table and return superseded directories to delete.

    Day partitions whose files average between half and twice ``rows_per_file`` are skipped,
    unless they have rows to merge across batches.
    """
    store = BatchStore(spark, store_dir)
    table = get_action_table(store)
    target_file_counts = _find_days_to_compact(store, table, rows_per_file)
    if target_file_counts:
        with store.commit(store.next_batch_no()) as batch:
            batch.rewrite(
                table, store.read(table, target_file_counts), target_file_counts
            )
    return _clear(store, table)


def erase_users(spark: SparkSession, input_path: str, output_dir: str) -> list[str]:
    """Apply a table of erasure requests to a store and return superseded directories to delete."""
    requests = spark.read.parquet(input_path)
    require_columns(requests, TABLE_SCHEMAS["erasure_requests"])
    return apply_erasure_requests(BatchStore(spark, output_dir), requests)


def apply_erasure_requests(store: BatchStore, requests: DataFrame) -> list[str]:
    """Delete all actions of the requesting users and recompute counts for the affected days.

    Each request is applied once. Requests with a null, anonymous (0) or unknown user id delete no
    actions. Erasure is complete only after the returned directories are also deleted.
    """
    table = get_action_table(store)
    with scratch_scope(store.spark):
        new_requests = materialize(
            requests.join(store.read(APPLIED_REQUESTS), "request_id", "left_anti")
        )
        if not new_requests.isEmpty():
            users = (
                new_requests.select("user_id")
                .filter(col("user_id") != ANONYMOUS_USER)
                .distinct()
            )
            with store.commit(store.next_batch_no()) as batch:
                _delete_user_actions(batch, table, broadcast_if_small(users))
                batch.write(APPLIED_REQUESTS, new_requests)
    return _clear(store, table) + _clear(store, DAILY_COUNTS)


def _find_days_to_compact(
    store: BatchStore, table: Table, rows_per_file: int
) -> dict[str, int]:
    """Return the target file count for each day partition that needs compaction."""
    partition_stats = (
        store.read_changes(table)
        .select(table.day().alias("day"), input_file_name().alias("file"))
        .groupBy("day")
        .agg(count("*") / rows_per_file, count_distinct("file"))
    )
    folders = store.folders(table)
    return {
        day: math.ceil(target_count)
        for day, target_count, file_count in partition_stats.collect()
        if not math.ceil(target_count / 2) <= file_count <= math.ceil(2 * target_count)
        or (table.combine and len(folders[day]) > 1)
    }


def _delete_user_actions(batch: Batch, table: Table, users: DataFrame) -> None:
    store = batch.store
    actions_to_delete = store.read_changes(table).join(users, "user_id", "left_semi")
    dates = materialize(actions_to_delete.select("action_date").distinct())
    days = {day for (day,) in dates.select(table.day()).distinct().collect()}
    if not days:
        return
    batch.write(
        table, store.read(table, days).join(users, "user_id", "left_anti"), days
    )

    days_to_recount = collect_day_labels(dates, "action_date") & store.days(
        DAILY_COUNTS
    )
    unaffected_counts = store.read(DAILY_COUNTS, days_to_recount).join(
        dates, "action_date", "left_anti"
    )
    remaining_actions = as_typed_actions(batch.read(table))
    new_counts = count_mentions(remaining_actions).join(
        dates, "action_date", "left_semi"
    )
    counts = unaffected_counts.unionByName(new_counts).filter(
        DAILY_COUNTS.day().isin(days_to_recount)
    )
    batch.write(DAILY_COUNTS, counts, days_to_recount)


def _clear(store: BatchStore, table: Table) -> list[str]:
    folders_to_delete = store.clear_superseded(table)
    for folder in folders_to_delete:
        _log.warning("%s is superseded, and is yours to delete", folder)
    return folders_to_delete

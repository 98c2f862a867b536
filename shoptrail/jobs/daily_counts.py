"""Daily counts per category and action type, updated incrementally from batches of actions."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.analytics.categories import extract_category_mentions
from shoptrail.sources.tables import read_validated_actions
from shoptrail.storage.batches import Batch, BatchStore, Table, collect_day_labels
from shoptrail.storage.scratch import materialize, scratch_scope

DAILY_COUNTS = Table(
    "daily_counts",
    "action_date string, category_id string, action_type string, "
    "action_count bigint, last_received_at timestamp_ntz",
    day_column="action_date",
    replaces=True,
)
APPLIED_BATCHES = Table("applied_batches", "batch_name string")


def upsert_category_counts(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Upsert daily counts from a batch of actions, skipping batches that were already applied.

    If the input is a loader's store, it keeps growing and cannot be treated as a single batch.
    Counts are instead recomputed for the given ``days``, or for all days by default.
    """
    store = BatchStore(spark, output_dir)
    actions = read_validated_actions(spark, input_path, days)
    if BatchStore(spark, input_path).has_batch(0):
        with store.commit(store.next_batch_no()) as batch:
            batch.write(DAILY_COUNTS, count_mentions(actions))
    elif days is None:
        apply_batch(store, input_path.rstrip("/"), actions)
    else:
        raise ValueError("a batch is added whole; days can be chosen only from a store")
    return store.read(DAILY_COUNTS)


def apply_batch(store: BatchStore, batch_name: str, actions: DataFrame) -> None:
    """Merge a named batch's counts idempotently. Late rows rewrite only their own day partition."""
    apply_once(store, batch_name, lambda batch: merge_daily_counts(batch, actions))


def apply_once(
    store: BatchStore, batch_name: str, write_fn: Callable[[Batch], None]
) -> None:
    """Run ``write_fn`` and commit its writes, unless ``batch_name`` was already applied."""
    if store.read(APPLIED_BATCHES).filter(col("batch_name") == batch_name).isEmpty():
        with scratch_scope(store.spark), store.commit(store.next_batch_no()) as batch:
            write_fn(batch)
            batch.write(
                APPLIED_BATCHES, store.spark.sql("SELECT ? AS batch_name", [batch_name])
            )


def merge_daily_counts(batch: Batch, actions: DataFrame) -> None:
    new_counts = materialize(count_mentions(actions))
    existing_counts = batch.store.read(
        DAILY_COUNTS, collect_day_labels(new_counts, "action_date")
    )
    batch.write(DAILY_COUNTS, _sum_counts(existing_counts.unionByName(new_counts)))


def count_mentions(actions: DataFrame) -> DataFrame:
    """Aggregate only the given actions into ``DAILY_COUNTS`` rows."""
    initial_values = {"action_count": lit(1), "last_received_at": col("received_at")}
    return _sum_counts(extract_category_mentions(actions).withColumns(initial_values))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("action_date", "category_id", "action_type").agg(
        F.sum("action_count").alias("action_count"),
        F.max("last_received_at").alias("last_received_at"),
    )

"""Queries that load the action table in batches and run a maintenance job on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, input_file_name, lit

from shoptrail.jobs import maintenance
from shoptrail.jobs.daily_counts import DAILY_COUNTS
from shoptrail.plans.log_views import ACTION_VIEWS
from shoptrail.sources.archive import arrival_batches
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.storage.action_tables import RECEIVED_ACTIONS
from shoptrail.storage.batches import BatchStore
from shoptrail.storage.scratch import materialize, scratch_path

_COUNT_KEY = ["action_date", "category_id", "action_type"]


def compact_action_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store while loading it in batches, and return daily row and file counts."""
    store = BatchStore(spark, scratch_path(spark, "output"))
    batches = arrival_batches(read_actions(spark, data_dir))
    for batch_index, batch_df in enumerate(batches):
        with store.commit(store.next_batch_no()) as batch:
            batch.write(RECEIVED_ACTIONS, batch_df)
        if batch_index > 0:
            maintenance.compact_actions(spark, store.root)
    return (
        store.read(RECEIVED_ACTIONS)
        .withColumn("file", input_file_name())
        .groupBy("action_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("session_id").alias("session_count"),
            F.min("action_seq").alias("first_seq"),
            F.max("action_seq").alias("last_seq"),
            count_distinct("file").alias("file_count"),
        )
    )


COMPACT_ACTION_STORE_SQL = """
SELECT action_date, count(*) AS row_count, count(DISTINCT session_id) AS session_count,
    min(action_seq) AS first_seq, max(action_seq) AS last_seq,
    ceil(count(*) / 1000000)::BIGINT AS file_count
FROM visit_actions GROUP BY action_date
"""


def erase_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests and return retained and erased totals for actions and daily counts."""
    store = BatchStore(spark, scratch_path(spark, "output"))
    for batch_index, batch_df in enumerate(
        arrival_batches(read_actions(spark, data_dir))
    ):
        maintenance.store_batch(store, f"delivery {batch_index}", batch_df)
    initial_counts = materialize(_read_stored_counts(store, "first_count"))
    requests = read_table(spark, data_dir, "erasure_requests")
    for batch_df in arrival_batches(requests, 2, "requested_at"):
        maintenance.apply_erasure_requests(store, batch_df)
    return (
        initial_counts.join(
            _read_stored_counts(store, "kept_count"), _COUNT_KEY, "left"
        )
        .fillna({"kept_count": 0})
        .select(
            *_COUNT_KEY, "kept_count", expr("first_count - kept_count AS erased_count")
        )
    )


def _read_stored_counts(store: BatchStore, count_col: str) -> DataFrame:
    row_counts = (
        store.read(RECEIVED_ACTIONS)
        .groupBy("action_date", lit("all"), lit("rows"))
        .count()
    )
    category_counts = store.read(DAILY_COUNTS).select(*_COUNT_KEY, "action_count")
    return category_counts.union(row_counts).toDF(*_COUNT_KEY, count_col)


ERASE_USER_ACTIONS_SQL = f"""{ACTION_VIEWS},
counted AS (
    SELECT action_date, category_id, action_type, user_id FROM mentions
    UNION ALL SELECT action_date, 'all', 'rows', user_id FROM actions
),
leaving AS (SELECT DISTINCT user_id AS leaver FROM erasure_requests WHERE user_id <> 0)
SELECT action_date, category_id, action_type, count(*) - count(leaver) AS kept_count,
    count(leaver) AS erased_count
FROM counted LEFT JOIN leaving ON leaver = user_id GROUP BY ALL
"""

"""Streaming top-N rankings.

Spark's state store holds the running counts. Counts never decrease, so each batch only needs to
rank a group's previous top entries together with the entries whose counts just changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics import categories
from shoptrail.analytics.actions import product_clicks, filter_valid_time_actions
from shoptrail.analytics.audiences import filter_clicks_by_categories, rank_sessions
from shoptrail.functions.times import HOUR, MINUTE, epoch_seconds, from_epoch_seconds
from shoptrail.operators.ranking import top_per_group
from shoptrail.schema import COUNT_COLUMNS, COUNTS_DDL
from shoptrail.storage.batches import Batch, BatchStore, Table, collect_day_labels
from shoptrail.storage.scratch import materialize
from shoptrail.streaming.runner import start_job

_SESSION_RANK_SCHEMA = (
    "category_id string, session_id string, click_count bigint, session_rank bigint"
)
_SLIDE_SECONDS = 15 * MINUTE
_WINDOWS_PER_STATE_ROW = 8

TOP_CATEGORIES = Table(
    "top_categories",
    f"category_id string, {COUNTS_DDL}, category_rank bigint",
    replaces=True,
)
CATEGORY_TOTALS = Table(
    "category_totals", f"category_id string, {COUNTS_DDL}", replaces=True
)
SESSION_LEADERS = Table("session_leaders", _SESSION_RANK_SCHEMA, replaces=True)
TOP_CATEGORY_SESSIONS = Table(
    "top_category_sessions", _SESSION_RANK_SCHEMA, replaces=True
)
HOT_PRODUCTS = Table(
    "hot_products",
    "window_start timestamp_ntz, product_id bigint, click_count bigint, product_rank bigint",
    day_column="window_start",
    replaces=True,
)


def start_top_categories(
    actions: DataFrame, output_dir: str, interval: str | None = None, n: int = 10
) -> StreamingQuery:
    """Publish the ``n`` most popular categories since the start of the log after each batch."""

    def process_batch(counts: DataFrame, store: BatchStore, batch: Batch) -> None:
        candidates = _merge_latest_counts(
            store.read(TOP_CATEGORIES), counts, ["category_id"], COUNT_COLUMNS
        )
        batch.write(TOP_CATEGORIES, categories.rank_categories(candidates, n))

    running_counts = categories.aggregate_category_counts(actions)
    return start_job(
        running_counts,
        output_dir,
        process_batch,
        interval,
        ["top_categories", n],
        "update",
    )


def start_top_category_sessions(
    actions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    n: int = 10,
    k: int = 10,
) -> StreamingQuery:
    """Publish the ``k`` most active sessions of the top ``n`` categories after each batch.

    Top sessions are tracked for all categories, so one entering the top ``n`` includes its history.
    """
    # All mentions count toward the category total (null session_id). Clicks also count per session.
    null_session_id = lit(None).cast("string")
    is_click = col("action_type") == "click"
    session_keys = when(is_click, array(null_session_id, "session_id")).otherwise(
        array(null_session_id)
    )
    mentions = categories.extract_category_mentions(actions).withColumn(
        "session_id", explode(session_keys)
    )
    running_counts = categories.category_counts(
        categories.encode_action_indicators(mentions), ["session_id"]
    )

    def process_batch(counts: DataFrame, store: BatchStore, batch: Batch) -> None:
        is_category_total = col("session_id").isNull()
        totals = _merge_latest_counts(
            store.read(CATEGORY_TOTALS),
            counts.filter(is_category_total),
            ["category_id"],
            COUNT_COLUMNS,
        )
        candidates = _merge_latest_counts(
            store.read(SESSION_LEADERS),
            counts.filter(~is_category_total),
            ["category_id", "session_id"],
            ["click_count"],
        )
        batch.write(CATEGORY_TOTALS, totals)
        batch.write(SESSION_LEADERS, rank_sessions(candidates, k))
        top_categories = categories.rank_categories(batch.read(CATEGORY_TOTALS), n)
        batch.write(
            TOP_CATEGORY_SESSIONS,
            filter_clicks_by_categories(batch.read(SESSION_LEADERS), top_categories),
        )

    return start_job(
        running_counts,
        output_dir,
        process_batch,
        interval,
        ["top_sessions", n, k],
        "update",
    )


def start_hot_products(
    actions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    k: int = 3,
    close_after: str | None = None,
) -> StreamingQuery:
    """Maintain the ``k`` most clicked products per one-hour window, sliding every 15 minutes.

    By default, windows stay open in the state store indefinitely. ``close_after``, such as
    '5 days', sets a watermark that evicts older windows and drops their late clicks.
    """
    # A watermark requires an instant, so the log's timezone-naive timestamps are treated as UTC.
    event_time = timestamp_seconds(epoch_seconds(col("acted_at")))
    clicks = filter_valid_time_actions(product_clicks(actions)).withColumn(
        "instant", event_time
    )
    if close_after:
        clicks = clicks.withWatermark("instant", close_after)
    # A watermark evicts entire state rows, so each window needs its own row when one is set.
    windows_per_row = 1 if close_after else _WINDOWS_PER_STATE_ROW

    def get_top_products(counts: DataFrame) -> DataFrame:
        order_by = [desc("click_count"), "product_id"]
        return top_per_group(counts, ["window_start"], order_by, k, "product_rank")

    def process_batch(batch_df: DataFrame, store: BatchStore, batch: Batch) -> None:
        counts = materialize(get_top_products(_explode_window_counts(batch_df)))
        previous_top = store.read(
            HOT_PRODUCTS, collect_day_labels(counts, "window_start")
        )
        candidates = _merge_latest_counts(
            previous_top, counts, ["window_start", "product_id"], ["click_count"]
        )
        batch.write(HOT_PRODUCTS, get_top_products(candidates))

    running_counts = _count_clicks_by_window_group(clicks, windows_per_row)
    job_identity = ["hot_products", k, close_after or "never", windows_per_row]
    return start_job(
        running_counts, output_dir, process_batch, interval, job_identity, "update"
    )


def _count_clicks_by_window_group(clicks: DataFrame, windows_per_row: int) -> DataFrame:
    """Count clicks per product in ``windows_per_row`` consecutive windows from ``first_start``.

    Each click falls in four windows, so grouping them usually costs one state update, not four.
    """
    stride = windows_per_row * _SLIDE_SECONDS
    window_group = window(
        "instant", f"{stride - _SLIDE_SECONDS + HOUR} seconds", f"{stride} seconds"
    )
    first_start = unix_seconds("span.start")
    elapsed = col("elapsed")
    offsets = range(0, stride, _SLIDE_SECONDS)
    counts = [
        count_if(elapsed.between(offset, offset + HOUR - 1)) for offset in offsets
    ]
    return (
        clicks.withColumn("span", window_group)
        .withColumn("elapsed", unix_seconds("instant") - first_start)
        .groupBy("span", "product_id")
        .agg(array(*counts).alias("click_counts"))
        .select(first_start.alias("first_start"), "product_id", "click_counts")
    )


def _explode_window_counts(counts: DataFrame) -> DataFrame:
    """Explode ``_count_clicks_by_window_group`` into one row per product and window with clicks."""
    window_start = from_epoch_seconds(
        col("first_start") + _SLIDE_SECONDS * col("window_no")
    )
    return (
        counts.select("*", posexplode("click_counts").alias("window_no", "click_count"))
        .filter(col("click_count") > 0)
        .select(window_start.alias("window_start"), "product_id", "click_count")
    )


def _merge_latest_counts(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    combined = existing.select(*keys, *count_columns).unionByName(
        updates.select(*keys, *count_columns)
    )
    return combined.groupBy(*keys).agg(
        *(F.max(column).alias(column) for column in count_columns)
    )

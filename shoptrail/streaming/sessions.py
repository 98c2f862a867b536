"""Per-session streaming jobs: session windows, payment matching and click burst alerts.

These jobs accept arbitrarily late rows, so state is never evicted. Cost still scales with batch
size: each batch reads only the affected keys from the state store, and appends its results to a
table that merges them with earlier ones.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    histogram_numeric,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.actions import filter_valid_time_actions
from shoptrail.analytics.bursts import LOOKBACK_SECONDS, burst_alerts
from shoptrail.analytics.categories import BOT_CLICKS_PER_MINUTE
from shoptrail.analytics.orders import match_payments, purchase_items
from shoptrail.analytics.sessions import aggregate_activity_spans, merge_spans
from shoptrail.functions.actions import is_click
from shoptrail.functions.times import HOUR, MINUTE, floor_time, seconds, seconds_between
from shoptrail.storage.batches import Batch, BatchStore, Table, collect_day_labels
from shoptrail.storage.scratch import materialize
from shoptrail.streaming.memory import (
    split_history_batch,
    get_state_layout,
    with_history_state,
)
from shoptrail.streaming.runner import start_job

_GAP_SECONDS = 30 * MINUTE
_CLICK_PERIOD_SECONDS = 5 * MINUTE
_CLICK_COLUMNS = ("session_id", "action_time", "click_category_id")
_PURCHASE_KEYS = ("session_id", "product_id", "period")


def build_session_window_table(gap_seconds: int) -> Table:
    """Define the output table of ``start_session_windows`` for the given inactivity gap."""
    return Table(
        f"stretches_{gap_seconds}s",
        "session_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "action_count bigint, click_count bigint",
        combine=partial(merge_spans, gap_seconds=gap_seconds),
    )


def _get_earliest_payments(matches: DataFrame) -> DataFrame:
    by_item = matches.groupBy("order_seq", "ordered_at", "session_id", "product_id")
    earliest = by_item.agg(F.min(struct("seconds_to_pay", "pay_seq")).alias("payment"))
    return earliest.select("*", "payment.*")


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge alerts per session and window. More clicks can only make one earlier or peak higher."""
    return alerts.groupBy("session_id", "window_start").agg(
        F.min("alert_at").alias("alert_at"), F.max("peak_clicks").alias("peak_clicks")
    )


SESSION_WINDOWS = build_session_window_table(_GAP_SECONDS)
PURCHASE_ITEMS = Table(
    "purchase_items",
    "session_id string, product_id bigint, acted_at timestamp_ntz, "
    "action_seq bigint, is_order boolean, period timestamp_ntz",
    day_column="acted_at",
    lookup_by=_PURCHASE_KEYS,
)
PAYMENT_MATCHES = Table(
    "payment_matches",
    "order_seq bigint, product_id bigint, session_id string, "
    "pay_seq bigint, seconds_to_pay bigint, ordered_at timestamp_ntz",
    day_column="ordered_at",
    combine=_get_earliest_payments,
)
BURST_ALERTS = Table(
    "burst_alerts",
    "session_id string, window_start timestamp_ntz, alert_at timestamp_ntz, peak_clicks bigint",
    day_column="window_start",
    combine=_merge_alerts,
)


def start_session_windows(
    actions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    gap_seconds: int = _GAP_SECONDS,
) -> StreamingQuery:
    """Split sessions into windows separated by more than ``gap_seconds`` of inactivity.

    Open windows are visible immediately, and a late row can still merge two windows. Spark's
    ``session_window`` emits a window only after the watermark closes it. Merging is
    order-independent, so each batch appends its windows and the table merges them with the rest.
    """
    table = build_session_window_table(gap_seconds)

    def process_batch(batch_df: DataFrame, _store: BatchStore, batch: Batch) -> None:
        batch.write(
            table, table.combined(aggregate_activity_spans(batch_df, gap_seconds))
        )

    projected_actions = actions.select(*_CLICK_COLUMNS)
    return start_job(
        projected_actions,
        output_dir,
        process_batch,
        interval,
        ["session_windows", gap_seconds],
    )


def start_order_payment_match(
    actions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    within_seconds: int = HOUR,
) -> StreamingQuery:
    """Match each ordered product to its first payment in the session, regardless of arrival order.

    A match is updated if an earlier payment arrives late.
    """

    def process_batch(batch_df: DataFrame, store: BatchStore, batch: Batch) -> None:
        new_items, histories, overflow_keys = split_history_batch(
            batch_df, _PURCHASE_KEYS
        )
        items = histories.select(*_PURCHASE_KEYS, inline_outer("history")).drop(
            "is_new"
        )
        if not overflow_keys.isEmpty():
            days = collect_day_labels(
                overflow_keys.select(explode("days").alias("day")), "day"
            )
            stored_items = store.look_up(
                PURCHASE_ITEMS, days, overflow_keys.select("session_id", "product_id")
            )
            overflow_items = stored_items.unionByName(new_items).join(
                overflow_keys, list(_PURCHASE_KEYS), "left_semi"
            )
            items = items.unionByName(overflow_items)
        candidates = materialize(items.drop("period").distinct())
        matches = match_payments(candidates, "session_id", within_seconds).dropna(
            subset="pay_seq"
        )
        column_mapping = {"action_seq": "order_seq", "acted_at": "ordered_at"}
        batch.write(PAYMENT_MATCHES, matches.withColumnsRenamed(column_mapping))
        batch.write(PURCHASE_ITEMS, new_items)

    # Also assign each payment to the previous time bucket, whose orders it may still match.
    offset_seconds = when(col("is_order"), 0).otherwise(-within_seconds)
    buckets = _explode_time_buckets(max(within_seconds, 1), offset_seconds)
    purchases = purchase_items(actions, "session_id").withColumn("period", buckets)
    purchases_with_history = with_history_state(purchases, _PURCHASE_KEYS, "acted_at")
    job_identity = ["payment_match", *get_state_layout(actions), within_seconds]
    return start_job(
        purchases_with_history,
        output_dir,
        process_batch,
        interval,
        job_identity,
        "update",
    )


def start_click_burst_alerts(
    actions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    min_load: int = BOT_CLICKS_PER_MINUTE,
) -> StreamingQuery:
    """Maintain one alert per session and hour with at least ``min_load`` clicks within a minute.

    A session's state holds its per-second click counts for each time bucket and the minute before.
    """
    # With more bins than there are seconds, the histogram is exact.
    num_bins = _CLICK_PERIOD_SECONDS + LOOKBACK_SECONDS + 1
    offset_seconds = seconds_between(col("period"), col("acted_at")).cast("double")
    click_histograms = (
        filter_valid_time_actions(actions.filter(is_click()))
        .withColumn(
            "period",
            _explode_time_buckets(_CLICK_PERIOD_SECONDS, lit(LOOKBACK_SECONDS)),
        )
        .groupBy("session_id", "period")
        .agg(histogram_numeric(offset_seconds, lit(num_bins)).alias("bins"))
    )

    def process_batch(batch_df: DataFrame, _store: BatchStore, batch: Batch) -> None:
        acted_at = col("period") + seconds(F.round("x").cast("long"))
        clicks_per_second = (
            batch_df.select("*", inline("bins"))
            .groupBy("session_id", "period", acted_at.alias("acted_at"))
            .agg(F.sum("y").cast("long").alias("clicks"))
            .groupBy("session_id", "acted_at")
            .agg(F.max("clicks").alias("clicks"))
        )
        batch.write(BURST_ALERTS, burst_alerts(clicks_per_second, min_load))

    return start_job(
        click_histograms,
        output_dir,
        process_batch,
        interval,
        ["burst_alerts", min_load],
        "update",
    )


def _explode_time_buckets(bucket_seconds: int, offset_seconds: Column) -> Column:
    """Explode into the distinct time buckets of ``acted_at`` and ``acted_at`` plus the offset."""
    timestamps = col("acted_at"), col("acted_at") + seconds(offset_seconds)
    return explode(
        array_distinct(array(*(floor_time(ts, bucket_seconds) for ts in timestamps)))
    )

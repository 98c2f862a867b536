"""Streaming page conversion rates that handle late and out-of-order actions.

An action inserted between two existing ones replaces their transition with two new transitions.
Each batch therefore fetches the adjacent actions, counts transitions with and without the new
actions, and adds the delta to the totals. A session within the state row limit is read from the
state store as a single row and counted without a shuffle. For a session that overflows the limit,
only the affected hours and the first and last views of nearby hours are read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics import page_flow
from shoptrail.analytics.actions import SESSION_ORDER
from shoptrail.functions.times import UNDATED, day_label
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.sequences import Sequences
from shoptrail.storage.batches import Batch, BatchStore, Table, collect_day_labels
from shoptrail.storage.scratch import materialize
from shoptrail.streaming.memory import (
    split_history_batch,
    get_state_layout,
    state_rows,
    with_history_state,
)
from shoptrail.streaming.runner import start_job

_VIEW_COLUMNS = ("session_id", *SESSION_ORDER, "page_id")
_VIEW_SCHEMA = (
    "session_id string, action_time string, action_seq bigint, page_id bigint"
)
_TRANSITION_SCHEMA = "from_page bigint, to_page bigint, hop_count bigint"

PAGE_VIEWS = Table(
    "page_views",
    f"{_VIEW_SCHEMA}, hour string",
    "action_time",
    lookup_by=("session_id", "hour"),
)
HOURLY_BOUNDARY_VIEWS = Table(
    "hour_ends", _VIEW_SCHEMA, "action_time", lookup_by=("session_id",)
)
TRANSITION_COUNTS = Table("step_counts", _TRANSITION_SCHEMA, replaces=True)
CONVERSION_RATES = Table(
    "conversion_rates",
    f"{_TRANSITION_SCHEMA}, view_count bigint, conversion_rate double",
    replaces=True,
)


def start_page_conversion(
    actions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    path: Sequence[int] = page_flow.DEFAULT_PATH,
) -> StreamingQuery:
    """Publish the conversion rate of each step of the path after each batch."""
    max_state_rows = state_rows(actions)

    def process_batch(batch_df: DataFrame, store: BatchStore, batch: Batch) -> None:
        views, histories, overflow_keys = split_history_batch(batch_df, ["session_id"])
        deltas = _compute_deltas_from_state(histories)
        overflow_keys = materialize(overflow_keys)
        if not overflow_keys.isEmpty():
            session_ids = broadcast_if_small(overflow_keys.select("session_id"))
            new_views = materialize(views.join(session_ids, "session_id", "left_semi"))
            backfill_views = _get_newly_overflowed_views(
                new_views, overflow_keys, store, max_state_rows
            )
            existing_views = (
                _read_adjacent_views(new_views, overflow_keys, store)
                .unionByName(backfill_views)
                .distinct()
            )
            deltas = deltas.unionByName(
                _compute_transition_deltas(existing_views, new_views)
            )
            batch.write(
                HOURLY_BOUNDARY_VIEWS,
                _get_hourly_boundary_views(new_views.unionByName(backfill_views)),
            )
        totals = (
            store.read(TRANSITION_COUNTS)
            .unionByName(page_flow.get_path_transitions(deltas, path))
            .groupBy("from_page", "to_page")
            .agg(F.sum("hop_count").alias("hop_count"))
        )
        batch.write(TRANSITION_COUNTS, totals)
        batch.write(
            CONVERSION_RATES,
            page_flow.compute_conversion_rates(batch.read(TRANSITION_COUNTS)),
        )
        batch.write(PAGE_VIEWS, _with_hour(views))

    views = with_history_state(
        actions.select(*_VIEW_COLUMNS), ["session_id"], "action_time"
    )
    job_identity = ["page_conversion", *get_state_layout(actions), *path]
    return start_job(views, output_dir, process_batch, interval, job_identity, "update")


def _compute_deltas_from_state(histories: DataFrame) -> DataFrame:
    """Return all transitions, with ``hop_count`` -1 for pre-batch and 1 for post-batch ones."""

    def build_signed_pages(views: Column, sign: int) -> Column:
        return struct(views["page_id"].alias("from_page"), lit(sign).alias("hop_count"))

    existing_views = F.filter("views", lambda view: ~view["is_new"])
    return (
        histories.select(sort_array("history").alias("views"))
        .select(
            inline(
                array(
                    build_signed_pages(existing_views, -1),
                    build_signed_pages(col("views"), 1),
                )
            )
        )
        .withColumn("to_page", F.slice("from_page", 2, size("from_page")))
        .select(inline(arrays_zip("from_page", "to_page")), "hop_count")
    )


def _with_hour(views: DataFrame) -> DataFrame:
    """Add ``hour`` as a string prefix, which preserves sort order even for malformed timestamps."""
    return views.withColumn("hour", substring("action_time", 1, len("yyyy-MM-dd HH")))


def _get_hourly_boundary_views(views: DataFrame) -> DataFrame:
    """Return the first and last view per session and hour."""
    view = struct(*_VIEW_COLUMNS)
    boundaries = array_distinct(array(F.min(view), F.max(view)))
    session_hours = (
        _with_hour(views).groupBy("session_id", "hour").agg(boundaries.alias("ends"))
    )
    return session_hours.select(inline("ends"))


def _get_newly_overflowed_views(
    views: DataFrame, overflow_keys: DataFrame, store: BatchStore, max_state_rows: int
) -> DataFrame:
    """Read the stored views of sessions that just overflowed and have no hourly boundaries yet."""
    new_counts = views.groupBy("session_id").agg(count("*").alias("added"))
    was_within_limit = (col("row_count") - col("added")).between(1, max_state_rows)
    sessions = overflow_keys.join(new_counts, "session_id").filter(was_within_limit)
    days = collect_day_labels(sessions.select(explode("days").alias("day")), "day")
    if not days:
        return views.limit(0)
    return store.look_up(PAGE_VIEWS, days, sessions.select("session_id")).drop("hour")


def _read_adjacent_views(
    views: DataFrame, overflow_keys: DataFrame, store: BatchStore
) -> DataFrame:
    """Read a superset of the stored views adjacent to each new view of an overflowed session.

    An adjacent view is in the same hour, or is the first or last of another hour: on the same day,
    on the session's previous or next day, or among malformed timestamps, which may sort anywhere.
    """
    lookup_keys = _with_hour(views).select("session_id", "hour").distinct()
    hours = materialize(lookup_keys.join(overflow_keys, "session_id"))
    same_hour_views = store.look_up(
        PAGE_VIEWS, collect_day_labels(hours, "hour"), hours.select(lookup_keys.columns)
    )

    dates = array_remove("days", UNDATED)
    view_date = substring("hour", 1, len("yyyy-MM-dd"))
    candidate_days = array(
        array_max(F.filter(dates, lambda day: day < view_date)),
        day_label(col("hour")),
        array_min(F.filter(dates, lambda day: day > view_date)),
    )
    days = collect_day_labels(
        hours.select(explode(candidate_days).alias("day")), "day"
    ) | {UNDATED}
    boundary_views = store.look_up(
        HOURLY_BOUNDARY_VIEWS, days, hours.select("session_id")
    )
    return same_hour_views.drop("hour").unionByName(boundary_views)


def _compute_transition_deltas(
    existing_views: DataFrame, new_views: DataFrame
) -> DataFrame:
    """Return transitions, with ``hop_count`` -1 for pre-batch and 1 for post-batch ones.

    Two existing views may appear adjacent only because the views between them were not fetched.
    Such a spurious transition appears with both signs and cancels out.
    """
    signed_views = existing_views.withColumn("sign", explode(lit([-1, 1]))).unionByName(
        new_views.withColumn("sign", lit(1))
    )
    deltas = (
        Sequences.of(materialize(signed_views), ["session_id", "sign"], SESSION_ORDER)
        .with_next("page_id", "to_page")
        .rows.withColumnsRenamed({"page_id": "from_page", "sign": "hop_count"})
    )
    return deltas.select("from_page", "to_page", "hop_count")

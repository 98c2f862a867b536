"""Streaming results must not depend on input order, batching, restarts or batch replays."""

from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.jobs.ingest import ACTIONS, QUARANTINE
from shoptrail.plans import streams
from shoptrail.session import SHUFFLE_PARTITIONS_SETTING, spark_settings
from shoptrail.sources.log_files import stream_action_lines
from shoptrail.sources.tables import read_actions, stream_actions
from shoptrail.storage import batches, files
from shoptrail.storage.batches import BatchStore
from shoptrail.streaming import conversion, hourly, ingest, leaderboards, sessions
from shoptrail.streaming.memory import MAX_STATE_ROWS_SETTING
from shoptrail.streaming.replay import replay_actions
from tests.helpers.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    read_parquet_rows,
)
from tests.helpers.rows import (
    action,
    create_actions_df,
    at,
    click,
    order,
    pay,
    write_log,
)

JOBS = {
    "dedupe_actions": (ingest.start_dedupe_actions, ingest.DISTINCT_ACTIONS),
    "top_categories": (leaderboards.start_top_categories, leaderboards.TOP_CATEGORIES),
    "top_category_sessions": (
        leaderboards.start_top_category_sessions,
        leaderboards.TOP_CATEGORY_SESSIONS,
    ),
    "hot_products": (leaderboards.start_hot_products, leaderboards.HOT_PRODUCTS),
    "page_conversion": (conversion.start_page_conversion, conversion.CONVERSION_RATES),
    "hourly_category_counts": (
        hourly.start_hourly_category_counts,
        hourly.HOURLY_COUNTS,
    ),
    "session_windows": (sessions.start_session_windows, sessions.SESSION_WINDOWS),
    "order_payment_match": (
        sessions.start_order_payment_match,
        sessions.PAYMENT_MATCHES,
    ),
    "click_burst_alerts": (sessions.start_click_burst_alerts, sessions.BURST_ALERTS),
}
JOBS_WITH_HISTORY = [
    "dedupe_actions",
    "page_conversion",
    "session_windows",
    "order_payment_match",
    "click_burst_alerts",
]
SECONDS_TO_MIDNIGHT = 14 * 3600
SECONDS_PER_DAY = 86_400


@pytest.fixture
def one_partition(spark):
    with spark_settings(spark, {SHUFFLE_PARTITIONS_SETTING: "1"}):
        yield


class StreamingJobHarness:
    """Feeds actions to a streaming job, restarting the job for each input batch."""

    def __init__(self, spark, base_dir, name, **options):
        self.spark, self.options = spark, options
        self.start, self.table = JOBS[name]
        self.inbox = str(base_dir / "inbox")
        self.store = BatchStore(spark, str(base_dir / "output"))
        self.sent = 0

    def land(self, *actions):
        rows = [
            {"action_seq": seq, **row} for seq, row in enumerate(actions, self.sent + 1)
        ]
        self.sent += len(actions)
        create_actions_df(self.spark, rows).coalesce(1).write.mode("append").parquet(
            self.inbox
        )

    def catch_up(self):
        query = self.start(
            stream_actions(self.spark, self.inbox), self.store.root, **self.options
        )
        query.awaitTermination()
        return query

    def run(self):
        self.catch_up()
        return collect_sorted_rows(self.store.read(self.table))

    def send(self, *actions):
        self.land(*actions)
        return self.run()


@pytest.mark.parametrize("name", JOBS)
def test_rows_in_random_order_give_the_stated_result(spark, tmp_path, odd_shop, name):
    start_job, table = JOBS[name]
    input_batches = read_actions(spark, odd_shop).randomSplit(
        [5.0, 0.0, 1.0, 4.0], seed=4
    )
    store = BatchStore(spark, str(tmp_path / "output"))
    replay_actions(input_batches, str(tmp_path / "inbox"), start_job, store.root)
    sql = getattr(streams, f"STREAM_{name.upper()}_SQL")
    assert_matches_sql(store.read(table).drop("ordered_at"), sql, odd_shop)


@pytest.mark.parametrize("name", ["page_conversion", "order_payment_match"])
def test_keys_exceeding_state_limit_match_reference_sql(
    spark, tmp_path, odd_shop, name
):
    with spark_settings(spark, {MAX_STATE_ROWS_SETTING: "3"}):
        test_rows_in_random_order_give_the_stated_result(
            spark, tmp_path, odd_shop, name
        )


# For each job, an aggregate over its output and the expected value after three input batches.
INPUT_BATCH = [*[click()] * 15, order(page_id=2), pay()]
EXPECTED_AFTER_THREE_BATCHES = {
    "dedupe_actions": ("count(*)", 3),
    "top_categories": ("sum(click_count)", 45),
    "top_category_sessions": ("sum(click_count)", 45),
    "hot_products": ("sum(click_count)", 4 * 45),
    "page_conversion": ("sum(hop_count + view_count)", 3 + 48),
    "hourly_category_counts": ("sum(click_count)", 45),
    "session_windows": ("sum(action_count)", 51),
    "order_payment_match": ("count(*)", 3),
    "click_burst_alerts": ("sum(peak_clicks)", 45),
}


@contextmanager
def stop_before_publishing():
    """Fail the job after it writes all tables for a batch but before it publishes them."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_bytes", lambda *_: 1 / 0)
        yield


def delete_second_batch_commit(output_dir):
    """Delete Spark's commit log entry to simulate a crash right after the job's own commit."""
    for filename in ("1", ".1.crc"):
        (output_dir / "_checkpoint" / "commits" / filename).unlink()


@pytest.mark.usefixtures("one_partition")
@pytest.mark.parametrize("name", JOBS)
def test_batches_are_counted_exactly_once_across_failures(spark, tmp_path, name):
    harness = StreamingJobHarness(spark, tmp_path, name)
    harness.send(*INPUT_BATCH)
    with stop_before_publishing():
        harness.send(*INPUT_BATCH)
    harness.run()
    delete_second_batch_commit(tmp_path / "output")
    harness.send(*INPUT_BATCH)
    agg_expr, expected = EXPECTED_AFTER_THREE_BATCHES[name]
    assert harness.store.read(harness.table).selectExpr(agg_expr).first()[0] == expected


def test_log_lines_are_ingested_exactly_once_across_failures(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "output"))

    def run_ingest():
        lines_df = stream_action_lines(spark, str(tmp_path / "inbox"))
        ingest.start_log_ingest(lines_df, store.root).awaitTermination()

    write_log(tmp_path / "inbox" / "a.log", [action(), ""])
    run_ingest()
    write_log(tmp_path / "inbox" / "b.log", [action(), ""])
    with stop_before_publishing():
        run_ingest()
    run_ingest()
    delete_second_batch_commit(tmp_path / "output")
    run_ingest()
    assert store.read(ACTIONS).count() == store.read(QUARANTINE).count() == 2


@pytest.mark.usefixtures("one_partition")
def test_deduplication_emits_action_first_seen_in_failed_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "dedupe_actions")
    with stop_before_publishing():
        harness.send(click(), click())
    assert len(harness.send(click(), click(1))) == 2


@pytest.mark.usefixtures("one_partition")
@pytest.mark.parametrize("name", JOBS_WITH_HISTORY)
def test_batch_cost_is_independent_of_history_size(spark, tmp_path, monkeypatch, name):
    input_row_counts = []
    original_read_folders = batches._read_folders

    def read_folders_spy(*args):
        df = original_read_folders(*args)
        input_row_counts.extend(
            pq.read_metadata(urlparse(uri).path).num_rows for uri in df.inputFiles()
        )
        return df

    def measure_batch_costs(session_count):
        base_dir = tmp_path / str(session_count)
        harness = StreamingJobHarness(spark, base_dir, name)
        session_actions = [
            *INPUT_BATCH,
            click(SECONDS_PER_DAY),
            click(2 * SECONDS_PER_DAY),
        ]
        session_ids = [f"s{i}" for i in range(session_count)]
        harness.send(
            *(
                row | {"session_id": session_id}
                for session_id in session_ids
                for row in session_actions
            )
        )
        for row in (pay(1), click(1), click(action_time="1970-01-01 00:00:00")):
            input_row_counts.clear()
            rows_before = read_parquet_rows(base_dir / "output")
            harness.land(row)
            state_operators = harness.catch_up().lastProgress.stateOperators
            assert all("rocksdbGetCount" in op.customMetrics for op in state_operators)
            state_rows_updated = sum(op.numRowsUpdated for op in state_operators)
            yield sum(input_row_counts), read_parquet_rows(
                base_dir / "output"
            ) - rows_before, state_rows_updated

    monkeypatch.setattr(batches, "_read_folders", read_folders_spy)
    baseline_costs = list(measure_batch_costs(10))
    assert list(measure_batch_costs(100)) == baseline_costs
    assert max(map(max, baseline_costs)) < 10


def test_rejects_existing_output_without_checkpoint(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "top_categories")
    with harness.store.commit(0):
        pass
    with pytest.raises(FileExistsError, match="no checkpoint"):
        harness.send(click())


def test_rejects_restart_with_different_options(spark, tmp_path):
    StreamingJobHarness(spark, tmp_path, "top_categories", n=1).send(click())
    with pytest.raises(FileExistsError, match="other arguments"):
        StreamingJobHarness(spark, tmp_path, "top_categories", n=2).run()


def test_running_job_publishes_after_each_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "top_categories")
    harness.land(click())
    harness.land(click())
    query = harness.start(
        stream_actions(spark, harness.inbox, 1), harness.store.root, "1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert harness.store.next_batch_no() == 2
    assert collect_sorted_rows(harness.store.read(harness.table)) == [("1", 2, 0, 0, 1)]


def test_category_reentering_top_n_retains_its_count(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "top_categories", n=1)
    assert harness.send(*[click(category=1)] * 2) == [("1", 2, 0, 0, 1)]
    assert harness.send(*[click(category=2)] * 3) == [("2", 3, 0, 0, 1)]
    assert harness.send(click(category=1), order(categories="1")) == [("1", 3, 1, 0, 1)]


def test_category_entering_top_n_includes_earlier_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "top_category_sessions", n=1, k=1)
    harness.send(*[click(category=1)] * 2, *[click(category=2, session_id="early")] * 2)
    assert harness.send(click(category=2, session_id="late")) == [("2", "early", 2, 1)]


def test_late_event_splits_existing_page_transition(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "page_conversion")
    assert harness.send(action(0, page_id=1), action(500_000, page_id=2)) == [
        (1, 2, 1, 1, 1.0)
    ]
    assert harness.send(action(200_000, page_id=20)) == []
    assert harness.send(action(200_001, page_id=1)) == [(1, 2, 1, 2, 0.5)]


def test_late_event_merges_session_windows_across_midnight(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "session_windows")
    before = SECONDS_TO_MIDNIGHT - 1_800
    after = SECONDS_TO_MIDNIGHT + 1_800
    assert len(harness.send(action(before), click(after))) == 2
    assert harness.send(action(SECONDS_TO_MIDNIGHT)) == [
        ("s1", at(before), at(after), 3, 1)
    ]


def test_late_order_matches_payment_then_rematches_to_earlier_payment(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "order_payment_match")
    assert harness.send(pay(SECONDS_TO_MIDNIGHT + 3_590)) == []
    assert [row[:5] for row in harness.send(order(SECONDS_TO_MIDNIGHT - 10))] == [
        (2, 1, "s1", 1, 3_600)
    ]
    assert [row[:5] for row in harness.send(pay(SECONDS_TO_MIDNIGHT))] == [
        (2, 1, "s1", 3, 10)
    ]


def test_detects_click_burst_across_midnight_and_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "click_burst_alerts")
    assert (
        harness.send(click(SECONDS_TO_MIDNIGHT + 29), click(SECONDS_TO_MIDNIGHT + 30))
        == []
    )
    assert harness.send(*[click(SECONDS_TO_MIDNIGHT - 30)] * 14) == [
        ("s1", at(SECONDS_TO_MIDNIGHT), at(SECONDS_TO_MIDNIGHT + 29), 15)
    ]


def test_quarantines_late_events_and_invalid_timestamps(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "hourly_category_counts")
    counts = harness.send(
        click(received_at=at(7_200)),
        click(received_at=at(7_200.5)),
        action(action_time="noon"),
    )
    assert counts == [(at(0), "1", 1, 0, 0)]
    quarantined_df = harness.store.read(hourly.QUARANTINED_ACTIONS).select(
        "action_seq", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [(2, "too_late"), (3, "bad_time")]


def test_hot_products_ignores_late_events_for_closed_windows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "hot_products", close_after="1 day")
    published_rows = harness.send(click(0), click(500_000))
    assert harness.send(click(0)) == published_rows
    with pytest.raises(FileExistsError, match="other arguments"):
        StreamingJobHarness(spark, tmp_path, "hot_products").run()


@pytest.mark.usefixtures("one_partition")
def test_catch_up_run_checkpoints_state_without_changelogs(spark, tmp_path):
    StreamingJobHarness(spark, tmp_path, "page_conversion").send(action())
    suffixes = {
        path.suffix
        for path in (tmp_path / "output" / "_checkpoint" / "state").rglob("*")
    }
    assert ".sst" in suffixes
    assert ".changelog" not in suffixes


@pytest.mark.usefixtures("one_partition")
def test_writes_hourly_boundary_views_only_when_session_exceeds_state_limit(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, "page_conversion")
    with spark_settings(spark, {MAX_STATE_ROWS_SETTING: "2"}):
        assert harness.send(action(0), action(SECONDS_PER_DAY, page_id=2)) == [
            (1, 2, 1, 1, 1.0)
        ]
        assert harness.store.read(conversion.HOURLY_BOUNDARY_VIEWS).count() == 0
        assert harness.send(action(5 * SECONDS_PER_DAY, page_id=3)) == [
            (1, 2, 1, 1, 1.0),
            (2, 3, 1, 1, 1.0),
        ]
        assert harness.store.read(conversion.HOURLY_BOUNDARY_VIEWS).count() == 3
        assert harness.send(action(7_200, page_id=20)) == [(2, 3, 1, 1, 1.0)]


@pytest.mark.usefixtures("one_partition")
@pytest.mark.parametrize(
    "second, state_rows", [(0, 2), (2_699, 2), (2_700, 1), (7_199, 1)]
)
def test_overlapping_sliding_windows_share_state_rows(
    spark, tmp_path, second, state_rows
):
    harness = StreamingJobHarness(spark, tmp_path, "hot_products")
    harness.land(click(second))
    assert (
        harness.catch_up().lastProgress.stateOperators[0].numRowsUpdated == state_rows
    )
    window_starts = [at(900 * (second // 900 - offset)) for offset in (3, 2, 1, 0)]
    assert collect_sorted_rows(harness.store.read(harness.table)) == [
        (start, 1, 1, 1) for start in window_starts
    ]


def test_deduplicated_actions_are_written_once_sorted_by_session(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("shoptrail.streaming.runner.scratch_path")
    session_ids = [f"s{i:02d}" for i in range(40)]
    StreamingJobHarness(spark, tmp_path, "dedupe_actions").send(
        *(click(session_id=session_id) for session_id in 2 * session_ids)
    )
    (output_file,) = (tmp_path / "output").glob("batch=*/**/*.parquet")
    assert pq.ParquetFile(output_file).read()["session_id"].to_pylist() == session_ids

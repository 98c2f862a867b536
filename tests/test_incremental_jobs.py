"""Incremental jobs must be idempotent, recover from interruptions and accept input in any order."""

import shutil
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.analytics.orders import unpaid_orders
from shoptrail.analytics.page_flow import page_conversion
from shoptrail.analytics.sessions import sample_sessions_by_day
from shoptrail.jobs import daily_counts, ingest, maintenance
from shoptrail.jobs.deliveries import ConflictingFilesError
from shoptrail.jobs.extracts import export_session_sample
from shoptrail.jobs.quarantine import quarantine_bad_lines
from shoptrail.jobs.snapshots import USER_PROFILES, snapshot_user_profiles
from shoptrail.plans.log_views import ACTION_VIEWS
from shoptrail.sources.archive import restore_log_files
from shoptrail.sources.tables import read_actions, read_stored_actions, table_path
from shoptrail.storage import files
from shoptrail.storage.action_tables import RECEIVED_ACTIONS
from shoptrail.storage.batches import Batch, BatchStore
from tests.helpers.compare import connect, collect_sorted_rows, read_parquet_rows
from tests.helpers.rows import (
    action,
    create_actions_df,
    at,
    click,
    create_df,
    format_log_line,
    order,
    write_log,
)
from tests.helpers.small_shop import LOG

SECONDS_PER_DAY = 86_400
LOADERS = [ingest.ingest_action_log, ingest.strict_log_load, ingest.merge_log_files]


@contextmanager
def stop_before_writing(table):
    """Interrupt the enclosed job when it tries to write `table`, letting earlier writes succeed."""
    original_write = Batch.write

    def failing_write(batch, target_table, *args):
        if target_table == table:
            raise InterruptedError
        original_write(batch, target_table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Batch, "write", failing_write)
        yield


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "store"))


def test_ingest_partitions_by_day_and_is_idempotent(spark, landing, store):
    write_log(
        landing / "a [1].log",
        [action(), "", action(SECONDS_PER_DAY), action(action_date="../up")],
    )
    first_run_rows = collect_sorted_rows(
        ingest.ingest_action_log(spark, str(landing), store.root)
    )
    assert (
        collect_sorted_rows(ingest.ingest_action_log(spark, str(landing), store.root))
        == first_run_rows
    )
    assert store.next_batch_no() == 1
    assert store.days(ingest.ACTIONS) == {"2024-03-04", "2024-03-05", "undated"}
    assert [row[:2] for row in collect_sorted_rows(store.read(ingest.QUARANTINE))] == [
        ("a [1].log", 2)
    ]

    partition_df = store.read(ingest.ACTIONS, {"2024-03-05"})
    assert [row[:3] for row in collect_sorted_rows(partition_df)] == [
        ("a [1].log", 3, "2024-03-05")
    ]
    assert len(partition_df.inputFiles()) == 1


@pytest.mark.usefixtures("tiny_slices")
def test_analytics_run_on_ingested_actions(spark, landing, store):
    write_log(landing / "a.log", [*LOG, order(60, products="1,9", page_id=7)])
    ingest.ingest_action_log(spark, str(landing), store.root)
    actions_df = ingest.read_ingested_actions(spark, store.root)
    rates = collect_sorted_rows(page_conversion(actions_df))
    assert [row[:3] for row in rates] == [(1, 2, 2), (2, 3, 2), (4, 5, 1)]
    assert (("a.log", 14), 9) in collect_sorted_rows(
        unpaid_orders(actions_df).select("order_seq", "product_id")
    )


def test_strict_load_is_atomic_and_loads_repaired_file_on_rerun(spark, landing, store):
    write_log(landing / "clean.log", [action(), action()])
    write_log(landing / "dirty.log", [action(), "header", ""])
    with stop_before_writing(ingest.MANIFEST):
        ingest.strict_log_load(spark, str(landing), store.root)
    assert store.read(ingest.ACTIONS).isEmpty()

    assert collect_sorted_rows(
        ingest.strict_log_load(spark, str(landing), store.root)
    ) == [
        ("clean.log", 2, 0, None, "loaded", 2),
        ("dirty.log", 3, 2, 2, "failed", 0),
    ]
    write_log(landing / "dirty.log", [action()])
    assert collect_sorted_rows(
        ingest.strict_log_load(spark, str(landing), store.root)
    ) == [
        ("clean.log", 2, 0, None, "loaded", 2),
        ("dirty.log", 1, 0, None, "loaded", 1),
    ]
    assert store.read(ingest.ACTIONS).count() == 3


def test_merge_counts_each_duplicate_once_across_interruptions_and_redeliveries(
    spark, landing, store
):
    def run_merge():
        merged_df = ingest.merge_log_files(spark, str(landing), store.root)
        return collect_sorted_rows(
            merged_df.select("file_name", "line_no", "page_id", "copy_count")
        )

    b_log_lines = [
        action(page_id=7),
        action(page_id=7),
        action(SECONDS_PER_DAY),
        "cut off",
    ]
    write_log(landing / "b.log", b_log_lines)
    assert run_merge() == [("b.log", 1, 7, 2), ("b.log", 3, 1, 1)]

    write_log(landing / "a.log", [action(page_id=8), action(page_id="+07")])
    write_log(landing / "reshipped" / "b.log", b_log_lines)
    with stop_before_writing(ingest.MANIFEST):
        run_merge()
    assert (
        run_merge()
        == run_merge()
        == [("a.log", 1, 8, 1), ("a.log", 2, 7, 3), ("b.log", 3, 1, 1)]
    )
    assert store.read(ingest.QUARANTINE).count() == 1


@pytest.mark.parametrize("load", LOADERS)
def test_loads_distinct_files_with_same_name_and_skips_duplicates(
    spark, landing, store, load
):
    def write_and_load(**pages_by_folder):
        for folder, pages in pages_by_folder.items():
            write_log(
                landing / folder / "access.log",
                [action(page_id=page) for page in pages],
            )
        load(spark, str(landing), store.root)
        stored_df = read_stored_actions(spark, store.root)
        return collect_sorted_rows(stored_df.select("action_seq.file_name", "page_id"))

    first_run_rows = [
        ("web1/access.log", 1),
        ("web1/access.log", 2),
        ("web2/access.log", 3),
    ]
    assert write_and_load(web1=[1, 2], web2=[3], web2_again=[3]) == first_run_rows
    assert write_and_load(web3=[4], web1_again=[1, 2]) == [
        *first_run_rows,
        ("web3/access.log", 4),
    ]


@pytest.mark.parametrize("load", LOADERS)
def test_rejects_files_with_conflicting_names(spark, landing, store, load):
    write_log(landing / "web1" / "access.log", [action(page_id=1)])
    write_log(landing / "web2" / "access.log", [action(page_id=2)])
    load(spark, str(landing / "web1"), store.root)
    with pytest.raises(
        ConflictingFilesError, match="web1/access.log and .*web2/access.log"
    ):
        load(spark, str(landing / "web2"), store.root)
    assert store.next_batch_no() == 1


def test_rejects_file_modified_after_ingestion(spark, landing, store):
    write_log(landing / "web1" / "access.log", [action()])
    ingest.ingest_action_log(spark, str(landing), store.root)
    write_log(landing / "web1" / "access.log", [action(), action(1)])
    with pytest.raises(ConflictingFilesError, match="web1/access.log has changed"):
        ingest.ingest_action_log(spark, str(landing), store.root)


def test_deduplicates_file_redelivered_in_segments(spark, landing, store):
    lines = [
        ("a.log", line_no, format_log_line(row)) for line_no, row in enumerate(LOG, 1)
    ]
    archive_df = create_df(
        spark, lines, "file_name string, line_no long, line_text string"
    )
    write_log(landing / "a.log", LOG)
    write_log(landing / "empty.log", [])
    restore_log_files(archive_df, str(landing / "restored"), segment_lines=4)
    assert ingest.ingest_action_log(spark, str(landing), store.root).count() == len(LOG)


def test_loads_backlog_in_multiple_batches(spark, landing, store, monkeypatch):
    monkeypatch.setattr(ingest, "FILES_PER_BATCH", 4)
    for file_no in range(8):
        write_log(landing / f"{file_no}.log", [action(file_no)])
    assert ingest.ingest_action_log(spark, str(landing), store.root).count() == 8
    assert store.next_batch_no() == 2


def test_incremental_merge_writes_only_rows_from_new_file(
    spark, landing, store, tmp_path
):
    write_log(landing / "a.log", [action(second) for second in range(500)])
    ingest.merge_log_files(spark, str(landing), store.root)
    initial_row_count = read_parquet_rows(tmp_path / "store")
    write_log(landing / "b.log", [action(0), action(500)])
    merged_rows = collect_sorted_rows(
        ingest.merge_log_files(spark, str(landing), store.root)
    )
    # Two actions, one manifest entry and one row marking the file as processed.
    assert read_parquet_rows(tmp_path / "store") - initial_row_count == 4
    assert Counter(row[-1] for row in merged_rows) == {1: 500, 2: 1}

    maintenance.compact_actions(spark, store.root)
    assert collect_sorted_rows(store.read_changes(ingest.MERGED_ACTIONS)) == merged_rows


def populate_store(store, *batches):
    for batch_no, actions in enumerate(batches):
        maintenance.store_batch(
            store, str(batch_no), create_actions_df(store.spark, actions)
        )


def test_compaction_is_atomic_and_completes_on_rerun(spark, store, tmp_path):
    def list_partition_files(day):
        return store.read(RECEIVED_ACTIONS, {day}).inputFiles()

    large_partition = [action(2 * SECONDS_PER_DAY + second) for second in range(90)]
    populate_store(
        store,
        [action(0), action(SECONDS_PER_DAY), *large_partition],
        [action(1), action(action_date="")],
    )
    rows = collect_sorted_rows(store.read(RECEIVED_ACTIONS))
    untouched_files = list_partition_files("2024-03-05")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_bytes", lambda *_: 1 / 0)
        maintenance.compact_actions(spark, store.root, rows_per_file=30)
    assert collect_sorted_rows(store.read(RECEIVED_ACTIONS)) == rows
    assert len(list_partition_files("2024-03-04")) == 2

    for _ in range(2):
        assert maintenance.compact_actions(spark, store.root, rows_per_file=30) == []
    assert store.next_batch_no() == 3
    assert collect_sorted_rows(store.read(RECEIVED_ACTIONS)) == rows
    assert [len(list_partition_files(day)) for day in ("2024-03-04", "2024-03-06")] == [
        1,
        3,
    ]
    assert list_partition_files("2024-03-05") == untouched_files
    assert read_parquet_rows(tmp_path / "store", RECEIVED_ACTIONS.name) == len(rows)


def create_requests_df(spark, *user_ids):
    requests = [
        (request_id, user_id, at(0)) for request_id, user_id in enumerate(user_ids)
    ]
    return create_df(
        spark, requests, "request_id long, user_id long, requested_at timestamp_ntz"
    )


def test_erasure_hard_deletes_rows_and_is_atomic_and_idempotent(spark, store, tmp_path):
    retained = [
        click(user_id=0),
        click(SECONDS_PER_DAY, user_id=2),
        click(user_id=2, action_date="?"),
    ]
    populate_store(
        store,
        [
            *retained,
            click(5),
            click(2 * SECONDS_PER_DAY),
            click(category=2),
            click(action_date=""),
        ],
    )
    untouched_files = store.read(RECEIVED_ACTIONS, {"2024-03-05"}).inputFiles()
    requests_df = create_requests_df(spark, 1, 1, 0, None, 404)
    with stop_before_writing(maintenance.APPLIED_REQUESTS):
        maintenance.apply_erasure_requests(store, requests_df)
    assert store.read(RECEIVED_ACTIONS).count() == 7

    for _ in range(2):
        assert maintenance.apply_erasure_requests(store, requests_df) == []
    assert collect_sorted_rows(store.read(daily_counts.DAILY_COUNTS)) == [
        ("2024-03-04", "1", "click", 1, at(0)),
        ("2024-03-05", "1", "click", 1, at(SECONDS_PER_DAY)),
        ("?", "1", "click", 1, at(0)),
    ]
    assert read_parquet_rows(tmp_path / "store", RECEIVED_ACTIONS.name) == len(retained)
    assert store.read(RECEIVED_ACTIONS, {"2024-03-05"}).inputFiles() == untouched_files


def test_stale_files_from_previous_run_are_reported_but_not_deleted(
    spark, store, tmp_path
):
    populate_store(store, [click(), click(user_id=2)])
    previous_store = BatchStore(
        spark, str(shutil.copytree(store.root, tmp_path / "earlier"))
    )
    stale_folders = maintenance.apply_erasure_requests(
        previous_store, create_requests_df(spark, 1)
    )
    assert [
        folder.removeprefix(f"{previous_store.root}/batch=0000000000/")
        for folder in stale_folders
    ] == [
        "received_actions/day=2024-03-04",
        "daily_counts/day=2024-03-04",
    ]
    assert previous_store.read(RECEIVED_ACTIONS).count() == 1
    assert read_parquet_rows(tmp_path / "earlier", RECEIVED_ACTIONS.name) == 3


def test_incremental_run_preserves_finalized_snapshots_and_updates_open_snapshot(
    spark, landing, store
):
    def append_and_snapshot(*new_actions):
        create_actions_df(spark, new_actions).write.mode("append").parquet(str(landing))
        profiles_df = snapshot_user_profiles(spark, str(landing), store.root)
        return collect_sorted_rows(
            profiles_df.select(F.day("snapshot_day"), "active_days", "longest_streak")
        )

    assert append_and_snapshot(action(0), action(7 * SECONDS_PER_DAY)) == [
        (11, 1, 1),
        (18, 2, 1),
    ]
    finalized_files = store.read(USER_PROFILES, {"2024-03-11"}).inputFiles()
    late_action = action(6 * SECONDS_PER_DAY, received_at=at(8 * SECONDS_PER_DAY))
    assert append_and_snapshot(late_action, action(14 * SECONDS_PER_DAY)) == [
        (11, 1, 1),
        (18, 3, 2),
        (25, 4, 2),
    ]
    assert store.read(USER_PROFILES, {"2024-03-11"}).inputFiles() == finalized_files


def test_upsert_rewrites_only_partitions_with_late_data(spark, landing, store):
    def upsert_batch(name):
        return collect_sorted_rows(
            daily_counts.upsert_category_counts(spark, str(landing / name), store.root)
        )

    def list_second_day_files():
        return store.read(daily_counts.DAILY_COUNTS, {"2024-03-05"}).inputFiles()

    create_actions_df(spark, [click(), order(SECONDS_PER_DAY, "2,2")]).write.parquet(
        str(landing / "first")
    )
    create_actions_df(
        spark, [click(received_at=at(3 * SECONDS_PER_DAY))]
    ).write.parquet(str(landing / "late"))
    upsert_batch("first")
    untouched_files = list_second_day_files()
    with stop_before_writing(daily_counts.APPLIED_BATCHES):
        upsert_batch("late")
    expected = [
        ("2024-03-04", "1", "click", 2, at(3 * SECONDS_PER_DAY)),
        ("2024-03-05", "2", "order", 2, at(SECONDS_PER_DAY)),
    ]
    assert (
        upsert_batch("late")
        == upsert_batch("late")
        == upsert_batch("first")
        == expected
    )
    assert list_second_day_files() == untouched_files


def test_quarantine_is_partitioned_by_reason(spark, landing, tmp_path):
    write_log(landing / "a.log", ["", "cut off", action(city_id="x"), action()])
    assert quarantine_bad_lines(spark, str(landing), str(tmp_path)).count() == 3
    assert sorted(path.name for path in (tmp_path / "quarantine").glob("reason=*")) == [
        "reason=bad_number",
        "reason=blank",
        "reason=too_few_fields",
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_sample_has_exact_daily_sizes_and_complete_sessions(spark, odd_shop, tmp_path):
    cursor = connect(odd_shop).execute(
        f"{ACTION_VIEWS} SELECT session_id, min(acted_at)::DATE FROM timed GROUP BY session_id"
    )
    start_days = dict(cursor.fetchall())
    actions_path = table_path(odd_shop, "visit_actions")
    sample = collect_sorted_rows(
        export_session_sample(spark, actions_path, str(tmp_path), one_in=4)
    )

    assert [
        (day, rank, session_count) for day, rank, _, session_count in sample
    ] == sorted(
        (day, rank + 1, session_count)
        for day, session_count in Counter(start_days.values()).items()
        for rank in range((session_count + 3) // 4)
    )
    sampled_ids = [session_id for _, _, session_id, _ in sample]
    assert [(row[0], row[2]) for row in sample] == sorted(
        {(start_days[s], s) for s in sampled_ids}
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/session_sample/actions")
    ) == collect_sorted_rows(
        read_actions(spark, odd_shop).filter(col("session_id").isin(sampled_ids))
    )


def test_sample_is_deterministic_and_unbiased_by_session_length_or_start_time(spark):
    early_actions = [action(0, session_id=f"a{i}") for i in range(2_000)]
    late_actions = [
        action(3_600 + second, session_id=f"b{i}")
        for i in range(2_000)
        for second in range(4)
    ]
    sample = collect_sorted_rows(
        sample_sessions_by_day(create_actions_df(spark, early_actions + late_actions))
    )
    replayed_df = create_actions_df(
        spark, late_actions[::-1] + early_actions + early_actions[:500]
    ).repartition(3)
    assert collect_sorted_rows(sample_sessions_by_day(replayed_df)) == sample
    assert len(sample) == 200
    assert (
        75 <= sum(session_id.startswith("a") for _, _, session_id, _ in sample) <= 125
    )

"""Task sizing must depend on data volume, regardless of the session's shuffle partition count."""

import uuid

import pytest
from shoptrail.operators.tasks import TASK_ROWS_SETTING, bounded_tasks
from shoptrail.plans import quality
from shoptrail.session import (
    SHUFFLE_PARTITIONS_SETTING,
    shuffle_partitions,
    spark_settings,
)
from tests.helpers.compare import assert_same_rows, collect_sorted_rows
from tests.helpers.rows import click, write_tables

CLICK_COUNT = 240


@pytest.fixture
def shop(tmp_path):
    clicks = [
        click(i**2, i % 7, i, user_id=1 + i % 20, session_id=f"s{i % 20}")
        for i in range(CLICK_COUNT)
    ]
    return write_tables(tmp_path, visit_actions=clicks)


def test_bounded_tasks_only_reduces_task_size_and_restores_settings(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with spark_settings(
        spark,
        {
            max_bytes_key: "1m",
            advisory_size_key: "1GB",
            SHUFFLE_PARTITIONS_SETTING: "8",
        },
    ):
        with bounded_tasks(spark, 100_000_000):
            assert shuffle_partitions(spark) == 400
            assert [
                int(spark.conf.get(key)) for key in (max_bytes_key, advisory_size_key)
            ] == [1 << 20, 8 << 20]
        with bounded_tasks(spark, 0):
            assert shuffle_partitions(spark) == 8
        assert spark.conf.get(advisory_size_key) == "1GB"


def assert_tasks_scale_with_rows(spark, query, data_dir):
    """Assert that with shuffle partitions set to 1, the query still scales out with the same result."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    expected = collect_sorted_rows(query(spark, data_dir))
    settings = {
        SHUFFLE_PARTITIONS_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        TASK_ROWS_SETTING: "40",
    }
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with spark_settings(spark, settings):
            assert_same_rows(query(spark, data_dir), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= CLICK_COUNT // 40


def test_duplicate_detection_uses_bounded_task_size(spark, shop):
    assert_tasks_scale_with_rows(spark, quality.log_quality_report, shop)

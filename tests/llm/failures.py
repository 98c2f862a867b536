"""Fault injection helpers that simulate executor loss in a local Spark session.

Spark sets the task attempt limit at startup, so this must run in a separate process.
"""

import os
import threading
from contextlib import contextmanager
from unittest import mock

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from shoptrail.session import build_session


def build_session_with_retries(checkpoint_dir):
    return build_session(
        "shoptrail-failures",
        {
            "spark.master": "local[*,4]",
            "spark.checkpoint.dir": checkpoint_dir,
            "spark.sql.shuffle.partitions": "4",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@contextmanager
def dying_workers():
    """Crash the Python worker at the end of each ``mapInArrow`` task's first attempt."""
    map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_with_crash(df, func, schema):
        def process_then_crash(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

        return map_in_arrow(df, process_then_crash, schema)

    with mock.patch.object(DataFrame, "mapInArrow", map_in_arrow_with_crash):
        yield


@contextmanager
def vanishing_shuffles(spark):
    """Unregister all shuffle output once per job to simulate executor loss."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        last_job_id = -1
        while not stop_event.wait(0.002):
            if (
                job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) > last_job_id:
                map_output_tracker.removeOutputsOnExecutor("driver")
                last_job_id = job_id

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def count_recoveries(spark):
    """Return the number of failed tasks and the number of retried stages so far."""
    status_tracker = spark.sparkContext.statusTracker()
    jobs = filter(
        None, map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup())
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = list(filter(None, map(status_tracker.getStageInfo, stage_ids)))
    failed_tasks = sum(stage.numFailedTasks for stage in stages)
    return failed_tasks, sum(stage.currentAttemptId > 0 for stage in stages)

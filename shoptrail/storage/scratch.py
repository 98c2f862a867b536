"""Intermediate tables on shared storage, readable by all executors and safe from executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shoptrail.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


@cache
def application_scratch(spark: SparkSession) -> str:
    """Return the shared scratch directory that lasts for the lifetime of the application."""
    return files.make_application_folder(spark, _get_scratch_root(spark), "shoptrail")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory.

    Data written there is retained until the enclosing ``scratch_scope`` or the application ends.
    """
    return f"{_scope_folder.get() or application_scratch(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs do not leak storage."""
    with files.temporary_folder(
        spark, _get_scratch_root(spark), "shoptrail"
    ) as temp_dir:
        token = _scope_folder.set(temp_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives Spark accurate size statistics for choosing a join strategy.
    To retain a result beyond its ``scratch_scope``, pass a ``path`` allocated before the scope.
    """
    path = path or scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(path))


@contextmanager
def latest_only(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` for loop state that deletes the previous table after each write."""
    with ExitStack() as stack:

        def materialize_latest(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                temp_dir = files.temporary_folder(
                    spark, _get_scratch_root(spark), "shoptrail"
                )
                return materialize(df, f"{stack.enter_context(temp_dir)}/table")

        yield materialize_latest


@contextmanager
def prompt_cleanup(spark: SparkSession, check_seconds: float = 1.0) -> Iterator[None]:
    """Clean up an iterative MLlib algorithm's shuffle files as checkpoints make them obsolete.

    Spark detects unused shuffle files only on driver GC, which may not run for half an hour on an
    idle driver. Inside the block, a background thread triggers GC whenever the active jobs change.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(application_scratch(spark))

    def run_gc_on_job_change() -> None:
        previous_job_ids = []
        while not stop_event.wait(check_seconds):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids != previous_job_ids:
                spark._jvm.System.gc()
            previous_job_ids = active_job_ids

    gc_thread = threading.Thread(target=run_gc_on_job_change, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()

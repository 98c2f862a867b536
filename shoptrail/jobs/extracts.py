"""Export the action log as text files, session samples or daily user sketches."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.estimates import build_daily_user_sketches
from shoptrail.analytics.sessions import filter_sampled_actions, sample_sessions_by_day
from shoptrail.schema import TABLE_SCHEMAS, require_columns
from shoptrail.sources.archive import restore_log_files
from shoptrail.sources.tables import read_validated_actions
from shoptrail.storage.files import atomic_folder, literal
from shoptrail.storage.scratch import scratch_scope


def export_log_files(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Restore an archived table of log lines to text files in ``logs/``."""
    lines = spark.read.parquet(input_path)
    require_columns(lines, TABLE_SCHEMAS["action_lines"])
    with atomic_folder(spark, f"{output_dir}/logs") as staging_dir:
        restore_log_files(lines, staging_dir)


def export_session_sample(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    one_in: int = 20,
    seed: int = 0,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Sample sessions by day and write them, with all their actions, to ``session_sample/``."""
    folder = f"{output_dir}/session_sample"
    actions = read_validated_actions(spark, input_path, days)
    with scratch_scope(spark), atomic_folder(spark, folder) as staging_dir:
        sample_sessions_by_day(actions, one_in, seed).write.parquet(
            f"{staging_dir}/sessions"
        )
        sampled_sessions = spark.read.parquet(literal(f"{staging_dir}/sessions"))
        filter_sampled_actions(actions, sampled_sessions, one_in, seed).write.parquet(
            f"{staging_dir}/actions"
        )
    return spark.read.parquet(literal(f"{folder}/sessions"))


def store_user_sketches(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Write daily user sketches, which can be merged for any period, to ``user_sketches/``."""
    folder = f"{output_dir}/user_sketches"
    with atomic_folder(spark, folder) as staging_dir:
        sketches = build_daily_user_sketches(
            read_validated_actions(spark, input_path, days)
        )
        sketches.write.mode("append").parquet(staging_dir)
    return spark.read.schema(sketches.schema).parquet(literal(folder))

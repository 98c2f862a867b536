"""Quarantine unparseable log lines so that they can be fixed and resubmitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.sources.log_files import read_action_lines
from shoptrail.sources.parsing import ParsedLog
from shoptrail.storage.files import atomic_folder, literal
from shoptrail.storage.scratch import scratch_scope

QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, line_text string, "
    "field_count bigint, reason string, bad_field string"
)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    rejects.hint("rebalance", "reason").write.mode("append").partitionBy(
        "reason"
    ).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromDDL(QUARANTINE_SCHEMA)
    return spark.read.schema(schema).parquet(literal(path)).select(schema.names)


def quarantine_bad_lines(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write invalid log lines to ``quarantine/``, partitioned by rejection reason."""
    folder = f"{output_dir}/quarantine"
    with scratch_scope(spark), atomic_folder(spark, folder) as staging_dir:
        log = ParsedLog(read_action_lines(spark, input_path), fields=())
        write_quarantine(log.rejects(), staging_dir)
    return read_quarantine(spark, folder)

"""Keep task size bounded by scaling the number of tasks with the input."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shoptrail.session import (
    SHUFFLE_PARTITIONS_SETTING,
    shuffle_partitions,
    spark_settings,
)

TASK_ROWS_SETTING = "spark.shoptrail.taskRows"

_DEFAULT_TASK_ROWS = 250_000
_PARTITION_SETTINGS = (
    SHUFFLE_PARTITIONS_SETTING,
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# These limits are in compressed bytes. The same rows are about 30x larger in a sort or hash table.
_MAX_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Split scans and shuffles of about ``row_count`` rows into tasks of bounded size.

    Intended for sorts and for aggregations that keep nearly every row. The settings apply only to
    jobs that run inside the ``with`` block, so results must be materialized there. Session settings
    that already produce smaller tasks are preserved.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    settings = {}
    for key in _PARTITION_SETTINGS:
        current_partitions = int(spark.conf.get(key, None) or shuffle_partitions(spark))
        settings[key] = str(
            max(current_partitions, math.ceil(row_count / rows_per_task))
        )
    for key, max_bytes in _MAX_BYTES.items():
        size = spark.conf.get(key, None)
        settings[key] = str(
            min(_parse_byte_size(size), max_bytes) if size else max_bytes
        )
    with spark_settings(spark, settings):
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)

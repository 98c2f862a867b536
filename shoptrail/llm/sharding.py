"""Size-balanced sharding by range partitioning, with splitters from a size-weighted sample.

Records are partitioned by key into many more ranges than there are shards. The exact size of each
range is then computed, and oversized ranges are resampled and split. A shard consists of
consecutive ranges, so no task ever holds a whole shard, and the records are shuffled only once.
"""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.expressions import let
from shoptrail.session import shuffle_partitions
from shoptrail.storage.scratch import materialize

# Records with the same key share a shard unless their total size exceeds this fraction of a shard.
MAX_GROUP_SHARE = 1 / 16

_RANGES_PER_SHARD = 128
_RANGES_PER_PARTITION = 4
_MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 8
_OVERFULL = 2.0

Position = tuple[int, int]


def assign_shards(
    records: DataFrame,
    key: Column,
    id_cols: Sequence[Column | str],
    size: Column,
    n_shards: int,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where slots are contiguous from 0 within each shard.

    Shards and slots are ordered by the integer ``key``, nulls first; pass a hash for a random
    order. Ties are broken by a hash of ``id_cols``, which is also used to split skewed keys.
    Duplicate rows get consecutive slots. A ``size`` that is null or below 1 counts as 1. Small
    inputs may leave some shards empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if not 1 <= n_shards <= _MAX_RANGES:
        raise ValueError(f"shards must lie between 1 and {_MAX_RANGES}")
    record_cols = records.drop("shard", "slot").columns
    keyed_records = records.select(
        struct(*(f"`{name.replace('`', '``')}`" for name in record_cols)).alias(
            "record"
        ),
        coalesce(key.cast("long"), lit(-(2**63))).alias("key"),
        xxhash64(*id_cols).alias("identity"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    record_sizes = materialize(keyed_records.drop("record"))
    total = record_sizes.agg(F.sum("size")).first()[0] or 1
    position = _sort_position(record_sizes, MAX_GROUP_SHARE * total / n_shards)
    position_stats = materialize(
        record_sizes.groupBy(position.alias("position")).agg(
            F.sum("size").alias("size"), count("*").alias("n_records")
        )
    )

    min_ranges = _RANGES_PER_PARTITION * shuffle_partitions(records.sparkSession)
    n_ranges = min(max(_RANGES_PER_SHARD * n_shards, min_ranges), _MAX_RANGES)
    splitters, ranges = _find_ranges(position_stats, total / n_ranges)

    range_starts = _struct_array_literal(
        _assign_ranges_to_shards(ranges, total, n_shards), "shard int, first_slot long"
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("key", "identity")
    )
    return (
        keyed_records.withColumn("position", position)
        .select("record", "key", "identity", _range_index(splitters).alias("range"))
        .withColumn("in_range", row_number)
        .withColumn("start", range_starts[col("range")])
        .select(
            "record.*", "start.shard", expr("start.first_slot + in_range - 1 AS slot")
        )
    )


def write_shards(sharded_records: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard, with slots ascending in file name order."""
    sharded_records.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _struct_array_literal(rows: Sequence[tuple], fields: str) -> Column:
    """Build an array of structs from JSON, which the optimizer constant-folds into one literal."""
    field_names = [field.split()[0] for field in fields.split(",")]
    rows_json = json.dumps([dict(zip(field_names, row)) for row in rows])
    return from_json(lit(rows_json), f"array<struct<{fields}>>")


def _sort_position(record_sizes: DataFrame, max_group_size: float) -> Column:
    """Build the range partitioning key, with a tiebreaker that applies only to skewed keys."""
    # Safe to collect: fewer than 1 / MAX_GROUP_SHARE keys per shard can exceed the limit.
    key_sizes = record_sizes.groupBy("key").agg(F.sum("size").alias("size"))
    skewed_keys = [
        row.key for row in key_sizes.filter(col("size") > max_group_size).collect()
    ]
    tiebreaker = when(col("key").isin(skewed_keys), col("identity")).otherwise(0)
    return struct("key", tiebreaker.alias("tie"))


def _range_index(splitters: Sequence[Position]) -> Column:
    """Count the sorted splitters less than or equal to ``position``, using binary search."""
    steps = lit([1 << power for power in range(len(splitters).bit_length(), -1, -1)])

    def binary_search(bounds: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = get(bounds, index + step - 1) <= col("position")
            return when(can_advance, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return let(_struct_array_literal(splitters, "key long, tie long"), binary_search)


def _find_ranges(
    position_stats: DataFrame, target: float
) -> tuple[list[Position], list[Row]]:
    """Return splitters and the ranges they define, none of which is empty or oversized.

    Starts from a single range and splits iteratively. The size check excludes the largest position
    in each range, since a single position cannot be split.
    """
    splitters: list[Position] = []
    attempt = 0
    while True:
        bucketed_positions = position_stats.withColumn("range", _range_index(splitters))
        ranges = sorted(
            bucketed_positions.groupBy("range")
            .agg(F.sum("size"), F.max("size"), F.sum("n_records"))
            .toDF("range", "size", "largest", "n_records")
            .collect()
        )
        oversized_ids = [
            row.range for row in ranges if row.size - row.largest > _OVERFULL * target
        ]
        if not oversized_ids:
            return splitters, ranges
        attempt += 1
        split_candidates = bucketed_positions.filter(col("range").isin(oversized_ids))
        splitters = sorted(
            splitters + _sample_splitters(split_candidates, target, attempt)
        )


def _sample_splitters(positions: DataFrame, target: float, seed: int) -> list[Position]:
    """Choose splitters about ``target`` apart in each range from a size-weighted sample."""
    stride = target / _SAMPLES_PER_RANGE
    uniform = pmod(xxhash64(lit(seed), "position"), 2**53) / 2**53
    sample = positions.filter(uniform * stride < col("size")).select(
        "range", "position.*", "size"
    )

    splitters = []
    for _, range_rows in groupby(sorted(sample.collect()), lambda row: row.range):
        estimated_size = 0.0
        for _, key, tiebreaker, size in range_rows:
            if estimated_size >= target:
                splitters.append((key, tiebreaker))
                estimated_size = 0.0
            estimated_size += max(size, stride)
    return splitters


def _assign_ranges_to_shards(
    ranges: Sequence[Row], total: int, n_shards: int
) -> list[tuple[int, int]]:
    """Return ``(shard, first_slot)`` for each range, using the shard that contains its midpoint."""
    range_starts = []
    cumulative_size = 0
    shard_counts = [0] * n_shards
    for row in ranges:
        shard = (cumulative_size + row.size // 2) * n_shards // total
        range_starts.append((shard, shard_counts[shard]))
        cumulative_size += row.size
        shard_counts[shard] += row.n_records
    return range_starts

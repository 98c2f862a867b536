"""Order-preserving salting for hot keys, such as the session shared by all cookieless clients."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shoptrail.session import shuffle_partitions

IS_HOT = "_is_hot"
SLICE = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.shoptrail.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16


def rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the target row count per slice of a key, sized as a fraction of a shuffle partition."""
    num_slices = min(_SLICES_PER_PARTITION * shuffle_partitions(spark), _MAX_SLICES)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    return max(math.ceil(row_count / num_slices), min_rows)


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for stages that adaptive query execution cannot size.

    Uses the session's shuffle partition count, scaled down to as few as one task per core for
    small inputs.
    """
    num_slices = math.ceil(row_count / rows_per_slice(spark, row_count))
    return min(
        max(num_slices, spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )


def slice_hot_keys(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Split each hot key into consecutive slices of about ``rows_per_slice`` rows.

    Adds the ``IS_HOT`` and ``SLICE`` columns. ``SLICE`` is non-decreasing in ``order_cols`` order
    and is null unless the key is hot. A boundary can fall between any two rows that differ in
    ``order_cols``, so a key is split even if all its rows have the same timestamp.

    Boundaries are sampled, which evaluates ``df`` eagerly. Sampling affects only load balancing,
    never query results.
    """
    key_hash = xxhash64(lit(0), *key_cols)
    sort_key = struct(*key_cols, *order_cols)
    sort_keys = df.select(key_hash.alias("key_hash"), sort_key.alias("place"))
    bounds = _sample_slice_boundaries(sort_keys)
    is_hot = (
        key_hash.isin({bound.key_hash for bound in bounds}) if bounds else lit(False)
    )
    sliced = df.withColumns({IS_HOT: is_hot, SLICE: when(is_hot, 0)})

    # Binary search the boundaries, with one projection per level so that codegen applies. Each
    # level's pivots are passed as JSON, which the optimizer constant-folds into one array literal.
    for power in reversed(range(len(bounds).bit_length())):
        level_json = ",".join(
            bound.place_json for bound in bounds[2**power - 1 :: 2 ** (power + 1)]
        )
        pivots = from_json(
            lit(f"[{level_json}]"), ArrayType(sort_keys.schema["place"].dataType)
        )
        above_pivot = when(get(pivots, col(SLICE)) < sort_key, 1).otherwise(0)
        sliced = sliced.withColumn(SLICE, 2 * col(SLICE) + above_pivot)
    return sliced


def _sample_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return up to ``2 * _MAX_SLICES`` sorted boundaries, about one slice apart within each key."""
    row_count = sort_keys.count()
    slice_rows = rows_per_slice(sort_keys.sparkSession, row_count)
    if row_count <= slice_rows:
        return []

    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    sample_no = row_number().over(Window.partitionBy("key_hash").orderBy("place"))
    return (
        sort_keys.sample(samples_per_slice / slice_rows, seed=0)
        .limit(2 * samples_per_slice * row_count // slice_rows)
        .withColumn("is_cut", sample_no % samples_per_slice == 0)
        .filter("is_cut")
        .orderBy("place")
        .select("key_hash", to_json("place").alias("place_json"))
        .collect()
    )

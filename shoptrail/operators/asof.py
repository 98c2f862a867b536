"""An as-of join that avoids a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shoptrail.operators.sequences import Sequences


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Join each left row to the last right row of its key that is strictly earlier in ``order_by``.

    Both sides must have the ``keys`` and ``order_by`` columns. The other columns of ``right`` are
    added to ``left``, and are null if there is no earlier row. The sides are unioned into one
    sequence per key, so the cost is that of a sort, and hot keys are split by ``Sequences``.
    """
    value_cols = [name for name in right.columns if name not in (*keys, *order_by)]
    packed_right = right.select(*keys, *order_by, struct(*value_cols).alias("_offer"))
    merged = left.unionByName(packed_right, allowMissingColumns=True).withColumn(
        "_is_offer", col("_offer").isNotNull()
    )
    joined = Sequences.of(merged, keys, [*order_by, "_is_offer"]).with_last_seen(
        "_offer", "_match"
    )
    return joined.rows.filter(~col("_is_offer")).select(*left.columns, "_match.*")

"""Bounded-size training samples that are independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from shoptrail.operators.ranking import top_per_group

_STRATA = 256


def prefilter_bottom_k(df: DataFrame, label_col: str, k: int) -> DataFrame:
    """Return at most ``2 * k + 2048`` rows per label, including its bottom ``k`` with high probability.

    Rows are ranked by the hash column ``draw``. Labels may be heavily skewed, so rows are hashed
    into strata and each task emits only the lowest few per stratum.
    """
    stratified = df.withColumn("stratum", pmod("draw", lit(_STRATA)))
    candidates = top_per_group(
        stratified, [label_col, "stratum"], ["draw"], 2 * k // _STRATA + 8, "rank"
    )
    return candidates.select(df.columns)

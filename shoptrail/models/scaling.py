"""Feature standardization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, lit, stddev_pop, struct


def standard_scores(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Return the z-score of each feature over ``df``, or 0 if the feature is constant."""
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in features)).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(features, stats, strict=True)
    ]

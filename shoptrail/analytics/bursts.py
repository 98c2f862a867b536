"""Burst detection for sessions with bot-like click rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode

from shoptrail.functions.times import HOUR, MINUTE, epoch_seconds, floor_time, seconds

# "load" is a session's rolling click count over the current second and this many preceding seconds.
LOOKBACK_SECONDS = MINUTE - 1


def burst_alerts(clicks_per_second: DataFrame, min_clicks: int) -> DataFrame:
    """Return an alert per session and clock hour whose rolling click count reaches ``min_clicks``.

    Each alert has the time the threshold was first reached and the peak count. Each hour is a
    separate window partition that also includes the lookback rows from the previous hour.
    """
    acted_at = col("acted_at")
    hour_buckets = array(
        floor_time(acted_at, HOUR),
        floor_time(acted_at + seconds(LOOKBACK_SECONDS), HOUR),
    )
    lookback_window = (
        Window.partitionBy("session_id", "window_start")
        .orderBy(epoch_seconds(acted_at))
        .rangeBetween(-LOOKBACK_SECONDS, Window.currentRow)
    )
    return (
        clicks_per_second.withColumn(
            "window_start", explode(array_distinct(hour_buckets))
        )
        .withColumn("load", F.sum("clicks").over(lookback_window))
        .filter((acted_at >= col("window_start")) & (col("load") >= min_clicks))
        .groupBy("session_id", "window_start")
        .agg(F.min("acted_at").alias("alert_at"), F.max("load").alias("peak_clicks"))
    )

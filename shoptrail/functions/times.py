"""Date and time arithmetic on log timestamps, independent of the session time zone.

All functions use ``timestamp_ntz`` and whole seconds. Built-ins such as ``date_trunc`` and
``unix_timestamp`` use the session time zone and would shift results around DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    md5,
    pmod,
    regexp_extract,
    trunc,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UNDATED = "undated"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``, or return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def day_label(value: Column) -> Column:
    """Return the day partition label for a date, a timestamp or the string form of either.

    All malformed values share one label, so bad data cannot inflate a table's partition count.
    """
    day = regexp_extract(value.cast("string"), rf"\A{_DATE_PATTERN}", 0)
    return when(day.try_cast("date").isNotNull(), day).otherwise(UNDATED)


def verbatim_day_label(text: Column) -> Column:
    """Like ``day_label``, but give each distinct string that is not an exact date its own label."""
    is_date = (day_label(text) == text) & (text != UNDATED)
    return when(is_date, text).otherwise(concat_ws("-", lit(UNDATED), md5(text)))


def seconds(count: Column | int) -> Column:
    """Convert a number of seconds to an interval that can be added to a timestamp."""
    return lit(count).cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(_epoch(), timestamp)


def from_epoch_seconds(elapsed_seconds: Column) -> Column:
    return _epoch() + seconds(elapsed_seconds)


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``step_seconds`` since the epoch."""
    elapsed_seconds = epoch_seconds(timestamp)
    return from_epoch_seconds(
        elapsed_seconds - pmod(elapsed_seconds, lit(step_seconds))
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return trunc(timestamp.cast("date"), "week")

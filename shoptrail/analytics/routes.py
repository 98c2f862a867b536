"""Session navigation paths and frequent page sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    size,
    try_divide,
)

from shoptrail.analytics.actions import SESSION_ORDER, to_session_sequences
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.subsequences import frequent_subsequences, chunk_sequences
from shoptrail.operators.support import SupportThreshold
from shoptrail.storage.scratch import materialize

PATH_CHUNK_PAGES = 10_000
PATTERN_SUPPORT = SupportThreshold(at_least=5, one_in=50)


def _format_page_list(pages: Column) -> Column:
    return array_join(pages.cast("array<string>"), ",").alias("page_list")


def _page_count(pages: Column) -> Column:
    return size(pages).cast("long").alias("page_count")


def session_paths(actions: DataFrame, chunk_size: int = PATH_CHUNK_PAGES) -> DataFrame:
    """Return each session's full page sequence, split into chunks to bound row size."""
    chunks = chunk_sequences(
        actions, "session_id", SESSION_ORDER, "page_id", chunk_size
    )
    pages = col("items")
    return chunks.select(
        "session_id", "piece_no", _page_count(pages), _format_page_list(pages)
    )


def top_page_sequences(
    actions: DataFrame, lengths: tuple[int, ...] = (3, 4, 5), k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent routes (page n-grams) for each of the ``lengths``.

    Distinct sessions are counted only for the top routes, which keeps session ids out of the
    shuffle that counts all routes.
    """
    sequences = to_session_sequences(actions, "page_id").with_upcoming(
        "page_id", max(lengths) - 1, "upcoming"
    )
    sliding_windows = materialize(
        sequences.rows.select(
            "session_id", concat(array("page_id"), "upcoming").alias("pages")
        )
    )
    occurrences = (
        sliding_windows.withColumn("length", explode(lit(list(lengths))))
        .filter(size("pages") >= col("length"))
        .withColumn("route", F.slice("pages", 1, col("length")))
        .select(
            "session_id", _page_count(col("route")), _format_page_list(col("route"))
        )
    )
    counts = occurrences.groupBy("page_count", "page_list").agg(
        count("*").alias("occurrence_count")
    )
    order_by = [desc("occurrence_count"), "page_list"]
    top_routes = materialize(
        top_per_group(counts, ["page_count"], order_by, k, "route_rank")
    )
    return (
        occurrences.join(top_routes, ["page_count", "page_list"])
        .groupBy(top_routes.columns)
        .agg(count_distinct("session_id").alias("session_count"))
        .select(*counts.columns, "session_count", "route_rank")
    )


def find_frequent_page_patterns(
    actions: DataFrame, support: SupportThreshold = PATTERN_SUPPORT, max_pages: int = 6
) -> DataFrame:
    """Find frequent sequential patterns of two or more pages across sessions, allowing gaps."""
    session_count = actions.select("session_id").distinct().count()
    patterns = frequent_subsequences(
        actions,
        "session_id",
        SESSION_ORDER,
        "page_id",
        support.among(session_count),
        max_pages,
    )
    return patterns.filter(size("pattern") > 1).select(
        _format_page_list(col("pattern")),
        _page_count(col("pattern")),
        col("support").alias("session_count"),
        try_divide("support", lit(session_count)).alias("session_share"),
    )

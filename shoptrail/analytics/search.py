"""Search click-through rates and query reformulations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    get,
    min_by,
    struct,
)

from shoptrail.analytics.actions import to_session_sequences
from shoptrail.functions.actions import (
    is_click,
    is_search,
    normalized_keyword,
    search_term,
)
from shoptrail.operators.ranking import top_per_group


def search_click_through(actions: DataFrame) -> DataFrame:
    """Compute searches, attributed clicks and the most clicked category for each search term.

    A click is attributed to the latest preceding search in its session. After filtering to searches
    and clicks, a search's first click is the next row, so clicked searches need no distinct count.
    """
    searches_and_clicks = actions.filter(is_search() | is_click()).withColumns(
        {"own_term": search_term(), "searches": is_search()}
    )
    category_clicks = (
        to_session_sequences(
            searches_and_clicks, "own_term", "searches", "click_category_id"
        )
        .with_last_seen("own_term", "term")
        .with_previous("searches", "is_first_click")
        .rows.filter(is_click() & col("term").isNotNull())
        .groupBy("term", "click_category_id")
        .agg(
            count("*").alias("clicks"), count_if("is_first_click").alias("first_clicks")
        )
    )
    sort_key = struct(-col("clicks"), "click_category_id")
    click_stats = category_clicks.groupBy("term").agg(
        F.sum("first_clicks").alias("clicked_searches"),
        F.sum("clicks").alias("click_count"),
        min_by("click_category_id", sort_key).alias("top_category_id"),
    )
    return (
        actions.filter(is_search())
        .groupBy(normalized_keyword().alias("term"))
        .agg(count("*").alias("search_count"))
        .join(click_stats, "term", "left")
        .fillna(0, ["clicked_searches", "click_count"])
        .select(
            "term",
            "search_count",
            "clicked_searches",
            "click_count",
            (col("clicked_searches") / col("search_count")).alias("click_rate"),
            "top_category_id",
        )
    )


def search_reformulations(actions: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` reformulations of each term following a search with no clicks.

    ``rescued_sessions`` counts sessions that clicked after reformulating, which indicates that the
    new term is a useful suggestion.
    """
    step = struct(search_term().alias("term"), is_click().alias("clicks"))
    searches_and_clicks = actions.filter(is_search() | is_click()).withColumn(
        "step", step
    )
    next_step = get("upcoming", 0)
    outcome = get("upcoming", 1)
    reformulations = (
        to_session_sequences(searches_and_clicks, "step")
        .with_upcoming("step", 2, "upcoming")
        .rows.filter((col("step.term") != next_step["term"]) & ~next_step["clicks"])
        .groupBy("session_id", "step.term", next_step["term"].alias("next_term"))
        .agg(bool_or(outcome["clicks"]).alias("rescued"))
        .groupBy("term", "next_term")
        .agg(
            count("*").alias("session_count"),
            count_if("rescued").alias("rescued_sessions"),
        )
    )
    order_by = [desc("session_count"), desc("rescued_sessions"), "next_term"]
    return top_per_group(reformulations, ["term"], order_by, k, "retry_rank")

"""Graph analysis of the site, with pages as nodes and page transitions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from shoptrail.analytics.page_flow import build_page_transitions, page_transition_rates
from shoptrail.functions.actions import is_order
from shoptrail.operators.graphs import breadth_first_search, reach_probability
from shoptrail.storage.scratch import materialize

START_PAGE = 1


def compute_page_order_probability(
    actions: DataFrame, max_steps: int = 20
) -> DataFrame:
    """Compute each page's order probability within ``max_steps`` actions at observed hop rates."""
    transition_counts = materialize(
        build_page_transitions(actions.withColumn("orders", is_order()), "orders")
        .groupBy(col("from_page").alias("node"), "to_page", "orders")
        .count()
    )
    page_counts = materialize(
        transition_counts.groupBy("node").agg(
            F.sum("count").alias("view_count"),
            F.sum(when(col("orders"), col("count")).otherwise(0)).alias("order_count"),
        )
    )
    edges = materialize(
        transition_counts.filter(~col("orders") & col("to_page").isNotNull())
        .join(page_counts, "node")
        .select(
            col("node").alias("source"),
            col("to_page").alias("target"),
            (col("count") / col("view_count")).alias("chance"),
        )
    )
    nodes = page_counts.withColumn("chance", col("order_count") / col("view_count"))
    return page_counts.join(reach_probability(nodes, edges, max_steps), "node").select(
        col("node").alias("page_id"),
        "view_count",
        "order_count",
        least("probability", lit(1.0)).alias("order_probability"),
    )


def compute_page_click_depth(
    actions: DataFrame, start_page: int = START_PAGE, one_in: int = 20
) -> DataFrame:
    """Compute each page's shortest-path distance from ``start_page``, or null if unreachable.

    An edge is included if at least one in ``one_in`` views of its source page follows it.
    """
    edges = materialize(
        page_transition_rates(actions)
        .filter(one_in * col("hop_count") >= col("view_count"))
        .select(col("from_page").alias("source"), col("to_page").alias("target"))
    )
    nodes = materialize(actions.select(col("page_id").alias("node")).distinct())
    reachable = breadth_first_search(nodes.filter(col("node") == start_page), edges)
    return nodes.join(reachable, "node", "left").toDF(
        "page_id", "link_depth", "via_page"
    )

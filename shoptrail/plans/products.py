"""Product queries: popularity rankings and click transitions between products."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import places, products
from shoptrail.plans.log_views import (
    ACTION_VIEWS,
    COUNT_AGGREGATES,
    SESSION_WINDOW,
    POPULARITY_ORDER,
)
from shoptrail.sources.tables import read_actions, read_table


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular products in each catalog category."""
    return products.top_products_per_category(
        read_actions(spark, data_dir), read_table(spark, data_dir, "products")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{ACTION_VIEWS},
mentioned AS (
    SELECT product_id, action_type FROM product_clicks WHERE action_type = 'click'
    UNION ALL SELECT product_id, action_type FROM purchases
)
SELECT *, row_number() OVER (
    PARTITION BY category_id ORDER BY {POPULARITY_ORDER}, product_id) AS product_rank
FROM (SELECT category_id, product_id, product_name, {COUNT_AGGREGATES}
      FROM mentioned JOIN (SELECT DISTINCT * FROM products) USING (product_id)
      WHERE category_id IS NOT NULL GROUP BY ALL)
QUALIFY product_rank <= 10
"""


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked products in each sales area."""
    return places.area_top_products(
        read_actions(spark, data_dir),
        read_table(spark, data_dir, "cities"),
        read_table(spark, data_dir, "products"),
    )


AREA_TOP_PRODUCTS_SQL = f"""{ACTION_VIEWS},
per_city AS (
    SELECT coalesce(area, 'unknown') AS area, product_id, city_id, count(*) AS city_clicks
    FROM product_clicks LEFT JOIN cities USING (city_id) GROUP BY ALL
)
SELECT area, product_id, product_name, sum(city_clicks)::BIGINT AS click_count,
    row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS product_rank,
    first(city_id ORDER BY city_clicks DESC, city_id) AS top_city_id,
    max(city_clicks) / click_count AS top_city_share
FROM per_city LEFT JOIN (SELECT DISTINCT * FROM products) USING (product_id)
GROUP BY area, product_id, product_name QUALIFY product_rank <= 3
"""


def products_clicked_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products clicked shortly after each product, by session count."""
    return products.products_clicked_next(read_actions(spark, data_dir))


PRODUCTS_CLICKED_NEXT_SQL = f"""{ACTION_VIEWS},
followed AS (
    SELECT session_id, product_id,
        unnest([lead(product_id, 1) OVER w, lead(product_id, 2) OVER w, lead(product_id, 3) OVER w])
            AS next_product_id
    FROM product_clicks WINDOW w AS {SESSION_WINDOW}
)
SELECT product_id, next_product_id, count(DISTINCT session_id) AS session_count,
    row_number() OVER (
        PARTITION BY product_id ORDER BY session_count DESC, next_product_id) AS next_rank
FROM followed WHERE product_id <> next_product_id
GROUP BY product_id, next_product_id QUALIFY next_rank <= 5
"""

_CLICK_GRAPH_CTES = f"""nodes AS MATERIALIZED (SELECT DISTINCT product_id FROM product_clicks),
edges AS MATERIALIZED (
    SELECT product_id AS tail, lead(product_id) OVER {SESSION_WINDOW} AS head
    FROM product_clicks QUALIFY tail <> head
)"""


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of consecutive product clicks."""
    return products.product_click_rank(read_actions(spark, data_dir))


PRODUCT_CLICK_RANK_SQL = f"""{ACTION_VIEWS}, {_CLICK_GRAPH_CTES},
links AS MATERIALIZED (
    SELECT tail, head, 1 / count(*) OVER (PARTITION BY tail) AS part, false AS dead_end FROM edges
    UNION ALL
    SELECT product_id, product_id, 0, product_id NOT IN (SELECT tail FROM edges) FROM nodes
),
scores AS (
    SELECT 0 AS step, product_id, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT step + 1, head,
        0.15 / count(*) OVER () + 0.85 * (received + sum(stranded) OVER () / count(*) OVER ())
    FROM (SELECT step, head, sum(score * part) AS received, sum(if(dead_end, score, 0)) AS stranded
          FROM scores JOIN links ON tail = product_id WHERE step < 20 GROUP BY step, head)
)
SELECT product_id, score AS click_score FROM scores WHERE step = 20
"""


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products browsed together using label propagation."""
    return products.product_communities(read_actions(spark, data_dir))


PRODUCT_COMMUNITIES_SQL = f"""{ACTION_VIEWS}, {_CLICK_GRAPH_CTES},
neighbours AS (
    SELECT tail, head, count(*) AS weight
    FROM (SELECT tail, head FROM edges UNION ALL SELECT head, tail FROM edges) GROUP BY ALL
),
ballots AS MATERIALIZED (
    SELECT * FROM neighbours
    UNION ALL
    SELECT product_id, product_id, coalesce(max(weight), 1)
    FROM nodes LEFT JOIN neighbours ON tail = product_id GROUP BY product_id
),
labelled AS (
    SELECT 0 AS step, product_id, product_id AS community_id FROM nodes
    UNION ALL
    SELECT step + 1, head, first(community_id ORDER BY votes DESC, community_id)
    FROM (SELECT step, head, community_id, sum(weight) AS votes
          FROM labelled JOIN ballots ON tail = product_id WHERE step < 10 GROUP BY ALL)
    GROUP BY step, head
)
SELECT product_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM labelled WHERE step = 10
"""


def similar_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session pairs with highly similar sets of clicked products."""
    return products.similar_sessions(read_actions(spark, data_dir))

"""Popularity by location. Actions are aggregated per city before joining the city lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, min_by, struct

from shoptrail.analytics.actions import product_clicks
from shoptrail.analytics.categories import (
    category_counts,
    aggregate_category_counts,
    rank_categories,
)
from shoptrail.operators.ranking import top_per_group

UNKNOWN_AREA = "unknown"


def _with_area(df: DataFrame, cities: DataFrame) -> DataFrame:
    joined = df.join(cities.select("city_id", "area"), "city_id", "left")
    return joined.fillna({"area": UNKNOWN_AREA})


def _place(level: str, name: Column) -> Column:
    return struct(lit(level).alias("place_level"), name.cast("string").alias("place"))


def top_categories_by_place(
    actions: DataFrame, cities: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories per city, per sales area and overall."""
    city_counts = _with_area(aggregate_category_counts(actions, ["city_id"]), cities)
    places = array(
        _place("city", col("city_id")),
        _place("area", col("area")),
        _place("all", lit("all")),
    )
    group_cols = ["place_level", "place"]
    return rank_categories(
        category_counts(city_counts.select("*", inline(places)), group_cols),
        n,
        group_cols,
    )


def area_top_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` most clicked products per area, each with its top city by clicks."""
    city_counts = product_clicks(actions).groupBy("city_id", "product_id").count()
    area_counts = (
        _with_area(city_counts, cities)
        .groupBy("area", "product_id")
        .agg(
            F.sum("count").alias("click_count"),
            min_by("city_id", struct(-col("count"), "city_id")).alias("top_city_id"),
            (F.max("count") / F.sum("count")).alias("top_city_share"),
        )
    )
    order_by = [desc("click_count"), "product_id"]
    return (
        top_per_group(area_counts, ["area"], order_by, k, "product_rank")
        .join(
            products.select("product_id", "product_name").distinct(),
            "product_id",
            "left",
        )
        .select(
            "area",
            "product_id",
            "product_name",
            "click_count",
            "product_rank",
            "top_city_id",
            "top_city_share",
        )
    )

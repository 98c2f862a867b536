"""Generation of co-occurring item pairs, split into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
    xxhash64,
)

from shoptrail.operators.joins import join_skewed
from shoptrail.operators.ranking import top_per_group
from shoptrail.session import shuffle_partitions
from shoptrail.storage.scratch import materialize

BLOCK_ITEMS = 128


def tiled_pairs(
    members: DataFrame, keys: Sequence[str], block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` of each group's distinct ``item`` values.

    Callers should first filter their groups to the items that can yield a result. A group that is
    still large is hashed into blocks of about ``block_items`` items. Each pair of blocks (a tile)
    is processed independently, so no row or task holds the whole group.
    """
    keys = list(keys)
    block_counts = (
        members.groupBy(keys)
        .count()
        .filter(col("count") > 1)
        .select(*keys, ceil(col("count") / block_items).alias("block_count"))
    )
    blocks = materialize(
        join_skewed(members, block_counts, keys)
        .groupBy(
            *keys, "block_count", pmod(xxhash64("item"), "block_count").alias("block")
        )
        .agg(collect_list("item").alias("items"))
    )
    lower_blocks = blocks.filter(col("block") < col("block_count") - 1).select(
        *keys,
        col("block").alias("low"),
        explode(sequence(col("block") + 1, col("block_count") - 1)).alias("high"),
        "items",
    )
    upper_blocks = blocks.filter(col("block") > 0).select(
        *keys,
        explode(sequence(lit(0), col("block") - 1)).alias("low"),
        col("block").alias("high"),
        col("items").alias("others"),
    )
    # Tiles are small but compute-heavy, so use a fixed partition count to preserve parallelism.
    # Spark's size estimate ignores block replication, so hint a merge join to prevent a broadcast.
    tile_keys = [*keys, "low", "high"]
    cross_block_pairs = (
        lower_blocks.repartition(shuffle_partitions(members.sparkSession), *tile_keys)
        .join(upper_blocks.hint("merge"), tile_keys)
        .select(*keys, explode("items").alias("item"), "others")
        .select(*keys, "item", explode("others").alias("other"))
        .select(
            *keys,
            least("item", "other").alias("item_a"),
            greatest("item", "other").alias("item_b"),
        )
    )
    return _pairs_in_block(blocks, keys).unionByName(cross_block_pairs)


def _pairs_in_block(blocks: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    return (
        blocks.select(*passthrough_cols, "items", explode("items").alias("item_a"))
        .select(*passthrough_cols, "item_a", explode("items").alias("item_b"))
        .filter(col("item_a") < col("item_b"))
    )


def frequent_pairs(
    baskets: DataFrame, min_count: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return ``(item_a, item_b, pair_count)`` for pairs found in at least ``min_count`` baskets.

    ``baskets`` has an ``items`` array of distinct values. Baskets of up to ``block_items`` items
    are exploded directly. Larger ones use prefix filtering: each item is withheld from its largest
    baskets, as long as their total count stays below ``min_count``. A frequent pair is still
    generated from its smallest basket, and withheld co-occurrences are then added back for the
    candidate pairs. This keeps counts exact while avoiding quadratic blowup on outlier baskets.
    """
    is_small = size("items") <= block_items
    postings = _large_basket_postings(baskets.filter(~is_small))
    withheld = materialize(_get_largest_baskets_per_item(postings, min_count))
    prefix_postings = postings.join(withheld, ["basket", "item"], "left_anti")

    small_pairs = _pairs_in_block(
        baskets.filter(is_small).withColumn("copies", lit(1)), ["copies"]
    )
    large_pairs = tiled_pairs(prefix_postings, ["basket", "copies"], block_items).drop(
        "basket"
    )
    pairs = materialize(_sum_pair_counts(small_pairs.unionByName(large_pairs)))
    return (
        _sum_pair_counts(
            pairs.unionByName(_find_withheld_cooccurrences(pairs, withheld, postings))
        )
        .filter(col("copies") >= min_count)
        .withColumnRenamed("copies", "pair_count")
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("copies").alias("copies"))


def _large_basket_postings(baskets: DataFrame) -> DataFrame:
    """Return one row per item of each distinct basket, using a content hash as the basket ID."""
    distinct_baskets = baskets.groupBy(sort_array("items").alias("items")).agg(
        count("*").alias("copies")
    )
    hashed_baskets = distinct_baskets.withColumns(
        {"basket": sha2(to_json("items"), 256), "basket_size": size("items")}
    )
    return materialize(
        hashed_baskets.select(
            "basket", "basket_size", "copies", explode("items").alias("item")
        )
    )


def _get_largest_baskets_per_item(postings: DataFrame, min_count: int) -> DataFrame:
    order_by = [desc("basket_size"), "basket"]
    running_count = F.sum("copies").over(Window.partitionBy("item").orderBy("place"))
    return (
        top_per_group(postings, ["item"], order_by, min_count - 1, "place")
        .withColumn("copies_so_far", running_count)
        .filter(col("copies_so_far") < min_count)
        .select("basket", "item")
    )


def _find_withheld_cooccurrences(
    pairs: DataFrame, withheld: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each pair's co-occurrences in baskets where at least one of its items was withheld."""

    def lookup(item_col: str, other_col: str) -> DataFrame:
        other_postings = postings.select(
            "basket", col("item").alias(other_col), "copies"
        )
        return (
            pairs.select("item_a", "item_b")
            .join(withheld.withColumnRenamed("item", item_col), item_col)
            .join(other_postings, ["basket", other_col])
        )

    cooccurrences = lookup("item_a", "item_b").unionByName(lookup("item_b", "item_a"))
    return cooccurrences.distinct().drop("basket")

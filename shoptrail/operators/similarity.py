"""A set similarity join that avoids comparing all pairs or collecting a set into one row.

Three filters prune the candidates before exact overlaps are computed:

- Identical sets are deduplicated to one representative, so duplicates only add output cost.
- Similar sets must share one of their rarest few elements (the prefix filter of Xiao et al., 2008).
- Their 128-bit bitmap signatures, with one bit set per element, must have a small Hamming distance.

None of the filters produces false negatives. Sets that share an element are joined in tiles of
bounded size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.joins import join_skewed, with_group_size
from shoptrail.operators.pairs import BLOCK_ITEMS, tiled_pairs
from shoptrail.operators.sequences import Sequences
from shoptrail.session import shuffle_partitions
from shoptrail.storage.scratch import materialize


def similar_sets(
    members: DataFrame,
    min_similarity: float,
    min_size: int,
    block_sets: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``(set_a, set_b, shared, similarity)`` for pairs of similar sets.

    Both sets must have at least ``min_size`` elements and a Jaccard similarity of at least
    ``min_similarity``. ``members`` has the columns ``set_id`` and ``element``, and may contain
    duplicate rows.
    """
    if not 0.5 <= min_similarity <= 1:
        raise ValueError("min_similarity must lie between 0.5 and 1")
    members = materialize(members.distinct())
    sets = materialize(_summarize_sets(members, min_size))
    representatives = sets.filter(col("set_id") == col("leader"))
    sizes = representatives.select("set_id", "size")
    ranked = materialize(
        _rank_elements_by_rarity(materialize(members.join(sizes, "set_id")))
    )

    # Prefix elements are those that could be the rarest element shared with a similar set.
    in_prefix = (col("rest") / col("size") >= min_similarity) & (col("frequency") > 1)
    keys = materialize(
        ranked.filter(in_prefix).join(representatives, ["set_id", "size"])
    )
    candidates = candidate_pairs(keys, min_similarity, block_sets).distinct()
    scored = _compute_candidate_overlap(materialize(candidates), ranked)
    return _expand_representative_pairs(
        scored.filter(col("similarity") >= min_similarity), sets
    )


def _jaccard(shared: Column, size_sum: Column) -> Column:
    return shared / (size_sum - shared)


def _summarize_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's size, signature and representative (``leader``).

    The representative is the smallest ``set_id`` with the same size and 128-bit fingerprint.
    """
    bit = pmod(F.hash("element"), 128)
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    fingerprint_parts = [
        bit_xor(xxhash64(lit(salt), "element")) for salt in ("low", "high")
    ]
    sets = (
        members.groupBy("set_id")
        .agg(
            count("*").alias("size"),
            array(*fingerprint_parts).alias("fingerprint"),
            bit_or(when(bit < 64, mask).otherwise(0)).alias("low_bits"),
            bit_or(when(bit >= 64, mask).otherwise(0)).alias("high_bits"),
        )
        .filter(col("size") >= min_size)
    )
    representatives = sets.groupBy("size", "fingerprint").agg(
        F.min("set_id").alias("leader")
    )
    return join_skewed(sets, representatives, ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def _rank_elements_by_rarity(members: DataFrame) -> DataFrame:
    """Add each element's ``frequency`` and suffix length (``rest``).

    The suffix is the element itself and all that follow it when its set is sorted rarest first.
    """
    counted = materialize(with_group_size(members, "element", "frequency"))
    ranked = (
        Sequences.of(counted, ["set_id"], ["frequency", "element"])
        .with_position("place")
        .rows
    )
    return ranked.withColumn("rest", col("size") - col("place") + 1).drop("place")


def candidate_pairs(
    keys: DataFrame, min_similarity: float, block_sets: int
) -> DataFrame:
    """Return pairs of sets that share a prefix element and could reach ``min_similarity``.

    ``a`` is the smaller set. The sets for each element are hashed into blocks, and each pair of
    blocks forms one tile of the join.
    """
    # The other set is at least as large, so the smaller set can use a shorter prefix.
    can_be_smaller = _jaccard(col("rest"), 2 * col("size")) >= min_similarity
    side_sizes = (
        keys.groupBy("element")
        .agg(count_if(can_be_smaller).alias("sets_a"), count("*").alias("sets_b"))
        .filter("sets_a > 0 AND sets_b > 1")
    )
    keys_with_counts = materialize(join_skewed(keys, side_sizes, "element"))
    block_counts = {side: ceil(col(f"sets_{side}") / block_sets) for side in "ab"}

    def build_join_side(df: DataFrame, side: str, other: str) -> DataFrame:
        return df.select(
            "element",
            struct("size", "set_id", "rest", "low_bits", "high_bits").alias(side),
            pmod(xxhash64("set_id"), block_counts[side]).alias(f"block_{side}"),
            explode(sequence(lit(0), block_counts[other] - 1)).alias(f"block_{other}"),
        )

    size_sum = col("a.size") + col("b.size")
    hamming = expr(
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )
    max_overlap = least("a.rest", "b.rest", floor((size_sum - hamming) / 2))
    # Tiles are small but compute-heavy, so use a fixed partition count to preserve parallelism.
    tile_keys = ["element", "block_a", "block_b"]
    return (
        build_join_side(keys_with_counts.filter(can_be_smaller), "a", "b")
        .repartition(shuffle_partitions(keys.sparkSession), *tile_keys)
        .join(build_join_side(keys_with_counts, "b", "a").hint("merge"), tile_keys)
        .filter(
            (_jaccard(max_overlap, size_sum) >= min_similarity) & (col("a") < col("b"))
        )
        .select("a.set_id", "b.set_id", size_sum)
        .toDF("a", "b", "size_sum")
    )


def _compute_candidate_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    elements = members.select("set_id", "element")
    return (
        candidates.join(elements.toDF("a", "element"), "a")
        .join(elements.toDF("b", "element"), ["b", "element"], "left_semi")
        .groupBy("a", "b", "size_sum")
        .agg(count("*").alias("shared"))
        .withColumn("similarity", _jaccard(col("shared"), col("size_sum")))
    )


def _expand_representative_pairs(
    similar_pairs: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand pairs of representatives to all sets they represent, and add pairs of equal sets."""
    for side in ("a", "b"):
        mapping = sets.select(
            col("leader").alias(side), col("set_id").alias(f"item_{side}")
        )
        similar_pairs = join_skewed(mapping, similar_pairs, side)
    equal = tiled_pairs(
        sets.withColumnRenamed("set_id", "item"), ["leader", "size"]
    ).withColumns({"shared": col("size"), "similarity": lit(1.0)})
    output_cols = [
        least("item_a", "item_b").alias("set_a"),
        greatest("item_a", "item_b").alias("set_b"),
        "shared",
        "similarity",
    ]
    return similar_pairs.select(output_cols).unionByName(equal.select(output_cols))

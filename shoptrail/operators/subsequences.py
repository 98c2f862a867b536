"""Subsequence matching and mining for sequences too long for a single row or task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.sequences import Sequences
from shoptrail.storage.scratch import materialize

CHUNK_ITEMS = 1_000

_MAX_BROADCAST_STEPS = 100_000


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return floor(dividend / divisor)


def chunk_sequences(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    item_col: str,
    piece_items: int,
) -> DataFrame:
    """Split each sequence into consecutive chunks of at most ``piece_items`` items.

    Returns ``(key_col, piece_no, items)``, with ``piece_no`` starting at 1.
    """
    projected = df.select(key_col, *order_cols, item_col)
    numbered = (
        Sequences.of(projected, [key_col], order_cols).with_position("position").rows
    )
    chunk_no = _floor_divide(col("position") - 1, piece_items) + 1
    return numbered.groupBy(key_col, chunk_no.alias("piece_no")).agg(
        sort_array(collect_list(struct("position", item_col)))[item_col].alias("items")
    )


def match_pattern_prefixes(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    item_col: str,
    patterns: DataFrame,
    piece_items: int = CHUNK_ITEMS,
) -> DataFrame:
    """Find the longest prefix of each pattern that occurs as a subsequence of each sequence.

    ``patterns`` has a ``pattern_id`` column and a ``pattern`` array column. Returns
    ``(key_col, pattern_id, depth)``, where ``depth`` is the prefix length. Depths of 0 are omitted.

    Each chunk independently computes its state transitions from entry depth to exit depth.
    Transitions compose, so long sequences are combined by tree reduction with a fan-in of
    ``piece_items``. Single-chunk sequences need no reduction.
    """
    chunks = materialize(
        chunk_sequences(df, key_col, order_cols, item_col, piece_items)
    )
    max_chunks = chunks.agg(F.max("piece_no")).first()[0] or 0
    steps = broadcast_if_small(
        patterns.select(
            "pattern_id", "pattern", posexplode("pattern").alias("entry", "awaited")
        ),
        _MAX_BROADCAST_STEPS,
    )
    is_single_chunk = (col("piece_no") == 1) & (size("items") < piece_items)
    transitions = _compute_chunk_transitions(
        chunks.filter(~is_single_chunk), key_col, steps
    )
    chunks_combined = 1
    while chunks_combined < max_chunks:
        transitions = _compose_transitions(transitions, key_col, piece_items)
        chunks_combined *= piece_items
    return (
        _compute_chunk_transitions(chunks.filter(is_single_chunk), key_col, steps)
        .unionByName(transitions)
        .filter(col("entry") == 0)
        .select(key_col, "pattern_id", "depth")
    )


def _compute_chunk_transitions(
    chunks: DataFrame, key_col: str, steps: DataFrame
) -> DataFrame:
    """Compute each chunk's exit ``depth`` for every ``entry`` depth from which a match advances."""

    def advance_match(depth: Column, item: Column) -> Column:
        return when(get("pattern", depth) == item, depth + 1).otherwise(depth)

    return (
        chunks.withColumn("awaited", explode(array_distinct("items")))
        .join(steps, "awaited")
        .filter((col("piece_no") > 1) | (col("entry") == 0))
        .withColumn("depth", aggregate("items", col("entry"), advance_match))
        .select(key_col, "pattern_id", "piece_no", "entry", "depth")
    )


def _compose_transitions(
    transitions: DataFrame, key_col: str, fan_in: int
) -> DataFrame:
    """Compose the transitions of every ``fan_in`` consecutive chunks into one parent chunk."""

    def apply_transition(depth: Column, transition: Column) -> Column:
        return when(transition["entry"] == depth, transition["depth"]).otherwise(depth)

    # Sort by descending entry depth within a chunk so a match takes at most one transition per chunk.
    transition = struct(
        "piece_no", (-col("entry")).alias("deepest_first"), "entry", "depth"
    )
    parent_no = _floor_divide(col("piece_no") - 1, fan_in) + 1
    return (
        transitions.groupBy(key_col, "pattern_id", parent_no.alias("parent_no"))
        .agg(sort_array(collect_list(transition)).alias("jumps"))
        .withColumn("entry", explode(array_distinct("jumps.entry")))
        .withColumn("depth", aggregate("jumps", col("entry"), apply_transition))
        .select(
            key_col, "pattern_id", col("parent_no").alias("piece_no"), "entry", "depth"
        )
    )


def frequent_subsequences(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    item_col: str,
    min_support: int,
    max_length: int,
    piece_items: int = CHUNK_ITEMS,
) -> DataFrame:
    """Return ``(pattern, support)`` for subsequences found in at least ``min_support`` sequences.

    Patterns grow by one item per pass, as in PrefixSpan. MLlib's implementation needs each sequence
    to fit in one row. Here a match is represented by its end position and is extended by joining
    to the first occurrence of each item after that position. A candidate is counted only if its
    suffix is frequent, and a match is materialized only if its pattern is frequent and extendable.
    """
    item_supports = materialize(
        df.groupBy(item_col)
        .agg(count_distinct(key_col).alias("support"))
        .filter(col("support") >= min_support)
    )
    frequent_rows = df.select(key_col, *order_cols, item_col).join(
        item_supports, item_col, "left_semi"
    )
    index = materialize(
        _build_occurrence_index(
            frequent_rows, key_col, order_cols, item_col, piece_items
        )
    )

    results = [item_supports.select(array(item_col).alias("pattern"), "support")]
    seeds = index.filter(col("block") == 0).withColumns(
        {"pattern": array(), "end": lit(0)}
    )
    matches = _extend_matches(seeds, key_col, piece_items)
    for length in range(2, max_length + 1):
        candidates = _extend_matches(
            matches.join(index, [key_col, "block"]), key_col, piece_items
        )
        prefix, suffix = (F.slice("pattern", start, length - 1) for start in (1, 2))
        candidates = candidates.filter(suffix.isin(results[-1].select("pattern")))
        pattern_supports = candidates.groupBy("pattern").agg(
            count("*").alias("support")
        )
        frequent = materialize(pattern_supports.filter(col("support") >= min_support))
        results.append(frequent)
        if length == max_length or frequent.isEmpty():
            break
        extendable = frequent.filter(suffix.isin(frequent.select(prefix))).select(
            "pattern"
        )
        matches = materialize(
            candidates.filter(~col("is_spent") & col("pattern").isin(extendable))
        )
    return reduce(DataFrame.unionByName, results)


def _build_occurrence_index(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    item_col: str,
    block_size: int,
) -> DataFrame:
    """Index the possible next occurrences of each item by block of positions.

    A row is its item's next occurrence for all positions from the previous occurrence up to its
    own. Each block therefore lists its own rows and at most one later row per distinct item.
    """
    numbered = Sequences.of(df, [key_col], order_cols).with_position("position").rows
    numbered = materialize(
        numbered.select(key_col, col(item_col).alias("item"), "position")
    )
    lagged = Sequences.of(numbered, [key_col, "item"], ["position"]).with_previous(
        "position", "previous"
    )
    blocks = sequence(
        _floor_divide(col("previous"), block_size),
        _floor_divide(col("position") - 1, block_size),
    )
    return (
        lagged.rows.fillna({"previous": 0})
        .withColumn("block", explode(blocks))
        .groupBy(key_col, "block")
        .agg(
            collect_list(struct("item", "previous", "position")).alias("occurrences"),
            F.max("position").alias("last"),
        )
    )


def _extend_matches(matches: DataFrame, key_col: str, block_size: int) -> DataFrame:
    """Extend each match by the first occurrence of every item after its ``end``.

    ``is_spent`` flags matches that have reached the end of their sequence, detected as the last
    position of a partially filled block.
    """
    return (
        matches.select(
            key_col, "pattern", "end", "block", "last", inline("occurrences")
        )
        .filter((col("previous") <= col("end")) & (col("end") < col("position")))
        .select(
            key_col,
            concat("pattern", array("item")).alias("pattern"),
            col("position").alias("end"),
            _floor_divide(col("position"), block_size).alias("block"),
            expr(f"position = last AND last < (block + 1) * {block_size}").alias(
                "is_spent"
            ),
        )
    )

"""Near-duplicate document detection using bottom-k sketches with a single hash function.

1. Sketch each document as its k smallest shingle hashes, and deduplicate identical shingle sets.
2. Build an inverted index of the sketch values. Near duplicates share most of their values, so each
   document is indexed only by its rarest ones, which keeps common passages out of the index.
3. Pick the most central member of each posting list as its hub. Lists with the same hub form a
   candidate cluster, which is split into bounded-size tiles that each include the hub.
4. Screen the documents in each tile using sketch overlaps and the sketch of the union. Fetch texts
   only for the candidates that pass, and verify every link on the full shingle sets.
5. If a cluster spans several tiles and still has several groups, compare across those groups. An
   exact count of each member's shingles that occur in no other group prunes most members, such as
   pages sharing a template. Remaining members outside the largest group are compared with the rest.

Tiles emit group merges rather than all matching pairs. Posting lists and tiles are never truncated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.components import find_connected_components
from shoptrail.llm.ragged import Ragged, lengths_to_offsets
from shoptrail.llm.sketches import (
    SimilarityConfig,
    Tile,
    bottom_k,
    compute_fingerprints,
    build_shingle_sets,
)
from shoptrail.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    text_bytes,
    iter_text_slices,
)
from shoptrail.operators.joins import broadcast_if_small, join_skewed
from shoptrail.session import shuffle_partitions
from shoptrail.storage.scratch import materialize, scratch_path, scratch_scope

BLOCK_DOCUMENTS = 256

# Longer documents are weighted as multiple documents to bound the amount of text per block.
_SHINGLES_PER_DOCUMENT = 4_096

_ALL_SHINGLES = 2**31 - 1
_MEMBER = ["row_no", "doc_id", "text_hash", "size"]

# Bit flags for the `side` column. Members that share a flag do not need to be compared.
_IN_LARGEST_GROUP = 1
_NEEDS_PLAINER_PARTNER = 2


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Text is split on ASCII whitespace and A-Z is lowercased. ``component_id`` is the smallest id in
    the connected component, and that document is marked ``kept``. Rows with no words or a null id
    are never linked and are kept. Rows that share an id are treated as one document with the links
    of all its texts.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    result_path = scratch_path(spark, "groups")
    with scratch_scope(spark):
        sketches = materialize(
            _compute_sketches(texts, likeness.shingle_words, likeness.sketch_size)
        )
        sets, duplicate_links = _deduplicate_shingle_sets(sketches)
        members = materialize(
            _build_candidate_clusters(materialize(_build_postings(sets, likeness)))
        )

        blocks = materialize(_assign_blocks(members, ["hub"], block_documents))
        links = _confirmed_links(_build_hub_tiles(blocks), sets, texts, likeness)
        groups = find_connected_components(links.unionByName(duplicate_links))

        large_clusters = blocks.filter(col("n_blocks") > 1).select(members.columns)
        if not large_clusters.isEmpty():
            large_clusters = materialize(
                _filter_linkable_members(
                    _find_multi_group_clusters(large_clusters, groups), texts, likeness
                )
            )
        if not large_clusters.isEmpty():
            tiles = _build_cross_side_tiles(large_clusters, block_documents)
            groups = _merge_groups(
                groups, _confirmed_links(tiles, sets, texts, likeness)
            )

        result = _with_group(sketches, groups).select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("group").alias("component_id"),
            col("doc_id").eqNullSafe(col("group")).alias("kept"),
        )
        return materialize(result, result_path)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, with all input columns.

    If several rows share a kept id, only the one with the smallest text hash is returned.
    """
    duplicate_ids = materialize(
        group_near_duplicates(docs, likeness)
        .groupBy("doc_id", "kept")
        .count()
        .filter(col("doc_id").isNotNull() & (~col("kept") | (col("count") > 1)))
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        packed = docs.select(
            "doc_id", xxhash64("text").alias("draw"), struct("*").alias("row")
        )
        return packed.join(broadcast_if_small(ids.select("doc_id")), "doc_id", how)

    result = filter_by_ids(duplicate_ids, "left_anti").select("row")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        deduplicated = (
            filter_by_ids(repeated_ids, "left_semi")
            .groupBy("doc_id")
            .agg(min_by("row", "draw"))
        )
        result = result.union(deduplicated.drop("doc_id"))
    return result.select("row.*")


def _compute_sketches(texts: DataFrame, shingle_words: int, k: int) -> DataFrame:
    """Compute a bottom-k sketch per text, keyed by ``row_no`` (stable only once materialized)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, text_slice in iter_text_slices(batch["text"]):
                sets = build_shingle_sets(text_slice, shingle_words)
                yield {
                    "doc_id": batch["doc_id"].slice(start, len(text_slice)),
                    "text_hash": batch["text_hash"].slice(start, len(text_slice)),
                    "size": sets.lengths,
                    "fingerprint": compute_fingerprints(sets),
                    "sketch": bottom_k(sets, k),
                }

    schema = (
        "doc_id long, text_hash long, size long, fingerprint binary, sketch array<long>"
    )
    return map_batches(texts, sketch_batches, schema).withColumn(
        "row_no", monotonically_increasing_id()
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative row per distinct shingle set, and links from its duplicates."""
    linkable = sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
    representatives = (
        linkable.groupBy("fingerprint")
        .agg(F.min("row_no"), min_by("doc_id", "row_no"), F.count("*"))
        .toDF("fingerprint", "leader_row", "target", "copies")
        .filter(col("copies") > 1)
    )
    duplicates = materialize(
        join_skewed(linkable, representatives, "fingerprint")
        .filter(col("row_no") != col("leader_row"))
        .select("row_no", col("doc_id").alias("source"), "target")
    )
    sets = linkable.join(
        broadcast_if_small(duplicates.select("row_no")), "row_no", "left_anti"
    )
    return sets, duplicates.drop("row_no")


def _build_postings(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Select the ``values`` to index per set, such that a near duplicate shares at least one.

    This is prefix filtering: two sketches with n values in common share one outside the n - 1 most
    frequent of either. Values unique to one sketch are never indexed, so sets with too few shared
    values are dropped here.
    """
    sketch_values = sets.select("row_no", explode("sketch").alias("value"))
    frequencies = sketch_values.groupBy("value").count().filter(col("count") > 1)
    shared_values = (
        join_skewed(sketch_values, frequencies, "value")
        .groupBy("row_no")
        .agg(sort_array(collect_list(struct("count", "value"))), F.sum("count"))
        .toDF("row_no", "rarest_first", "centrality")
    )
    min_overlap = ceil(col("size") * likeness.min_percent / 100)
    prefix_length = (
        F.size("rarest_first")
        - least(min_overlap, lit(likeness.min_shared)).cast("int")
        + 1
    )
    values = F.slice("rarest_first.value", 1, prefix_length)
    return (
        shared_values.join(sets.select(_MEMBER), "row_no")
        .filter(prefix_length > 0)
        .select(*_MEMBER, "centrality", values.alias("values"))
    )


def _build_candidate_clusters(postings: DataFrame) -> DataFrame:
    """Return each ``hub`` with its members. Sets in the same posting list share a hub."""
    exploded = postings.withColumn("value", explode("values"))
    hubs = (
        exploded.groupBy("value")
        .agg(F.max(struct("centrality", "row_no"))["row_no"], F.count("*"))
        .toDF("value", "hub", "length")
        .filter(col("length") > 1)
    )
    return join_skewed(exploded, hubs, "value").select("hub", *_MEMBER).distinct()


def _assign_blocks(
    members: DataFrame, keys: list[str], block_documents: int
) -> DataFrame:
    """Hash-partition the members of each key into ``n_blocks`` blocks of roughly equal weight."""
    weight = greatest(col("size") / _SHINGLES_PER_DOCUMENT, lit(1))
    block_counts = members.groupBy(keys).agg(
        ceil(F.sum(weight) / block_documents).alias("n_blocks")
    )
    block = pmod(xxhash64("row_no"), col("n_blocks"))
    return join_skewed(members, block_counts, keys).withColumn("block", block)


def _build_hub_tiles(blocks: DataFrame) -> DataFrame:
    """Return ``(tile, row_no, group)`` with one tile per block. ``group`` is null at this stage."""
    hub_blocks = when(col("row_no") == col("hub"), _index_range("n_blocks"))
    return blocks.select(
        "hub", "row_no", explode(hub_blocks.otherwise(array("block"))).alias("block")
    ).select(
        xxhash64("hub", "block").alias("tile"),
        "row_no",
        lit(None).cast("long").alias("group"),
    )


def _find_multi_group_clusters(clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of clusters with several groups, flagging those in the largest group."""
    clusters = materialize(_with_group(clusters, groups))
    largest_groups = (
        clusters.groupBy("hub", "group")
        .count()
        .groupBy("hub")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    multi_group = join_skewed(clusters, largest_groups, "hub")
    return materialize(
        multi_group.select(*clusters.columns, expr("group = largest AS inside"))
    )


def _filter_linkable_members(
    clusters: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members that could match another group, with their ``side`` flags.

    A member's ``private`` shingles occur in no other group, so they only enlarge the union with any
    partner. ``tolerance`` is the most private shingles a partner can have and still match. In a
    matching pair, the member with fewer private shingles is therefore within its own tolerance too.
    """
    join_keys = ["doc_id", "text_hash"]
    members = broadcast_if_small(
        materialize(clusters.select(*join_keys, "group").distinct())
    )
    member_texts = texts.join(members, join_keys, "left_semi").distinct()
    full_sets = materialize(
        _compute_sketches(member_texts, likeness.shingle_words, _ALL_SHINGLES)
    )
    shingles = full_sets.join(members, join_keys).select(
        *join_keys, "group", explode("sketch").alias("value")
    )
    cross_group = shingles.groupBy("value").agg(
        expr("min(group) < max(group) AS crosses")
    )
    cross_group = broadcast_if_small(materialize(cross_group.filter("crosses")))
    shared_counts = (
        shingles.join(cross_group, "value", "left_semi").groupBy(join_keys).count()
    )

    size, in_largest = col("size"), col("inside")
    n_private = size - col("count")
    tolerance = expr(f"100 * count div {likeness.min_percent}") - size
    candidates = materialize(
        clusters.join(shared_counts, join_keys).filter(tolerance >= 0)
    )
    partner_bounds = candidates.groupBy("hub").agg(
        struct(F.min(n_private), F.max(tolerance)).alias("all"),
        struct(
            F.min(when(~in_largest, n_private)), F.max(when(~in_largest, tolerance))
        ).alias("rest"),
    )
    best_bounds = when(in_largest, col("rest")).otherwise(col("all"))
    side = when(in_largest, _IN_LARGEST_GROUP).otherwise(0)
    side += when(n_private > tolerance, _NEEDS_PLAINER_PARTNER).otherwise(0)
    return (
        join_skewed(candidates, partner_bounds, "hub")
        .withColumn("best", best_bounds.cast("struct<private long, tolerance long>"))
        .filter(
            (col("best.private") <= tolerance) & (n_private <= col("best.tolerance"))
        )
        .select("hub", "row_no", "size", "group", side.alias("side"))
    )


def _build_cross_side_tiles(clusters: DataFrame, block_documents: int) -> DataFrame:
    """Return ``(tile, row_no, group)`` with one tile per block pair that shares no side flag."""
    blocks = materialize(_assign_blocks(clusters, ["hub", "side"], block_documents))
    sides = blocks.select("hub", "side", "n_blocks").distinct()
    block_pair = array(xxhash64("side", "block"), xxhash64("other_side", "other_block"))
    return (
        join_skewed(blocks, sides.toDF("hub", "other_side", "other_blocks"), "hub")
        .filter("side & other_side = 0")
        .withColumn("other_block", explode(_index_range("other_blocks")))
        .select(
            xxhash64("hub", sort_array(block_pair)).alias("tile"), "row_no", "group"
        )
    )


def _index_range(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _confirmed_links(
    tiles: DataFrame, sets: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the minimal ``(source, target)`` links that connect each tile's near duplicates."""

    def screen_tile(rows: pa.Table) -> Columns:
        candidates = rows.filter(Tile(rows, likeness).screen())
        return {
            name: candidates[name] for name in ("tile", "group", "doc_id", "text_hash")
        }

    def connect_tile(rows: pa.Table) -> Columns:
        slices = iter_text_slices(rows["text"])
        parts = [build_shingle_sets(part, likeness.shingle_words) for _, part in slices]
        sizes = np.concatenate([part.lengths for part in parts])
        full_sets = Ragged(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(sizes)
        )
        sketches = pa.table(
            {"size": sizes, "sketch": bottom_k(full_sets, likeness.sketch_size)}
        )
        old_labels = rows["group"].to_numpy()
        new_labels = Tile(sketches, likeness).connect(full_sets, old_labels)
        sources, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return {
            "source": sources,
            "target": new_labels[old_labels != new_labels][first_indices],
        }

    def repartition_by_tile(df: DataFrame) -> DataFrame:
        # Tiles are small but CPU-heavy, so fix the partition count to prevent coalescing.
        return df.repartition(shuffle_partitions(df.sparkSession), "tile")

    group = coalesce("group", "doc_id").alias("group")
    tile_sketches = sets.join(broadcast_if_small(materialize(tiles)), "row_no").select(
        "tile", group, "doc_id", "text_hash", "size", "sketch"
    )
    schema = "tile long, group long, doc_id long, text_hash long"
    candidates = materialize(
        map_groups(repartition_by_tile(tile_sketches), "tile", screen_tile, schema)
    )

    candidate_texts = texts.join(
        broadcast_if_small(candidates), ["doc_id", "text_hash"]
    )
    # Deduplicate so that repeated input rows appear only once per tile.
    tile_texts = candidate_texts.select("tile", "group", "text").distinct()
    return materialize(
        map_groups(
            repartition_by_tile(tile_texts),
            "tile",
            connect_tile,
            "source long, target long",
        )
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    components = groups.select(col("node").alias("doc_id"), "component")
    labelled = df.join(components, "doc_id", "left")
    return labelled.withColumn("group", coalesce("component", "doc_id")).drop(
        "component"
    )


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge groups using additional links between group labels."""
    if links.isEmpty():
        return groups
    merged = find_connected_components(links)
    relabelled = groups.join(merged.toDF("component", "merged"), "component", "left")
    return relabelled.select(
        "node", coalesce("merged", "component").alias("component")
    ).union(merged)

"""Benchmark decontamination: find documents with exact or approximate copies of benchmark items.

The items are indexed (see ``cgk``) and broadcast in blocks of bounded size. The corpus is scanned
once per block, and tasks emit only the matches.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from shoptrail.llm import words
from shoptrail.llm.cgk import MAX_PASSAGE_WORDS, PassageIndex
from shoptrail.llm.ragged import Ragged, concat_ranges
from shoptrail.llm.tasks import Columns, map_batches, text_bytes, iter_text_slices
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.storage.scratch import materialize

MAX_EDIT_RATE = 0.2
RECALL = 0.99
MIN_ITEM_WORDS = 6
BLOCK_BYTES = 4 << 20

_SLICE_BYTES = 4 << 20
_LEAK_SCHEMA = (
    "doc_id long, text_hash long, item_id long, passage long, n_words long, edits long"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = MAX_EDIT_RATE,
    recall: float = RECALL,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, text_hash, item_id, passage, n_words, edits)`` per row and matched passage.

    Word comparison ignores case and ASCII punctuation. Each ``(item_id, text)`` item is one
    passage, or is split evenly into several if it exceeds 64 words. A document span matches if its
    word-level edit distance (substitutions, deletions and insertions) is at most ``max_edit_rate``
    times the passage length. Every match is verified. Exact copies are always found, and copies
    with the maximum number of edits are found with probability ``recall``.

    Items that are null or shorter than ``min_item_words`` are ignored to avoid chance matches.
    Null and duplicate ids on either side are passed through unchanged. Null text never matches.
    """
    if not 0 <= max_edit_rate < 0.5:
        raise ValueError("max_edit_rate must be at least 0 and below 0.5")
    texts = docs.select(
        col("doc_id").cast("long"), _text_hash(), text_bytes().alias("text")
    )
    leaks = []
    for items in _iter_item_blocks(benchmark, block_bytes):
        passages, metadata = _split_into_passages(items, max(min_item_words, 1))
        if len(passages):
            leaks.append(
                _search_passages(
                    texts, PassageIndex(passages, max_edit_rate, recall), metadata
                )
            )
    return reduce(
        DataFrame.union, leaks or [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)]
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, min_edits)`` per row, from ``find_leaks`` output."""
    leak_stats = leaks.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        size(collect_set(struct("item_id"))).cast("long").alias("n_items"),
        F.min("edits").alias("min_edits"),
    )
    return (
        docs.select(_row_key())
        .join(materialize(leak_stats), "key", "left")
        .select(
            "key.doc_id",
            isnotnull("n_items").alias("contaminated"),
            "n_items",
            "min_edits",
        )
        .fillna({"n_items": 0})
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows matched by ``find_leaks``, preserving all input columns."""
    leak_keys = materialize(
        leaks.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(leak_keys), "key", "left_anti").select(
        "row.*"
    )


def _text_hash() -> Column:
    return xxhash64(text_bytes()).alias("text_hash")


def _row_key() -> Column:
    """Build a join key that distinguishes rows even when their ids are null or duplicated."""
    return struct(col("doc_id").cast("long").alias("doc_id"), _text_hash()).alias("key")


def _hash_words(texts: Ragged) -> Ragged:
    return words.hash_words(words.fold_case(texts), words.ALPHANUMERIC)


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items, hash-partitioned into blocks of about ``block_bytes``."""
    items = benchmark.select(col("item_id").cast("long"), text_bytes().alias("text"))
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
    )
    for block in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), n_blocks) == block
        yield items.filter(in_block).distinct().toArrow()


def _split_into_passages(
    items: pa.Table, min_words: int
) -> tuple[Ragged, pa.RecordBatch]:
    """Return each passage's word hashes and its ``(item_id, passage, n_words)`` metadata."""
    hashes = _hash_words(Ragged.from_arrow(items["text"]))
    valid_indices = np.flatnonzero(hashes.lengths >= min_words)
    hashes = hashes.take(valid_indices)
    counts = -(-hashes.lengths // MAX_PASSAGE_WORDS)
    item_idx = np.repeat(np.arange(len(hashes)), counts)
    passage_idx = concat_ranges(0, counts)
    starts = (
        hashes.offsets[item_idx]
        + hashes.lengths[item_idx] * passage_idx // counts[item_idx]
    )
    passages = Ragged(hashes.values, np.append(starts, len(hashes.values)))
    item_ids = items["item_id"].combine_chunks().take(valid_indices[item_idx])
    metadata = {
        "item_id": item_ids,
        "passage": passage_idx,
        "n_words": passages.lengths,
    }
    return passages, pa.record_batch(metadata)


def _search_passages(
    texts: DataFrame, index: PassageIndex, metadata: pa.RecordBatch
) -> DataFrame:
    block_bc = texts.sparkSession.sparkContext.broadcast((index, metadata))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_index, block_metadata = block_bc.value
        for batch in batches:
            for start, text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                rows, passages, edits = block_index.search(_hash_words(text_slice)).T
                doc_keys = {
                    name: batch[name].take(start + rows)
                    for name in ("doc_id", "text_hash")
                }
                yield doc_keys | block_metadata.take(passages).to_pydict() | {
                    "edits": edits
                }

    return map_batches(texts, search, _LEAK_SCHEMA)

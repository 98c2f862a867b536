"""Pack documents into training sequences without splitting any that fit (Ding et al., 2024).

Pieces of equal length are interchangeable, so best-fit decreasing runs on the length histogram,
whose size depends only on the sequence length. The resulting plan lists the slots for each length.
Each piece is assigned the slot that matches its rank among the pieces of that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from shoptrail.llm.ragged import Ragged, concat_ranges
from shoptrail.llm.tasks import Columns, map_batches, text_bytes, iter_text_slices
from shoptrail.llm.tokenization import Encoder
from shoptrail.session import shuffle_partitions
from shoptrail.storage.scratch import materialize

SEQUENCE_TOKENS = 4096

_CELLS_PER_PARTITION = 8
_MAX_CELLS = 1 << 18
_HASH_BITS = 40


class SlotAllocation(NamedTuple):
    """Slots for ``n_pieces`` equal-length pieces, ``per_sequence`` per consecutive sequence."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity. Runs sort fullest first."""

    room: int
    first: int
    n_sequences: int


def split_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize texts, append ``end_id`` and return ``(doc_id, piece, start, length, token_ids)``.

    Only documents longer than ``capacity`` tokens are split, into full pieces and a remainder. A
    null or empty text yields one piece containing only ``end_id``. Rows with null or duplicate ids
    are included. ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    encoder = Encoder.broadcast(docs.sparkSession, vocabulary, end_id)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for first_row, texts in iter_text_slices(batch["text"]):
                token_ids = encoder.value.encode(texts)
                piece_counts = -(-token_ids.lengths // capacity)
                row_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                bounds = np.append(
                    token_ids.offsets[row_indices] + piece_indices * capacity,
                    len(token_ids.values),
                )
                yield {
                    "doc_id": batch["doc_id"].take(first_row + row_indices),
                    "piece": piece_indices,
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "token_ids": Ragged(token_ids.values, bounds).to_arrow(),
                }

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(texts, tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    All other columns are carried through a single shuffle and act as tie-breakers. The assignment
    is deterministic regardless of input partitioning or the number of shuffle partitions.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    plan = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=SlotAllocation._fields)
    )

    slot_index = col("rank") - col("first_rank")
    return (
        _rank_within_length(pieces, sum(histogram.values()))
        .join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < col("n_pieces")))
        .withColumn("place", slot_index)
        .select(
            "row.*",
            expr("first_sequence + place div per_sequence").alias("sequence_id"),
            expr("first_offset + place % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into ``(sequence_id, doc_ids, lengths, token_ids)``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", "pieces.doc_id", "pieces.length", token_ids)
        .toDF("sequence_id", "doc_ids", "lengths", "token_ids")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for a histogram of piece lengths using best-fit decreasing.

    Sequences with the same layout are handled as one run. Each length splits off at most two runs,
    and filling a run at least halves its remaining capacity, so the plan has
    O(capacity log capacity) entries.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = []
    runs = [_OpenSequenceRun(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            run = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(run.room // length, count - n_placed)
            n_used = min(run.n_sequences, (count - n_placed) // per_sequence)
            n_pieces = n_used * per_sequence
            offset = capacity - run.room
            plan.append(
                SlotAllocation(
                    length, n_placed, n_pieces, run.first, per_sequence, offset
                )
            )
            n_placed += n_pieces
            insort(
                runs,
                _OpenSequenceRun(run.room - per_sequence * length, run.first, n_used),
            )
            if n_used < run.n_sequences:
                insort(
                    runs,
                    _OpenSequenceRun(
                        run.room, run.first + n_used, run.n_sequences - n_used
                    ),
                )
    return plan


def _rank_within_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Rank the pieces of each length in hash order and return ``(row, length, rank)``.

    To avoid skew, frequent lengths are split into hash ranges (cells) that are ranked separately.
    The total number of cells is at most the number of distinct lengths plus ``_MAX_CELLS``.
    """
    extra_cells = min(
        _CELLS_PER_PARTITION * shuffle_partitions(pieces.sparkSession), _MAX_CELLS
    )
    n_cells = ceil(F.count("*") / max(n_pieces, 1) * extra_cells)
    with_cells = (
        pieces.select(
            struct("*"), "length", pmod(xxhash64("doc_id", "piece"), 2**_HASH_BITS)
        )
        .toDF("row", "length", "draw")
        .join(
            broadcast(pieces.groupBy("length").agg(n_cells.alias("n_cells"))), "length"
        )
        .withColumn("cell", shiftright(col("draw") * col("n_cells"), _HASH_BITS))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("cell"))
    cell_offsets = (
        with_cells.groupBy("length", "cell")
        .count()
        .select("length", "cell", (cumulative_count - col("count")).alias("earlier"))
    )
    rank_in_cell = row_number().over(
        Window.partitionBy("length", "cell").orderBy("draw", "row")
    )
    return with_cells.join(broadcast(cell_offsets), ["length", "cell"]).select(
        "row", "length", (col("earlier") + rank_in_cell - 1).alias("rank")
    )

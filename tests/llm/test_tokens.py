"""Test tokenization, token record files and packing, using whole-text encoding as the reference."""

import json
import random
import shutil
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shoptrail.llm import packing, queries, token_records, tokenization
from shoptrail.llm.ragged import Ragged
from shoptrail.llm.tokenization import Encoder, vocabulary_path
from shoptrail.session import SHUFFLE_PARTITIONS_SETTING, spark_settings
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BYTES = queries.RECORD_VOCABULARY
WORDS = queries.PACKING_VOCABULARY
TEXT_FRAGMENTS = [*" \n\t\r.,!'\"|sA7é😀台", "  ", " ", " ", "　", "\x85", "\x1c", "́"]
TEXT_FRAGMENTS += ["the", "'ll", "Σ", "<|endoftext|>"]


@cache
def library(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def encoder(name):
    return Encoder(Path(vocabulary_path(name)).read_text("utf-8"), end_id=2)


def encode_text(text, name=BYTES, end_id=2):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode(text_encoder, texts):
    encoded = text_encoder.encode(Ragged.from_bytes([text.encode() for text in texts]))
    return [ids.tolist() for ids in encoded]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
@example(["a\n\n", ".", "b  ", "", "c"])
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    assert encode(encoder(name), texts) == [encode_text(text, name) for text in texts]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMORY_SLOTS", 16)
    monkeypatch.setattr(tokenization, "_MEMORY_IDS", 300)
    small_cache_encoder = Encoder(encoder(BYTES).definition, end_id=2)
    for seed in range(20):
        text = generate_text(seed % 3, 10 * seed)
        assert encode(small_cache_encoder, [text]) == [encode_text(text)]


def test_unsplittable_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(encoder(BYTES).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    prefix_encoder = Encoder(json.dumps(definition), end_id=70_000)
    ids = (
        Tokenizer.from_str(prefix_encoder.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode(prefix_encoder, [text]) == [[*ids, 70_000]]
    assert prefix_encoder.id_bytes == 4


@pytest.mark.parametrize("end_id", [2, 2**32 - 1])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, end_id):
    output_dir = str(tmp_path / "tokens [1] 100%")
    token_records.write_token_records(
        create_edge_case_documents(spark), output_dir, vocabulary_path(BYTES), end_id
    )
    records = (
        token_records.read_token_records(spark, output_dir).orderBy("start").collect()
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in records) == sort_rows(
        (doc_id, pack_token_ids(encode_text(text, BYTES, end_id)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    doc_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in records] == [None, None, *doc_ids]
    assert [row.start for row in records] == [
        0,
        *accumulate(row.n_tokens for row in records[:-1]),
    ]


def test_shuffled_read_is_complete_and_deterministic_per_seed(spark, tmp_path):
    docs = documents(spark, [(i, generate_text(i, i)) for i in range(50)])
    output_dir = f"{tmp_path}/tokens"
    token_records.write_token_records(docs, output_dir, vocabulary_path(BYTES), 2)
    rows, same_seed_rows, other_seed_rows = (
        token_records.read_shuffled(spark, output_dir, seed).collect()
        for seed in (1, 1, 2)
    )
    assert rows == same_seed_rows != other_seed_rows
    assert (
        sorted(rows)
        == collect_sorted_rows(token_records.read_token_records(spark, output_dir))
        != rows
    )


def test_read_ignores_duplicate_files_from_task_retries(spark, tmp_path):
    docs = documents(spark, [(1, "some text")])
    output_dir = tmp_path / "tokens"
    token_records.write_token_records(docs, str(output_dir), vocabulary_path(BYTES), 2)
    for path in list(output_dir.glob("part-*")):
        shutil.copy(path, path.with_stem(f"{path.stem}0"))
    assert token_records.read_token_records(spark, str(output_dir)).count() == 1


def test_checksums_detect_corrupt_and_truncated_records(spark, tmp_path):
    record = token_records.encode_record(b"some ids")
    assert token_records.decode_record(record) == b"some ids"
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(ValueError, match="checksums"):
                token_records.decode_record(corrupted)

    output_dir = tmp_path / "tokens"
    docs = documents(spark, [(1, "some text")])
    token_records.write_token_records(docs, str(output_dir), vocabulary_path(BYTES), 2)
    [records_path] = output_dir.glob("*.records")
    records_path.write_bytes(records_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksums"):
        token_records.read_token_records(spark, str(output_dir)).collect()


def test_empty_input_produces_no_records_or_sequences(spark, tmp_path):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path / "tokens")
    token_records.write_token_records(empty_df, output_dir, vocabulary_path(BYTES), 2)
    assert (
        collect_sorted_rows(token_records.read_token_records(spark, output_dir)) == []
    )
    with pytest.raises(FileExistsError):
        token_records.write_token_records(
            empty_df, output_dir, vocabulary_path(BYTES), 2
        )
    packed = packing.pack_pieces(
        packing.split_into_pieces(empty_df, vocabulary_path(WORDS), 1)
    )
    assert collect_sorted_rows(packing.assemble_sequences(packed)) == []


def test_sample_records_match_reference_tokenizer(spark, sample_dir, sample_rows):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows("documents", "doc_id", "text")):
        ids = encode_text(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_record_files(spark, sample_dir)) == expected
    )


def pack_best_fit_decreasing(lengths, capacity):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths, asserting ``(sequence, offset, length)`` spans are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_per_piece_best_fit(histogram):
    placements, ranks = [], []
    for slots in packing.plan_best_fit(histogram, 24):
        for i in range(slots.n_pieces):
            sequence, position = divmod(i, slots.per_sequence)
            offset = slots.first_offset + position * slots.length
            placements.append((slots.first_sequence + sequence, offset, slots.length))
            ranks.append((slots.length, slots.first_rank + i))
    assert sorted(ranks) == sorted(
        (size, i) for size, n in histogram.items() for i in range(n)
    )
    assert get_sequence_lengths(placements) == pack_best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def brute_force_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = encode_text(text, WORDS, 1)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), pack_token_ids(chunk)


def test_edge_case_rows_are_split_packed_and_assembled(spark):
    pieces = packing.split_into_pieces(
        create_edge_case_documents(spark), vocabulary_path(WORDS), 1, 512
    )
    packed = packing.pack_pieces(with_conflicting_columns(pieces), 512)
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        brute_force_chunks(EDGE_CASE_ROWS, 512)
    )
    assert (
        max(
            get_sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in rows
            )
        )
        == 512
    )
    sequences = packing.assemble_sequences(packed).orderBy("sequence_id").collect()
    assert b"".join(row.token_ids for row in sequences) == b"".join(
        row.token_ids for row in rows
    )


def test_packing_skewed_lengths_is_independent_of_row_order(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, 0, rng.choice([7, 7, rng.randint(1, 30)])) for doc_id in range(2_000)
    ]
    first, second = (
        collect_sorted_rows(
            packing.pack_pieces(
                create_df(spark, input_rows, "doc_id long, piece int, length long"), 30
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second
    expected = pack_best_fit_decreasing([length for _, _, length in rows], 30)
    assert (
        get_sequence_lengths(
            (sequence, offset, size) for _, _, size, sequence, offset in first
        )
        == expected
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.plan_best_fit({9: 1}, 8)


def test_sample_pieces_match_reference_tokenizer_and_best_fit(
    spark, sample_dir, sample_rows
):
    pieces = brute_force_chunks(sample_rows("documents", "doc_id", "text"), 4096)
    rows = queries.best_fit_packing(spark, sample_dir).collect()
    digests = sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert sorted(row[:5] for row in rows) == digests
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == pack_best_fit_decreasing(
        [row.length for row in rows], 4096
    )


def test_packing_is_independent_of_partition_count(spark):
    rows = [(doc_id, 0, 3 + doc_id % 4) for doc_id in range(300)]
    pieces = create_df(spark, rows, "doc_id long, piece int, length long")
    results = []
    for num_partitions in (1, 7):
        with spark_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}):
            results.append(
                collect_sorted_rows(
                    packing.pack_pieces(pieces.repartition(num_partitions), 16)
                )
            )
    assert results[0] == results[1]

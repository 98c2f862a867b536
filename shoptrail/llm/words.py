"""Tokenize batches of texts and hash their words and n-grams."""

import string
from typing import NamedTuple

import numpy as np

from shoptrail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Byte-to-class lookup tables. A word is a run of bytes of the same class; class 0 is a delimiter.
NON_SPACE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte not in WHITESPACE + PUNCTUATION for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    NON_SPACE[byte] + (byte in PUNCTUATION) for byte in range(256)
)

ASCII_LOWER = bytes(range(256)).lower()

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges within a batch, grouped by text through ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def translate(texts: Ragged, table: bytes) -> Ragged:
    """Map each byte through a 256-entry lookup table."""
    return Ragged(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8), texts.offsets
    )


def fold_case(texts: Ragged) -> Ragged:
    """Apply Unicode case folding to each text."""
    return Ragged.from_bytes(
        [str(text, "utf-8", "replace").casefold().encode() for text in texts]
    )


def find_words(texts: Ragged, class_table: bytes) -> Spans:
    byte_classes = translate(texts, class_table).values
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_indices]
    return Spans(
        starts, boundaries[word_indices + 1], np.searchsorted(starts, texts.offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    for shift, multiplier in _MIX_STEPS:
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``content[start:end]`` span, reading it in 8-byte blocks."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(content) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    block_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + block_offsets]
        & _LOW_BYTES[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    tail_hashes = mix64(mix64(tail_blocks) + block_offsets.astype(np.uint64))
    hashes[long_spans] += Ragged(tail_hashes, lengths_to_offsets(tail_counts)).reduce(
        np.add
    )
    return hashes


def hash_words(texts: Ragged, class_table: bytes) -> Ragged:
    """Return the word hashes of each text."""
    spans = find_words(texts, class_table)
    return Ragged(hash_spans(texts.values, spans.starts, spans.ends), spans.offsets)


def ngram_starts(words: Ragged, n: int) -> Ragged:
    """Return the start index in ``words.values`` of every n-gram within each text."""
    counts = np.maximum(words.lengths - n + 1, 0)
    return Ragged(concat_ranges(words.offsets[:-1], counts), lengths_to_offsets(counts))


def hash_ngrams(words: Ragged, n: int) -> Ragged:
    """Return the n-gram hashes of each text, in ``ngram_starts`` order."""
    count = max(len(words.values) - n + 1, 0)
    hashes = words.values[:count]
    for shift in range(1, n):
        hashes = hashes * _GOLDEN_RATIO_64 + words.values[shift : shift + count]
    starts = ngram_starts(words, n)
    return Ragged(mix64(hashes[starts.values]), starts.offsets)

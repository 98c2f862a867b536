"""Greedy parsing of texts into the longest phrases that occur in a reference text."""

import math
from collections.abc import Sequence

import numpy as np

from shoptrail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Texts are split into segments that are parsed in lockstep. Phrases never span two segments.
SEGMENT_BYTES = 512

# This byte never occurs in UTF-8, so each padding byte counts as one phrase and can be subtracted.
_PADDING = 0xFF


def build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton, which recognizes all substrings."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0

    def add_state(state_edges: dict[int, int], suffix_link: int, depth: int) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


class PhraseParser:
    """A greedy parser backed by the transition table of a reference text's suffix automaton.

    A missing transition starts a new phrase. The table begins with one extra row per symbol, for
    the state of a phrase that has just started with that symbol. The phrase count is therefore the
    number of visits to those rows.
    """

    def __init__(self, reference: bytes) -> None:
        reference = reference.replace(bytes([_PADDING]), b"")
        alphabet = bytes(sorted(set(reference)))
        self._symbols = bytes(alphabet.find(byte) + 1 for byte in range(256))
        self._width = width = len(alphabet) + 1
        # A phrase is encoded as its offset in the reference, or as a literal byte not found there.
        self.bits_per_phrase = math.log2(len(reference) + 256)

        edges = build_suffix_automaton(reference.translate(self._symbols))
        rows = [{}, *(edges[edges[0][symbol]] for symbol in range(1, width)), *edges]
        flat_indices = [
            state * width + symbol for state, row in enumerate(rows) for symbol in row
        ]
        self._table = np.tile(
            np.arange(width, dtype=np.min_scalar_type(len(rows))), len(rows)
        )
        self._table[flat_indices] = [
            width + target for row in rows for target in row.values()
        ]

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        symbols = np.frombuffer(segments.tobytes().translate(self._symbols), np.uint8)
        flat_indices = np.zeros(segments.shape[1], np.int64)
        states = np.empty(segments.shape, self._table.dtype)
        for step_symbols, next_states in zip(symbols.reshape(segments.shape), states):
            flat_indices += step_symbols
            self._table.take(flat_indices, out=next_states, mode="clip")
            np.multiply(next_states, self._width, out=flat_indices, dtype=np.int64)
        return (states < self._width).sum(axis=0)


def count_phrases(texts: Ragged, parsers: Sequence[PhraseParser]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per reference."""
    segment_offsets = lengths_to_offsets(-(-texts.lengths // SEGMENT_BYTES))
    padded = np.full(segment_offsets[-1] * SEGMENT_BYTES, _PADDING, np.uint8)
    padded[concat_ranges(segment_offsets[:-1] * SEGMENT_BYTES, texts.lengths)] = (
        texts.values
    )
    segments = np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T)

    counts = np.stack([parser.count_phrases(segments) for parser in parsers], axis=1)
    padding = np.diff(segment_offsets) * SEGMENT_BYTES - texts.lengths
    return Ragged(counts, segment_offsets).reduce(np.add) - padding[:, None]

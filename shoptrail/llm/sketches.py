"""Bottom-k sketches of word shingles, and near-duplicate detection within a tile of documents."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from shoptrail.llm import words
from shoptrail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``min_percent``. The false negative rate for a pair exactly at
    the threshold is at most ``miss_rate``, and zero if both sets fit in their sketches.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or self.min_shared < 1
        ):
            raise ValueError(
                f"{self} cannot be met; check the threshold or enlarge the sketch"
            )

    @cached_property
    def min_shared(self) -> int:
        """Minimum number of hashes that two near duplicates must share in their union's sketch."""
        k, p = self.sketch_size, self.min_percent / 100
        binomial_pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(tail <= self.miss_rate for tail in accumulate(binomial_pmf))


def build_shingle_sets(texts: Ragged, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order.

    A text with at least one word but fewer than ``shingle_words`` is padded to a single shingle.
    """
    hashes = words.hash_words(
        words.translate(texts, words.ASCII_LOWER), words.NON_SPACE
    )
    pad_lengths = np.where(
        hashes.lengths > 0, np.maximum(shingle_words - hashes.lengths, 0), 0
    )
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], pad_lengths), 0)
    ngrams = words.hash_ngrams(
        Ragged(padded, lengths_to_offsets(hashes.lengths + pad_lengths)), shingle_words
    )

    shingles = Ragged(ngrams.values.view(np.int64), ngrams.offsets)
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.keep(is_first_occurrence[:-1])


def bottom_k(shingle_sets: Ragged, k: int) -> pa.ListArray:
    lengths = np.minimum(shingle_sets.lengths, k)
    min_hashes = shingle_sets.values[concat_ranges(shingle_sets.offsets[:-1], lengths)]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), min_hashes
    )


def compute_fingerprints(shingle_sets: Ragged) -> pa.Array:
    """Return an order-independent 128-bit fingerprint of each set."""
    hash_pairs = np.stack(
        [shingle_sets.values.view(np.uint64), words.mix64(shingle_sets.values)], axis=1
    )
    sums = Ragged(hash_pairs, shingle_sets.offsets).reduce(np.add)
    return Ragged(sums.ravel(), 2 * np.arange(len(shingle_sets) + 1)).to_arrow()


class Tile:
    """A bounded block of documents, each with its shingle set ``size`` and ``sketch``."""

    def __init__(self, docs: pa.Table, config: SimilarityConfig) -> None:
        self._likeness = config
        self._sizes = sizes = docs["size"].to_numpy()
        is_filled = np.arange(config.sketch_size) < sizes[:, None]
        hashes = docs["sketch"].combine_chunks().flatten().to_numpy()
        self._sketches = np.full(is_filled.shape, _MISSING_HASH)
        self._sketches[is_filled] = hashes

        # Store posting lists as matrix columns, so multiplying by the transpose counts overlaps.
        _, hash_indices, doc_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        column_indices = np.cumsum(doc_counts > 1) * (doc_counts > 1)
        postings = np.zeros((len(sizes), column_indices.max() + 1), np.float32)
        postings[np.nonzero(is_filled)[0], column_indices[hash_indices]] = 1
        overlaps = postings[:, 1:] @ postings[:, 1:].T

        scaled_min_overlap = config.min_percent * np.maximum.outer(sizes, sizes)
        self._is_candidate = np.triu(
            (100 * np.minimum.outer(sizes, sizes) >= scaled_min_overlap)
            & (
                (overlaps >= config.min_shared) | (100 * overlaps >= scaled_min_overlap)
            ),
            k=1,
        )

    def screen(self) -> np.ndarray:
        """Return a mask of the documents that have a likely near duplicate in the tile."""
        has_match = np.zeros(len(self._sizes), bool)
        for row in np.flatnonzero(self._is_candidate.any(axis=1)):
            candidates = self._likely_partners(row, ~(has_match & has_match[row]))
            has_match[candidates] = True
            has_match[row] |= len(candidates) > 0
        return has_match

    def connect(self, shingle_sets: Ragged, labels: np.ndarray) -> np.ndarray:
        """Merge clusters linked by a verified near-duplicate pair, keeping the smallest label.

        Documents already in the same cluster are not compared.
        """
        labels = labels.copy()
        for row in np.flatnonzero(self._is_candidate.any(axis=1)):
            candidates = self._likely_partners(row, labels != labels[row])
            if len(candidates):
                linked_labels = labels[
                    np.append(
                        candidates[self._confirm(shingle_sets, row, candidates)], row
                    )
                ]
                labels[np.isin(labels, linked_labels)] = linked_labels.min()
        return labels

    def _likely_partners(self, row: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the eligible candidates that share enough of the union's bottom-k hashes."""
        candidates = np.flatnonzero(self._is_candidate[row] & is_eligible)
        if not len(candidates):
            return candidates
        k = self._likeness.sketch_size
        query_sketch = np.broadcast_to(self._sketches[row], (len(candidates), k))
        merged = np.sort(np.hstack([query_sketch, self._sketches[candidates]]))
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        in_union_sketch = (np.cumsum(~is_duplicate, axis=1) < k) & (
            merged[:, 1:] != _MISSING_HASH
        )
        n_shared = (is_duplicate & in_union_sketch).sum(axis=1)
        is_exact = np.maximum(self._sizes[candidates], self._sizes[row]) <= k
        return candidates[is_exact | (n_shared >= self._likeness.min_shared)]

    def _confirm(
        self, shingle_sets: Ragged, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        query_set = shingle_sets[row]
        candidate_sets = shingle_sets.take(candidates)
        nearest = query_set.take(
            np.searchsorted(query_set, candidate_sets.values), mode="clip"
        )
        n_shared = candidate_sets.count(nearest == candidate_sets.values)
        return 100 * n_shared >= self._likeness.min_percent * (
            len(query_set) + candidate_sets.lengths - n_shared
        )

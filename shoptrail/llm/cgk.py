"""Approximate matching of known passages in texts, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a word sequence.
Each step emits the current word, and a random bit determined by the step and that word decides
whether to advance. Two walks misaligned by an edit tend to realign, so a small edit distance maps
to a small Hamming distance, which can be detected by sampling a few coordinates.
"""

import random
from collections.abc import Iterator
from functools import cache

import numpy as np

from shoptrail.llm.ragged import Ragged, concat_ranges
from shoptrail.llm.words import hash_ngrams, mix64, ngram_starts

MAX_PASSAGE_WORDS = 64

_STEPS_PER_WORD = 1.75
_KEYS_PER_WALK = 4
_COORDINATES_PER_KEY = 3
_WALK_COUNTS = (2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_TRIALS = 400
_WINDOWS_PER_STEP = 1_024
_COLLISIONS_PER_STEP = 1 << 18
_MAX_GRAM_SLOTS = 1 << 22
_WORD_BITS = 512

_RANDOM = mix64(np.arange(_WALK_COUNTS[-1] * 256)).reshape(-1, 256)
_COIN_FACTORS = (_RANDOM[:, : 2 * MAX_PASSAGE_WORDS] | 1).T.copy()
_KEY_FACTORS = (_RANDOM[:, -_KEYS_PER_WALK * _COORDINATES_PER_KEY :] | 1).T
_SAMPLED_SHARES = mix64(_KEY_FACTORS) / 2.0**64

_Pairs = tuple[np.ndarray, np.ndarray]


def lsh_keys(windows: np.ndarray, lengths: np.ndarray, n_walks: int) -> np.ndarray:
    """Compute a row of LSH keys per row of word hashes by sampling its embeddings' coordinates.

    Each input row is a zero-padded window whose actual length is given in ``lengths``.
    """
    n_steps = int(_STEPS_PER_WORD * lengths.max())
    padded = np.pad(windows, [(0, 0), (0, 1)])
    offsets = np.arange(len(padded))[:, None] * padded.shape[1]
    cursors = np.zeros((n_steps + 1, len(padded), n_walks), np.uint8)
    for step in range(n_steps):
        step_hashes = (
            padded.take(offsets + cursors[step]) * _COIN_FACTORS[step, :n_walks]
        )
        cursors[step + 1] = cursors[step] + (step_hashes.view(np.int64) < 0)

    sampled_steps = _SAMPLED_SHARES[:, None, :n_walks] * (
        _STEPS_PER_WORD * lengths[:, None]
    )
    sampled = padded.take(
        offsets + np.take_along_axis(cursors, sampled_steps.astype(np.int64), 0)
    )
    terms = (sampled + mix64(lengths)[:, None]) * _KEY_FACTORS[:, None, :n_walks]
    return np.hstack(
        terms.reshape(_KEYS_PER_WALK, -1, len(padded), n_walks).sum(axis=1)
    )


@cache
def walks_for_recall(max_edit_rate: float, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` at the maximum edit rate.

    The trials apply random edits to the longest passages, as those are the hardest to find.
    """
    rng = random.Random(0)
    lengths = np.resize(
        np.arange(MAX_PASSAGE_WORDS - 7, MAX_PASSAGE_WORDS + 1), _TRIALS
    )
    originals, edited = np.zeros((2, _TRIALS, MAX_PASSAGE_WORDS), np.uint64)
    for trial, length in enumerate(lengths.tolist()):
        text = [rng.getrandbits(64) for _ in range(2 * length)]
        originals[trial, :length] = text[:length]
        for pos in sorted(
            rng.sample(range(length), int(max_edit_rate * length)), reverse=True
        ):
            n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
            text[pos : pos + n_deleted] = [rng.getrandbits(64)] * n_inserted
        edited[trial, :length] = text[:length]

    for n_walks in _WALK_COUNTS:
        collides = lsh_keys(originals, lengths, n_walks) == lsh_keys(
            edited, lengths, n_walks
        )
        if collides.any(axis=1).mean() >= recall:
            return n_walks
    raise ValueError(
        f"a recall of {recall} is out of reach at an edit rate of {max_edit_rate}"
    )


def min_edit_distances(
    passages: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Compute the exact edit distance from each passage to the best-matching span of its region."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int16)
    costs = np.zeros((len(regions), len(columns)), np.int16)
    edits = np.zeros(len(regions), np.int64)
    for prefix_len in range(1, lengths.max() + 1):
        is_mismatch = regions != passages[:, prefix_len - 1, None]
        costs[:, 1:] = np.minimum(costs[:, :-1] + is_mismatch, costs[:, 1:] + 1)
        costs[:, 0] = prefix_len
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        edits[lengths == prefix_len] = costs[lengths == prefix_len].min(axis=1)
    return edits


class PassageIndex:
    """An LSH index over CGK embeddings of passages of up to ``MAX_PASSAGE_WORDS`` word hashes."""

    def __init__(self, passages: Ragged, max_edit_rate: float, recall: float) -> None:
        self._lengths = passages.lengths
        self._words = _to_padded_matrix(
            passages.values, passages.offsets[:-1], passages.offsets[1:]
        )
        self._word_bits = _word_bits(self._words)
        self._walks = walks_for_recall(max_edit_rate, recall)
        self._max_edits = (max_edit_rate * np.arange(MAX_PASSAGE_WORDS + 1)).astype(
            np.int64
        )

        batches = (
            (self._words[batch], self._lengths[batch])
            for batch in _steps(len(passages))
        )
        keys = np.vstack(
            [lsh_keys(words, lengths, self._walks) for words, lengths in batches]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)

        # Map each n-gram to a bitmask of the lengths of the passages that contain it.
        self._n = next(
            n for n in (3, 2, 1) if self._intact_ngrams(self._lengths, n).min() > 0
        )
        ngrams = hash_ngrams(passages, self._n)
        n_slots = min(16 << len(ngrams.values).bit_length(), _MAX_GRAM_SLOTS)
        self._length_bits = np.zeros(n_slots, np.uint64)
        bits = np.uint64(1) << (self._lengths - 1).astype(np.uint64)
        np.bitwise_or.at(
            self._length_bits, self._slot_of(ngrams.values), bits[ngrams.owners]
        )

    def search(self, texts: Ragged) -> np.ndarray:
        """Return ``(text, passage, edits)`` rows for the passages found in texts of word hashes."""
        windows = self._possible_windows(texts)
        matches = [np.empty((0, 3), np.int64)]
        for batch in _steps(len(windows)):
            rows, starts, lengths = windows[batch].T
            window_words = _extract_word_spans(texts, rows, starts, starts + lengths)
            margin = 2 * self._max_edits[lengths]
            regions = _extract_word_spans(
                texts, rows, starts - margin, starts + lengths + margin
            )
            candidates = self._collisions(lsh_keys(window_words, lengths, self._walks))
            for window, passage, edits in self._verify(regions, candidates):
                matches.append(
                    _select_best_matches(
                        np.column_stack([rows[window], passage, edits])
                    )
                )
        return _select_best_matches(np.vstack(matches))

    def _slot_of(self, ngrams: np.ndarray) -> np.ndarray:
        return ngrams.view(np.int64) & (len(self._length_bits) - 1)

    def _intact_ngrams(self, length: np.ndarray, n: int) -> np.ndarray:
        """Return the minimum number of n-grams a match preserves; each edit changes at most n."""
        return length - n + 1 - n * self._max_edits[length]

    def _possible_windows(self, texts: Ragged) -> np.ndarray:
        """Return candidate ``(text, start, length)`` windows over all starts and passage lengths.

        Windows that share too few n-grams with the passages are pruned. This avoids most of the
        walks without losing any matches.
        """
        ngrams = hash_ngrams(texts, self._n)
        bits = self._length_bits[self._slot_of(ngrams.values)]
        is_hit = bits != 0
        hits = ngram_starts(texts, self._n).keep(is_hit)
        bits = bits[is_hit]
        hit_rows = hits.owners

        windows = []
        for length in np.unique(self._lengths).tolist():
            hit_indices = np.flatnonzero(bits & np.uint64(1 << length - 1))
            positions = hits.values[hit_indices]
            rows = hit_rows[hit_indices]
            # From its first hit, a match must extend this far to cover the minimum number of hits.
            last_positions = positions[self._intact_ngrams(length, self._n) - 1 :]
            positions = positions[: len(last_positions)]
            rows = rows[: len(last_positions)]
            earliest = last_positions + self._n - length - self._max_edits[length]
            earliest[1:] = np.maximum(earliest[1:], positions[:-1] + 1)
            earliest = np.maximum(earliest, texts.offsets[rows])
            counts = np.maximum(positions - earliest + 1, 0)
            columns = np.broadcast_arrays(
                np.repeat(rows, counts), concat_ranges(earliest, counts), length
            )
            windows.append(np.column_stack(columns))
        return np.vstack(windows)

    def _collisions(self, keys: np.ndarray) -> Iterator[_Pairs]:
        """Yield all ``(window, passage)`` pairs that share an LSH key, in batches of bounded size.

        Items from the same template share buckets, so one window can collide with most passages.
        """
        starts = np.searchsorted(self._keys, keys)
        windows, columns = np.nonzero(self._keys.take(starts, mode="clip") == keys)
        starts = starts[windows, columns]
        counts = (
            np.searchsorted(self._keys, keys[windows, columns], side="right") - starts
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _COLLISIONS_PER_STEP)) + 1
        )
        for batch in np.split(np.arange(len(counts)), split_points):
            passages = self._owners[concat_ranges(starts[batch], counts[batch])]
            pairs = np.sort(
                np.repeat(windows[batch], counts[batch]) * len(self._words) + passages
            )
            yield np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self._words))

    def _verify(
        self, regions: np.ndarray, candidates: Iterator[_Pairs]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's matching regions and passages, with their exact edit distances.

        Each passage word missing from the region costs an edit. This lower bound prunes most pairs.
        """
        absent_bits = ~_word_bits(regions)
        for windows, passages in candidates:
            n_missing = np.bitwise_count(
                self._word_bits[passages] & absent_bits[windows]
            ).sum(axis=1)
            is_candidate = n_missing <= self._max_edits[self._lengths[passages]]
            windows = windows[is_candidate]
            passages = passages[is_candidate]
            lengths = self._lengths[passages]
            edits = np.empty(len(passages), np.int64)
            for batch in _steps(len(passages)):
                words = self._words[passages[batch]]
                edits[batch] = min_edit_distances(
                    words, lengths[batch], regions[windows[batch]]
                )
            is_match = edits <= self._max_edits[lengths]
            yield windows[is_match], passages[is_match], edits[is_match]


def _word_bits(words: np.ndarray) -> np.ndarray:
    """Build a bitset for each row of word hashes, setting one bit per word and ignoring padding."""
    flags = np.zeros((len(words), _WORD_BITS), bool)
    flags[np.nonzero(words)[0], words[words != 0] % _WORD_BITS] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the ``(text, passage, edits)`` row with the fewest edits for each text and passage."""
    matches = matches[np.lexsort(matches.T[::-1])]
    return matches[np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1)]


def _steps(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOWS_PER_STEP)
        for start in range(0, count, _WINDOWS_PER_STEP)
    )


def _extract_word_spans(
    texts: Ragged, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract the words in each ``[start, end)`` span, clipped to the bounds of its row's text."""
    bounds = texts.offsets[rows], texts.offsets[rows + 1]
    return _to_padded_matrix(texts.values, starts.clip(*bounds), ends.clip(*bounds))


def _to_padded_matrix(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange((ends - starts).max())
    return words.take(positions, mode="clip") * (positions < ends[:, None])

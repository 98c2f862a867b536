"""Sliding-window classifier that detects short passages using only document-level labels.

The ``gru`` network scores overlapping windows of words, and a text gets its maximum window score.
Each word's embedding is concatenated with its max-pooled character n-gram embeddings, so the model
generalises to unseen spellings and inflections.

Training alternates between selecting the top-scoring window of each text and fitting those windows
to the document labels (multiple-instance learning). To guide the first selection, one embedding
dimension is initialised with the evidence that the feature is more frequent in positive texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pandas as pd

from shoptrail.llm import gru, words
from shoptrail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_NGRAM_BYTES = (4, 6, 8)
_EMBEDDING_SIZE = 4
_HIDDEN_SIZE = 12
_MAX_FEATURES = 1 << 16
_MIN_FEATURE_TEXTS = 3
_FALSE_DISCOVERY_RATE = 0.05
_WINDOWS_PER_PASS = 512

_SELECTION_ROUNDS = 3
_STEPS_PER_ROUND = 120
_BATCH_WINDOWS = 64
_NETWORK_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.3

# Label noise: the odds that a text is labelled positive for a reason the model cannot observe.
# Without this term, the model would overfit to the irrelevant words in such texts.
_UNEXPLAINED_ODDS = 0.1


class _Windows(NamedTuple):
    """A batch of texts encoded as windows of indices into its distinct words.

    ``features`` holds, for each distinct word, the word feature followed by its character n-grams.
    ``grid`` holds one row of word indices per window, padded with -1 and grouped by text.
    """

    spellings: Ragged
    features: Ragged
    grid: Ragged

    def text_of(self, window_index: int) -> bytes:
        word_ids = self.grid.values[window_index]
        return self.spellings.take(word_ids[word_ids >= 0]).values.tobytes()


def _split_into_windows(texts: Ragged) -> _Windows:
    texts = words.fold_case(texts)
    starts, ends, offsets = words.find_words(texts, words.ALPHANUMERIC)
    word_ids, hashes = pd.factorize(words.hash_spans(texts.values, starts, ends))
    unique_indices = np.empty(len(hashes), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))

    # Pad each distinct word with a space on both sides.
    lengths = ends[unique_indices] - starts[unique_indices] + 2
    word_bytes = texts.values.take(
        concat_ranges(starts[unique_indices] - 1, lengths), mode="clip"
    )
    spellings = Ragged(word_bytes, lengths_to_offsets(lengths))
    word_bytes[spellings.offsets[:-1]] = word_bytes[spellings.offsets[1:] - 1] = ord(
        " "
    )

    n_words = np.diff(offsets)
    n_windows = (n_words > 0) + -(
        -np.maximum(n_words - WINDOW_WORDS, 0) // WINDOW_STRIDE
    )
    window_starts = np.repeat(offsets[:-1], n_windows) + WINDOW_STRIDE * concat_ranges(
        0, n_windows
    )
    positions = window_starts[:, None] + np.arange(WINDOW_WORDS)
    is_word = positions < np.repeat(offsets[1:], n_windows)[:, None]
    grid = np.where(is_word, word_ids.take(positions, mode="clip"), -1).astype(np.int32)
    return _Windows(
        spellings,
        _extract_features(hashes, spellings),
        Ragged(grid, lengths_to_offsets(n_windows)),
    )


def _extract_features(word_hashes: np.ndarray, spellings: Ragged) -> Ragged:
    word_bytes = Ragged(spellings.values.astype(np.uint64), spellings.offsets)
    feature_groups = [Ragged(word_hashes, np.arange(len(word_hashes) + 1))]
    feature_groups += [words.hash_ngrams(word_bytes, n) for n in _NGRAM_BYTES]
    offsets = sum(group.offsets for group in feature_groups)
    hashes = np.empty(offsets[-1], np.uint64)
    write_offsets = offsets[:-1]
    for group in feature_groups:
        hashes[concat_ranges(write_offsets, group.lengths)] = group.values
        write_offsets = write_offsets + group.lengths
    return Ragged(hashes, offsets)


@dataclass
class WindowClassifier:
    """GRU classifier over windows of words.

    ``vectors`` has one embedding per hash in ``vocabulary``, plus a final row for unknown words.
    """

    vocabulary: np.ndarray
    vectors: np.ndarray
    weights: gru.Weights

    def score(self, texts: Ragged) -> np.ndarray:
        """Return each text's maximum window score in [0, 1], or 0 if it has no words."""
        return self._score_windows(self._look_up(_split_into_windows(texts))).reduce(
            np.maximum
        )

    @cached_property
    def _rows(self) -> pd.Index:
        return pd.Index(self.vocabulary)

    def _look_up(self, windows: _Windows) -> _Windows:
        """Map feature hashes to embedding indices and drop out-of-vocabulary n-grams."""
        indices = Ragged(
            self._rows.get_indexer(windows.features.values), windows.features.offsets
        )
        keep_mask = indices.values >= 0
        keep_mask[indices.offsets[:-1]] = True
        return windows._replace(features=indices.keep(keep_mask))

    def _embed(self, features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's input vector and the n-gram embeddings before pooling."""
        vectors = self.vectors.take(features.values, axis=0)
        word_vectors = vectors[features.offsets[:-1]]
        vectors[features.offsets[:-1]] = 0
        return (
            np.hstack(
                [word_vectors, Ragged(vectors, features.offsets).reduce(np.maximum)]
            ),
            vectors,
        )

    def _read(
        self, inputs: np.ndarray, grid: np.ndarray
    ) -> tuple[np.ndarray, gru.ForwardCache]:
        is_word = grid.T >= 0
        steps = inputs.take(grid.T, axis=0).transpose(0, 2, 1) * is_word[:, None]
        return gru.forward(self.weights, np.ascontiguousarray(steps), is_word)

    def _score_windows(self, windows: _Windows) -> Ragged:
        inputs = self._embed(windows.features)[0]
        grid = windows.grid.values
        logits = np.empty(len(grid))
        for start in range(0, len(grid), _WINDOWS_PER_PASS):
            batch_slice = slice(start, start + _WINDOWS_PER_PASS)
            logits[batch_slice] = self._read(inputs, grid[batch_slice])[0]
        return Ragged(gru.sigmoid(logits), windows.grid.offsets)

    def _evidence_of_windows(self, windows: _Windows) -> Ragged:
        inputs, _ = self._embed(windows.features)
        word_evidence = np.append(inputs[:, 0] + inputs[:, _EMBEDDING_SIZE], 0)
        return Ragged(
            word_evidence[windows.grid.values].max(axis=1), windows.grid.offsets
        )

    def _learn(self, batch: _Windows, labels: np.ndarray, optimizer: gru.Adam) -> None:
        """Run one training step on the cross-entropy loss.

        Embeddings use plain SGD, so those of rare features change little.
        """
        features, grid = batch.features, batch.grid.values
        inputs, ngram_vectors = self._embed(features)
        logits, cache = self._read(inputs, grid)
        scores = gru.sigmoid(logits)
        sample_weights = np.where(labels, scores / (scores + _UNEXPLAINED_ODDS), 1)
        d_logits = sample_weights * (scores - labels) / len(labels)
        gradients, d_steps = gru.backward(
            self.weights, cache, d_logits.astype(np.float32)
        )
        optimizer.step(gradients)

        d_inputs = np.zeros_like(inputs)
        np.add.at(d_inputs, grid[grid >= 0], d_steps.transpose(2, 0, 1)[grid >= 0])
        word_ids = features.owners
        is_max = ngram_vectors == inputs[word_ids, _EMBEDDING_SIZE:]
        d_vectors = d_inputs[word_ids, _EMBEDDING_SIZE:] * is_max
        d_vectors[features.offsets[:-1]] = d_inputs[:, :_EMBEDDING_SIZE]
        rows, columns = np.nonzero(d_vectors)
        flat_indices = features.values[rows] * _EMBEDDING_SIZE + columns
        np.subtract.at(
            self.vectors.ravel(),
            flat_indices,
            _EMBEDDING_LEARNING_RATE * d_vectors[rows, columns],
        )


def train(
    positives: Sequence[Ragged], negatives: Sequence[Ragged], seed: int
) -> WindowClassifier:
    """Fit a classifier on batches of positive and negative texts.

    If either class has no text containing words, the returned model scores every text as 0.
    """
    rng = np.random.default_rng(seed)
    texts_by_class = [_deduplicate_texts(negatives), _deduplicate_texts(positives)]
    vocabulary, evidence = _select_features(*texts_by_class)
    vectors = rng.normal(0, 0.02, (len(vocabulary) + 1, _EMBEDDING_SIZE)).astype(
        np.float32
    )
    vectors[:, 0] = np.append(evidence, 0)
    weights = gru.init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    model = WindowClassifier(vocabulary, vectors, weights)
    if not all(texts_by_class):
        weights["threshold"][:] = np.inf
        return model

    windows_by_class = [
        [model._look_up(_split_into_windows(texts)) for texts in batches]
        for batches in texts_by_class
    ]
    optimizer = gru.Adam(weights, _NETWORK_LEARNING_RATE)
    for score_fn in [model._evidence_of_windows] + [model._score_windows] * (
        _SELECTION_ROUNDS - 1
    ):
        top_windows = [
            [
                text
                for windows in batches
                for text in _get_top_scoring_windows(windows, score_fn(windows))
            ]
            for batches in windows_by_class
        ]
        for batch, labels in _sample_batches(*top_windows, rng):
            model._learn(model._look_up(_split_into_windows(batch)), labels, optimizer)
    return WindowClassifier(vocabulary, vectors, weights)


def _deduplicate_texts(batches: Sequence[Ragged]) -> list[Ragged]:
    """Deduplicate texts by the MinHash of their trigrams and drop texts with no words.

    Otherwise every word in a large group of near-duplicates would appear discriminative.
    """
    seen, deduplicated = set(), []
    for texts in batches:
        hashes = words.hash_words(texts, words.ALPHANUMERIC)
        min_hashes = words.hash_ngrams(hashes, 3).reduce(np.minimum)
        signatures = np.where(
            hashes.lengths < 3, hashes.reduce(np.add), min_hashes
        ).tolist()
        rows = {
            signatures[row]: row
            for row in np.flatnonzero(hashes.lengths)
            if signatures[row] not in seen
        }
        seen.update(rows)
        if rows:
            deduplicated.append(texts.take(np.array(list(rows.values()))))
    return deduplicated


def _count_document_frequencies(batches: Sequence[Ragged]) -> pd.Series:
    """Count the texts that contain each feature."""
    counts = [pd.Series([], np.array([], np.uint64), np.int64)]
    for texts in batches:
        _, features, grid = _split_into_windows(texts)
        feature_ids, hashes = pd.factorize(features.values)
        text_word_pairs = (grid.owners[:, None] * len(features) + grid.values)[
            grid.values >= 0
        ]
        text_ids, word_ids = np.divmod(pd.unique(text_word_pairs), len(features))
        word_features = Ragged(feature_ids, features.offsets).take(word_ids)
        feature_text_pairs = np.sort(
            word_features.values * len(texts) + text_ids[word_features.owners]
        )
        distinct_pairs = feature_text_pairs[np.diff(feature_text_pairs, prepend=-1) > 0]
        counts.append(pd.Series(np.bincount(distinct_pairs // len(texts)), hashes))
    return pd.concat(counts).groupby(level=0, sort=False).sum()


def _select_features(
    negatives: Sequence[Ragged], positives: Sequence[Ragged]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top positive-class features and their evidence, ranked by evidence then frequency.

    Evidence is the log ratio of positive to negative document frequency, minus two standard errors.
    To correct for multiple testing, it is set to 0 for features that fail Benjamini-Hochberg.
    """
    counts = pd.concat(
        [
            _count_document_frequencies(positives),
            _count_document_frequencies(negatives),
        ],
        axis=1,
    ).fillna(0)
    n_tested = (counts.sum(axis=1) >= _MIN_FEATURE_TEXTS).sum()
    counts = counts[counts[0] >= _MIN_FEATURE_TEXTS]
    pos_counts, neg_counts = counts.to_numpy().T
    class_ratio = (sum(map(len, negatives)) + 1) / (sum(map(len, positives)) + 1)

    log_ratios = np.log(class_ratio * (pos_counts + 0.5) / (neg_counts + 0.5))
    evidence = np.maximum(
        log_ratios - 2 * np.sqrt(1 / (pos_counts + 0.5) + 1 / (neg_counts + 0.5)), 0
    )
    p_values = np.where(
        evidence > 0,
        _binomial_tail_bound(pos_counts, neg_counts, 1 / (1 + class_ratio)),
        1,
    )
    evidence *= _benjamini_hochberg_mask(p_values, n_tested)
    top_indices = np.lexsort([-pos_counts, -evidence])[:_MAX_FEATURES]
    return counts.index.to_numpy()[top_indices], evidence[top_indices]


def _binomial_tail_bound(
    successes: np.ndarray, failures: np.ndarray, success_prob: float
) -> np.ndarray:
    """Return the Chernoff bound on the binomial tail probability ``P(X >= successes)``."""
    trials = successes + failures
    success_term = successes * np.log(successes / (trials * success_prob))
    return np.exp(
        -success_term
        - failures * np.log(np.maximum(failures, 1) / (trials * (1 - success_prob)))
    )


def _benjamini_hochberg_mask(p_values: np.ndarray, n_tested: int) -> np.ndarray:
    """Return a mask of the p-values that are significant under the Benjamini-Hochberg procedure."""
    sorted_p = np.sort(p_values)
    passing = sorted_p[
        sorted_p * n_tested <= _FALSE_DISCOVERY_RATE * np.arange(1, len(sorted_p) + 1)
    ]
    return p_values <= passing.max(initial=-1)


def _get_top_scoring_windows(windows: _Windows, scores: Ragged) -> list[bytes]:
    return [
        windows.text_of(offset + row.argmax())
        for offset, row in zip(scores.offsets, scores)
    ]


def _sample_batches(
    negatives: list[bytes], positives: list[bytes], rng: np.random.Generator
) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Yield mini-batches that are 25% positive, regardless of class imbalance."""
    labels = np.arange(_BATCH_WINDOWS) < _BATCH_WINDOWS // 4
    rng.shuffle(negatives)
    rng.shuffle(positives)
    class_iterators = cycle(negatives), cycle(positives)
    for _ in range(_STEPS_PER_ROUND):
        yield Ragged.from_bytes(
            [next(class_iterators[label]) for label in labels.tolist()]
        ), labels

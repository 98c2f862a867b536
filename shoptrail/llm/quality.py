"""Quality filtering based on repetition counts and similarity to a trusted corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one
fitted on the trusted texts and one on the raw corpus (Xie et al., 2023), divided by the number of
n-grams. Only bucket counts are shuffled, and the model size is fixed by ``n_buckets``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import words
from shoptrail.llm.ragged import Ragged
from shoptrail.llm.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    text_bytes,
    iter_text_slices,
)

BUCKETS = 1 << 17

# In nats per n-gram. A text that is equally likely under both models scores 0.
MIN_LOG_RATIO = -0.3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_PSEUDO_COUNT = 2.0
_REPEAT_WINDOW = 3
_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_LINES = bytes(byte != ord("\n") for byte in range(256))
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


def fit_log_ratios(
    raw_docs: DataFrame, trusted_docs: DataFrame, n_buckets: int = BUCKETS
) -> np.ndarray:
    """Compute the log-likelihood ratio of trusted to raw text for each n-gram bucket.

    Both tables are counted in full. Counts are scaled to the same total before smoothing, so rare
    n-grams have little effect either way. If either table has no words, all log ratios are 0.
    """
    counts = np.stack(
        [_count_ngrams(trusted_docs, n_buckets), _count_ngrams(raw_docs, n_buckets)]
    )
    totals = counts.sum(axis=1, keepdims=True)
    trusted_counts, raw_counts = (
        counts * (totals.min() / np.maximum(totals, 1)) + _PSEUDO_COUNT
    )
    return np.log(trusted_counts / raw_counts)


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for every row, including null and duplicate ids.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in repeated
    trigrams. ``base_failed`` flags texts that are too short (including null and empty ones) or too
    repetitive. Any other text is ``kept`` if its ``log_ratio`` is at least ``min_log_ratio``.
    """
    result = _evaluate_quality(docs, log_ratios, min_log_ratio)
    return docs.select("doc_id", result.alias("verdict")).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows kept by ``score_quality``, with all input columns and without a shuffle."""
    return docs.filter(_evaluate_quality(docs, log_ratios, min_log_ratio)["kept"])


def _ngram_buckets(texts: Ragged, n_buckets: int) -> list[Ragged]:
    """Hash unigrams and bigrams into buckets.

    Case is preserved and punctuation counts as a word, since both are signals of low-quality text.
    """
    unigrams = words.hash_words(texts, words.WORD_AND_PUNCTUATION_CLASSES)
    return [
        Ragged(((ngrams.values >> 32) * n_buckets >> 32).view(np.int64), ngrams.offsets)
        for ngrams in (unigrams, words.hash_ngrams(unigrams, 2))
    ]


def _count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                for ngrams in _ngram_buckets(texts, n_buckets):
                    counts += np.bincount(ngrams.values, minlength=n_buckets)
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select(text_bytes().alias("text")),
        count_partition,
        "bucket long, count long",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )


def _evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float
) -> Column:
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_texts(texts: Ragged) -> Columns:
        stats = _compute_text_stats(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
        log_ratio = _mean_log_ratio(texts, model.value)
        is_kept = ~base_failed & (log_ratio >= min_log_ratio)
        return {
            **stats,
            "base_failed": base_failed,
            "kept": is_kept,
            "log_ratio": log_ratio,
        }

    return apply_text_udf(docs.sparkSession, score_texts, _QUALITY_RESULT_SCHEMA)


def _mean_log_ratio(texts: Ragged, log_ratios: np.ndarray) -> np.ndarray:
    ngrams_by_order = _ngram_buckets(texts, len(log_ratios))
    total = sum(
        Ragged(log_ratios[ngrams.values], ngrams.offsets).reduce(np.add)
        for ngrams in ngrams_by_order
    )
    return total / np.maximum(sum(ngrams.lengths for ngrams in ngrams_by_order), 1)


def _compute_text_stats(texts: Ragged) -> Columns:
    spans = words.find_words(texts, words.NON_SPACE)
    hashes = Ragged(
        words.hash_spans(texts.values, spans.starts, spans.ends), spans.offsets
    )
    word_bytes = Ragged(spans.ends - spans.starts, spans.offsets).reduce(np.add)
    continuation_bytes = texts.count(texts.values >> 6 == 0b10)
    return {
        "n_words": hashes.lengths,
        "word_chars": word_bytes - continuation_bytes,
        "n_symbols": texts.count(words.translate(texts, _SYMBOLS).values.view(bool)),
        "n_dup_lines": _count_duplicate_lines(texts, spans.starts),
        "n_repeat_words": _count_repeated_words(hashes),
    }


def _find_duplicate_hash_pairs(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes in each row: ``n - 1`` pairs for ``n`` copies."""
    keys = hashes.values + np.repeat(
        words.mix64(np.arange(len(hashes))), hashes.lengths
    )
    order = np.argsort(keys)
    pairs = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[pairs], order[pairs + 1]


def _count_duplicate_lines(texts: Ragged, word_starts: np.ndarray) -> np.ndarray:
    starts, ends, offsets = words.find_words(texts, _LINES)
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    lines = Ragged(words.hash_spans(texts.values, starts, ends), offsets).keep(has_word)
    _, duplicate_indices = _find_duplicate_hash_pairs(lines)
    return np.bincount(lines.owners[duplicate_indices], minlength=len(texts))


def _count_repeated_words(hashes: Ragged) -> np.ndarray:
    repeated = np.concatenate(
        _find_duplicate_hash_pairs(words.hash_ngrams(hashes, _REPEAT_WINDOW))
    )
    starts = words.ngram_starts(hashes, _REPEAT_WINDOW).values[repeated]
    is_covered = np.zeros(len(hashes.values), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return hashes.count(is_covered)

"""Distinguish generated keys from long words, names and numbers using only column expressions.

A token's encoding is the smallest alphabet that contains all its characters. Three tests compare
the token with uniform samples from that alphabet, each giving a standard normal score for a key:

- chi-squared, for symbol frequencies that are too uneven or too even;
- runs, for too few or too many transitions between digits, lowercase, uppercase and punctuation;
- serial correlation, for dependence between adjacent symbols, as in ``abcdef``.

The tests have little power on short tokens, so the null hypothesis is reversed: the token is
ordinary text, whose scores drift from zero with the square root of its length. A token is flagged
as a key when that hypothesis is rejected. The Benjamini-Hochberg procedure controls the false
discovery rate (FDR) per length bucket, so that the many long words neither mask the longer keys nor
get mistaken for them.
"""

import math
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    btrim,
    cbrt,
    coalesce,
    col,
    desc,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log,
    log2,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.llm.expressions import let

# Ordered by alphabet size, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Lower bound on the Euclidean norm of the three scores for ordinary text, divided by sqrt(length).
ORDINARY_DRIFT = 1.05

_CHARACTER_CLASSES = (digits, ascii_lowercase, ascii_uppercase, "+/_-")
_RUN_PATTERN = "|".join(f"[{characters}]+" for characters in _CHARACTER_CLASSES)
_LEVELS_PER_HALVING = 4
_MAX_LEVEL = 255


def run_randomness_tests(token: Column) -> Column:
    """Return ``(encoding, uniformity, runs, serial)``, all null if no encoding fits the token."""
    encodings = array(
        *(_describe_encoding(name, alphabet) for name, alphabet in ENCODINGS.items())
    )
    matching = F.filter(
        encodings, lambda encoding: btrim(token, encoding["alphabet"]) == ""
    )
    return let(
        get(matching, 0),
        lambda encoding: struct(
            encoding["name"].alias("encoding"),
            _uniformity_z_score(token, encoding["alphabet"]).alias("uniformity"),
            _runs_z_score(token, encoding["two_alike"], encoding["three_alike"]).alias(
                "runs"
            ),
            _serial_correlation(token, encoding["alphabet"]).alias("serial"),
        ),
    )


def evidence_level(token: Column) -> Column:
    """Return a level in 0-255 such that the ordinary-text p-value is at most ``2^(-level/4)``."""

    def scores_to_level(scores: Column) -> Column:
        norm = sqrt(
            scores["uniformity"] ** 2 + scores["runs"] ** 2 + scores["serial"] ** 2
        )
        z_score = greatest(ORDINARY_DRIFT * sqrt(length(token)) - norm, lit(0.0))
        neg_log2_p = -_log_normal_tail(z_score) / math.log(2)
        return when(
            z_score > 0, least(_LEVELS_PER_HALVING * neg_log2_p, lit(_MAX_LEVEL))
        )

    return coalesce(
        let(run_randomness_tests(token), scores_to_level).cast("int"), lit(0)
    )


def fit_fdr_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Compute the minimum significant evidence level per length bucket from all ``token`` values.

    Benjamini-Hochberg runs on a histogram of at most 64 length buckets by 256 levels.
    """
    token = col("token")
    token_levels = tokens.select(
        _length_bucket(token).alias("length_class"),
        evidence_level(token).alias("level"),
    )
    bucket_window = Window.partitionBy("length_class")
    rank = F.sum("count").over(bucket_window.orderBy(desc("level")))
    bucket_size = F.sum("count").over(bucket_window)
    p_value = 2 ** (-col("level") / _LEVELS_PER_HALVING)
    return dict(
        token_levels.groupBy("length_class", "level")
        .count()
        .withColumn("passes", p_value <= false_discovery_rate * rank / bucket_size)
        .filter("passes")
        .groupBy("length_class")
        .agg(F.min("level"))
        .collect()
    )


def is_random(token: Column, thresholds: Mapping[int, int]) -> Column:
    """Return whether a token's evidence level meets its threshold from ``fit_fdr_thresholds``."""
    min_levels = lit([thresholds.get(bucket, _MAX_LEVEL + 1) for bucket in range(64)])
    return evidence_level(token) >= min_levels[_length_bucket(token)]


def _length_bucket(token: Column) -> Column:
    return (2 * log2(length(token))).cast("int")


def _describe_encoding(name: str, alphabet: str) -> Column:
    """Build an encoding struct with the probabilities that two and three symbols share a class."""
    class_probs = [
        len(set(alphabet) & set(chars)) / len(alphabet) for chars in _CHARACTER_CLASSES
    ]
    return struct(
        lit(name).alias("name"),
        lit(alphabet).alias("alphabet"),
        lit(sum(p**2 for p in class_probs)).alias("two_alike"),
        lit(sum(p**3 for p in class_probs)).alias("three_alike"),
    )


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic as a z-score using the Wilson-Hilferty transform."""
    n, k = length(token), length(alphabet)
    squared_counts = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda acc, symbol: acc + (n - length(replace(token, symbol))) ** 2,
    )
    variance = 2 / (9 * (k - 1))
    return (cbrt((k * squared_counts / n - n) / (k - 1)) - 1 + variance) / sqrt(
        variance
    )


def _runs_z_score(token: Column, p_two_same: Column, p_three_same: Column) -> Column:
    n_pairs = length(token) - 1
    n_transitions = regexp_count(token, lit(_RUN_PATTERN)) - 1
    variance = n_pairs * p_two_same * (1 - p_two_same) + 2 * (n_pairs - 1) * (
        p_three_same - p_two_same**2
    )
    return (n_transitions - n_pairs * (1 - p_two_same)) / sqrt(variance)


def _serial_correlation(token: Column, alphabet: Column) -> Column:
    k = length(alphabet)

    def compute_z_score(centred: Column) -> Column:
        shifted = array_append(F.slice(centred, 2, size(centred)), 0.0)
        products = zip_with(centred, shifted, lambda x, y: x * y)
        total = aggregate(products, lit(0.0), lambda acc, product: acc + product)
        return total / ((k**2 - 1) / 12) / sqrt(size(centred) - 1)

    symbols = split(token, "")
    return let(
        transform(symbols, lambda symbol: instr(alphabet, symbol) - (k + 1) / 2),
        compute_z_score,
    )


def _log_normal_tail(z: Column) -> Column:
    """Return the log of a tight upper bound on the standard normal tail probability at ``z >= 0``."""
    return -(z**2) / 2 - log(math.sqrt(math.pi / 2) * (z + sqrt(z**2 + 8 / math.pi)))

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from shoptrail.llm import quality, queries
from tests.helpers.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    generate_text,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_edge_case_metrics_match_brute_force(spark):
    repeated_text = f"{generate_text('twice', 13)} {generate_text('twice', 13)}"
    rows = [
        (20, "a a a a"),
        (21, "a b\na b\n \n \na b \na b\r\n\n\na b"),
        (22, "<#*$%&|> a b c"),
        (23, "a b c"),
        (24, generate_text("just too short", 49)),
        (25, f"{repeated_text} {generate_text('half', 26)}"),
        (26, f"{repeated_text} {generate_text('less than half', 25)}"),
    ]
    docs = create_edge_case_documents(spark, *rows)
    scored_df = quality.score_quality(docs, quality.fit_log_ratios(docs, docs))
    expected = sort_rows(
        brute_force_base_metrics(*row) for row in EDGE_CASE_ROWS + rows
    )
    assert collect_sorted_rows(scored_df.select(BASE_COLUMNS)) == expected
    assert scored_df.filter("kept = base_failed").isEmpty()


def test_score_is_mean_log_ratio_of_trusted_and_raw_models(spark):
    def extract_ngrams(*texts):
        tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
        return [ngram for row in tokens for ngram in [*row, *pairwise(row)]]

    trusted = ["the cat sat, the dog sat.", "the dog"]
    low_quality = ["BUY!! the cat!! BUY!!"]
    trusted_counts = Counter(extract_ngrams(*trusted))
    raw_counts = Counter(extract_ngrams(*trusted, *low_quality))
    scale = trusted_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((trusted_counts[ngram] + 2) / (raw_counts[ngram] * scale + 2))
            for ngram in extract_ngrams(text)
        )
        / len(extract_ngrams(text))
        for text in trusted + low_quality
    ]
    docs = documents(spark, list(enumerate(trusted + low_quality)))
    scored_df = quality.score_quality(
        docs, quality.fit_log_ratios(docs, docs.filter("doc_id < 2"))
    )
    assert [row[-1] for row in collect_sorted_rows(scored_df)] == pytest.approx(
        expected
    )


def test_drops_low_quality_rows_and_preserves_schema(spark):
    clean = [(100 + seed, generate_text(seed, 200)) for seed in range(40)]
    low_quality = [
        (200 + seed, generate_text(-seed, 200).replace(" ", " $$$ "))
        for seed in range(1, 9)
    ]
    docs = create_edge_case_documents(spark, *clean, *low_quality)
    log_ratios = quality.fit_log_ratios(docs, documents(spark, clean[:20]))
    filtered_df = quality.drop_low_quality(docs, log_ratios)
    assert filtered_df.schema == docs.schema
    expected = [row for row in EDGE_CASE_ROWS + clean if len(split_words(row[1])) >= 50]
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows_and_zero_log_ratios(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, generate_text(1, 60))])
    assert not quality.fit_log_ratios(docs, empty_df).any()
    assert (
        collect_sorted_rows(
            quality.score_quality(empty_df, quality.fit_log_ratios(empty_df, docs))
        )
        == []
    )


def test_sample_document_predictions_match_labels(spark, sample_dir, sample_rows):
    scored_df = queries.quality_rules(spark, sample_dir)
    expected = [
        brute_force_base_metrics(*row)
        for row in sample_rows("documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(scored_df.select(BASE_COLUMNS)) == sorted(expected)

    labels = dict(sample_rows("labels", "doc_id", "quality"))
    docs = queries.read_corpus_table(spark, sample_dir)
    trusted_ids = {
        doc_id for doc_id, is_good in labels.items() if is_good and doc_id % 2
    }
    log_ratios = quality.fit_log_ratios(
        docs, docs.filter(docs.doc_id.isin(trusted_ids))
    )
    predictions = (
        quality.score_quality(docs, log_ratios).filter("NOT base_failed").collect()
    )
    held_out = [row for row in predictions if row.doc_id in labels.keys() - trusted_ids]
    assert {(labels[row.doc_id], row.kept) for row in held_out} == {
        (0, False),
        (1, True),
    }

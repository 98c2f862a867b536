"""Tests for the toxicity classifier. The insults are made-up nonsense words."""

import random
import zlib

import numpy as np
import pytest

from shoptrail.llm import gru, queries, toxicity
from shoptrail.llm.ragged import Ragged
from shoptrail.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_DDL = "doc_id long, toxic int"
INSULTS = ["grobnix", "grobnixer", "zwuffel", "zwuffelig"]


def insert_word(text, word, position):
    words = text.split()
    return " ".join([*words[:position], word, *words[position:]])


def create_labelled_corpus(spark):
    rng = random.Random(6)
    texts = [generate_text(seed, 90) for seed in range(240)]
    texts[:40] = [
        insert_word(text, rng.choice(INSULTS), rng.randrange(90)) for text in texts[:40]
    ]
    labels = [(doc_id, int(doc_id < 140)) for doc_id in range(100, 340)]
    labels += [
        (100, 1),
        (101, 0),
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (404, 1),
    ]
    docs = create_edge_case_documents(spark, *enumerate(texts, 100))
    return docs, with_conflicting_columns(create_df(spark, labels, LABELS_DDL))


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(*create_labelled_corpus(spark))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: value.shape for name, value in gru.init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    gradients, d_inputs = gru.backward(
        weights, gru.forward(weights, inputs, mask)[1], d_logits
    )

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.forward(weights, inputs, mask)[0] @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_insult_at_any_position_and_in_unseen_form(model):
    clean_text = generate_text("unseen", 100)
    texts = [insert_word(clean_text, "Grobnix!", position) for position in range(101)]
    texts += [
        insert_word(clean_text, "zwuffelung", 50),
        f"{generate_text('long', 30_000)} zwuffel",
        "grobnix",
    ]
    assert model.score(Ragged.from_bytes([text.encode() for text in texts])).min() > 0.7


def test_batched_scores_match_individual_scores(model):
    texts = [
        generate_text(size, size).encode() for size in (0, 1, 31, 32, 33, 56, 57, 200)
    ]
    individual_scores = [model.score(Ragged.from_bytes([text]))[0] for text in texts]
    assert model.score(Ragged.from_bytes(texts)) == pytest.approx(
        individual_scores, abs=1e-6
    )


def test_edge_case_rows_are_scored_and_not_flagged(spark, model):
    rows = score_toxicity(
        create_edge_case_documents(spark, (20, "ka zwuffel lo")), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert [row.doc_id for row in rows if row.predicted] == [20]
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0.0}


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda positives, negatives, _: positives + negatives
    )
    positives, negatives = fit_toxicity_model(
        *create_labelled_corpus(spark), sample_documents=50
    )
    assert (len(positives), len(negatives)) == (41, 50)
    for sample in fit_toxicity_model(
        *create_labelled_corpus(spark), sample_bytes=5_000
    ):
        assert 4_000 < len(sample.values) <= 5_000


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, [(1, generate_text(1, 40))])
    untrained_model = fit_toxicity_model(docs, create_df(spark, labels, LABELS_DDL))
    assert collect_sorted_rows(score_toxicity(docs, untrained_model)) == [(1, 0.0, 0)]
    assert (
        collect_sorted_rows(score_toxicity(documents(spark, []), untrained_model)) == []
    )


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    predictions_by_label = [
        [row.predicted for row in rows if row.held_out and row.toxic == y]
        for y in (0, 1)
    ]
    assert np.mean(predictions_by_label[0]) < 0.02
    assert np.mean(predictions_by_label[1]) > 0.8

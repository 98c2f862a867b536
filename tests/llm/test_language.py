import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.cross_parsing import SEGMENT_BYTES, PhraseParser, count_phrases
from shoptrail.llm.language import LanguageModel, fit_language_model, identify_languages
from shoptrail.llm.ragged import Ragged
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_TEXT_DDL = "text string, lang string"
ENGLISH = (
    "the weather is nice and the children are playing with their friends in the garden"
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden in dem garten"


def brute_force_phrase_count(text, reference):
    count = 0
    for segment in (
        text[i : i + SEGMENT_BYTES] for i in range(0, len(text), SEGMENT_BYTES)
    ):
        while segment:
            length = 1
            while length < len(segment) and segment[: length + 1] in reference:
                length += 1
            count, segment = count + 1, segment[length:]
    return count


@settings(database=None, deadline=None)
@given(st.text("abé", max_size=80), st.lists(st.text("abéz", max_size=40), max_size=4))
def test_phrase_counts_match_brute_force(reference, texts):
    texts = [text.encode() * repeats for text in ["", *texts] for repeats in (1, 30)]
    counts = count_phrases(Ragged.from_bytes(texts), [PhraseParser(reference.encode())])
    expected = [brute_force_phrase_count(text, reference.encode()) for text in texts]
    assert counts[:, 0].tolist() == expected


def test_handles_edge_case_documents_and_labels(spark):
    labelled = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (generate_text(1, 200), "xx"),
    ]
    labelled += [(None, "none"), ("123", "digits"), (GERMAN, None), ("q", "tiny")]
    model = fit_language_model(
        with_conflicting_columns(create_df(spark, labelled, LABELLED_TEXT_DDL))
    )
    assert list(model.references) == ["de", "en", "tiny", "xx"]

    rows = [(20, "THE CHILDREN!"), (21, "Die Kinder."), (22, "12 + 34 😀")]
    rows.append((23, f"{ENGLISH} " * 100 + f"{GERMAN} " * 300))
    results = identify_languages(
        create_edge_case_documents(spark, *rows), model
    ).collect()
    assert len(results) == len(EDGE_CASE_ROWS + rows)
    predicted = {row.doc_id: row.lang_pred for row in results}
    assert [predicted[doc_id] for doc_id in (20, 21, 23, 6)] == ["en", "de", "de", "xx"]
    assert {row[1:] for row in results if row.doc_id in (1, 2, 3, 22)} == {("und", 0.0)}
    assert all(0 <= row.score <= 1 for row in results)


def test_tie_resolves_to_first_language(spark):
    model = LanguageModel({"a": ENGLISH.encode(), "b": ENGLISH.encode()})
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, GERMAN)]), model)
    ) == [(1, "a", 0.5)]


def test_handles_empty_inputs(spark):
    model = fit_language_model(create_df(spark, [], LABELLED_TEXT_DDL))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, ENGLISH)]), model)
    ) == [(1, "und", 0.0)]
    assert collect_sorted_rows(identify_languages(documents(spark, []), model)) == []


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    labelled = [(generate_text(seed, 100), "xx") for seed in range(50)]
    model, reversed_model = (
        fit_language_model(
            create_df(spark, rows, LABELLED_TEXT_DDL), passages=10, passage_chars=20
        )
        for rows in (labelled, labelled[::-1])
    )
    assert model == reversed_model
    assert len(model.references["xx"].decode()) == 10 * 21 - 1


def test_meets_target_accuracy_on_held_out_sample_documents(
    spark, sample_dir, sample_rows
):
    labels = dict(sample_rows("documents", "doc_id", "lang"))
    results = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in results
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in results if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)

"""The benchmark items and their edited copies are synthetic test data."""

import random
import tracemalloc

import numpy as np
import pytest

from shoptrail.llm import cgk, queries
from shoptrail.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from shoptrail.llm.ragged import Ragged, lengths_to_offsets
from shoptrail.llm.words import mix64
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ITEMS_DDL = "item_id long, text string"


def hash_sequences(sequences):
    symbols = np.array([symbol for sequence in sequences for symbol in sequence])
    return Ragged(
        mix64(symbols), lengths_to_offsets([len(sequence) for sequence in sequences])
    )


def brute_force_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for i, word in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def generate_contaminated_sequence(passage, n_edits, vocabulary, rng):
    edited = list(passage)
    for position in sorted(rng.sample(range(len(edited)), n_edits), reverse=True):
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        edited[position : position + n_deleted] = rng.choices(vocabulary, k=n_inserted)
    prefix, suffix = (rng.choices(vocabulary, k=rng.choice([0, 9])) for _ in range(2))
    return prefix + edited + suffix


@pytest.mark.parametrize("rate", [0.0, 0.1, 0.2, 0.3])
def test_meets_target_recall_at_max_edit_rate(rate):
    rng, vocabulary = random.Random(1), range(5_000)
    passages = [rng.choices(vocabulary, k=rng.randint(6, 64)) for _ in range(1_500)]
    texts = [
        generate_contaminated_sequence(p, int(rate * len(p)), vocabulary, rng)
        for p in passages
    ]
    matches = cgk.PassageIndex(hash_sequences(passages), rate, recall=0.99).search(
        hash_sequences(texts)
    )
    assert (matches[:, 0] == matches[:, 1]).all()
    assert len(matches) >= (0.99 if rate else 1) * len(passages)


def test_matches_have_exact_edit_distances_and_no_false_positives():
    rng, vocabulary = random.Random(2), range(6)
    passages = [rng.choices(vocabulary, k=rng.randint(6, 30)) for _ in range(25)]
    texts = [
        [],
        *(
            generate_contaminated_sequence(p, rng.randint(0, 6), vocabulary, rng)
            for p in passages * 8
        ),
    ]
    expected = {
        (text_idx, passage_idx, distance)
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (distance := brute_force_edit_distance(passage, text)) <= len(passage) // 5
    }
    index = cgk.PassageIndex(hash_sequences(passages), 0.2, 0.99)
    matches = set(map(tuple, index.search(hash_sequences(texts)).tolist()))
    assert matches <= expected
    assert len(matches) >= 0.98 * len(expected) > 100


def test_distinguishes_templated_items_with_bounded_memory():
    rng, vocabulary = random.Random(3), range(5_000)
    template = rng.choices(vocabulary, k=24)
    passages = [template + rng.choices(vocabulary, k=16) for _ in range(5_000)]
    texts = [template + rng.choices(vocabulary, k=30) for _ in range(10)] + passages[:3]
    index = cgk.PassageIndex(hash_sequences(passages), 0.2, 0.99)
    tracemalloc.start()
    try:
        matches = index.search(hash_sequences(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches.tolist() == [[10, 0, 0], [11, 1, 0], [12, 2, 0]]
    assert peak_bytes < 64 << 20


def test_collision_batch_size_does_not_affect_matches(monkeypatch):
    rng, vocabulary = random.Random(4), range(6)
    passages = [rng.choices(vocabulary, k=rng.randint(6, 12)) for _ in range(25)]
    texts = hash_sequences(
        [generate_contaminated_sequence(p, 1, vocabulary, rng) for p in passages]
    )
    index = cgk.PassageIndex(hash_sequences(passages), 0.2, 0.99)
    expected = index.search(texts).tolist()
    monkeypatch.setattr(cgk, "_COLLISIONS_PER_STEP", 7)
    assert index.search(texts).tolist() == expected != []


@pytest.mark.parametrize("block_bytes", [1_000, 1 << 20])
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    item = generate_text("item", 30)
    long_item = generate_text("long item", 150)
    null_id_item = generate_text("nameless", 20)
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    words = item.split()
    contaminated = [
        (20, f"{generate_text('before', 30_000)} {item}"),
        (21, item.upper().replace(" ", ",\n")),
        (22, " ".join([*words[:9], "changed", *words[10:20], *words[21:]])),
        (23, " ".join(long_item.split()[45:105])),
        (9, f"{item} and {null_id_item} and {item}"),
        (None, null_id_item),
    ]
    clean = [
        (30, " ".join(words[:15])),
        (31, " ".join(words[15:])),
        (32, " ".join(words[::-1])),
    ]
    docs = create_edge_case_documents(spark, *contaminated, *clean).coalesce(1)
    benchmark = with_conflicting_columns(create_df(spark, items, ITEMS_DDL))
    leaks = find_leaks(docs, benchmark, block_bytes=block_bytes)
    assert collect_sorted_rows(leaks.drop("text_hash")) == [
        (9, 1, 0, 30, 0),
        (9, None, 0, 20, 0),
        (20, 1, 0, 30, 0),
        (21, 1, 0, 30, 0),
        (22, 1, 0, 30, 2),
        (23, 2, 1, 50, 0),
        (None, None, 0, 20, 0),
    ]
    flags_df = flag_contaminated(docs, leaks)
    assert flags_df.count() == docs.count()
    assert collect_sorted_rows(flags_df.filter("doc_id = 9")) == [
        *[(9, False, 0, None)] * 2,
        (9, True, 2, 0),
    ]
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == sort_rows(
        EDGE_CASE_ROWS + clean
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 20))]
    docs = documents(spark, rows)
    benchmark = create_df(spark, rows, ITEMS_DDL)
    assert (
        drop_contaminated(
            docs, find_leaks(docs, create_df(spark, [], ITEMS_DDL))
        ).count()
        == 1
    )
    empty_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            flag_contaminated(empty_df, find_leaks(empty_df, benchmark))
        )
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_rows
):
    items = [text for (text,) in sample_rows("benchmark", "text")]
    texts = dict(sample_rows("documents", "doc_id", "text"))
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    results = queries.benchmark_leaks(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    assert (
        {row.doc_id for row in results if row.min_edits == 0}
        == exact_match_ids
        != set()
    )
    assert sum(row.contaminated for row in results) <= 1.2 * len(exact_match_ids)

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from shoptrail.llm import near_duplicates, queries
from shoptrail.llm.components import find_connected_components
from shoptrail.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from shoptrail.llm.sketches import SimilarityConfig
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    generate_text,
    split_words,
)


def build_shingles(text, n):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - n + 1, 1)) if words else []
    return {tuple(words[start : start + n]) for start in starts}


def brute_force_duplicate_groups(rows, n):
    doc_shingles = [(doc_id, build_shingles(text, n)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    inverted_index = defaultdict(list)
    for row_idx, (doc_id, shingles) in enumerate(doc_shingles):
        if doc_id is None:
            continue
        for other_idx, overlap in Counter(
            i for shingle in shingles for i in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(doc_shingles[other_idx][1]) - overlap
            ):
                merged_ids = {group_ids[doc_id], group_ids[doc_shingles[other_idx][0]]}
                group_ids.update(
                    {
                        key: min(merged_ids)
                        for key in group_ids
                        if group_ids[key] in merged_ids
                    }
                )
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    return sort_rows(
        (key, len(shingles), group_ids[key], group_ids[key] == key)
        for key, shingles in doc_shingles
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def test_edge_cases_and_threshold_pairs_match_brute_force(spark):
    short, long, chain = (
        generate_text(seed, size).split() for seed, size in enumerate([104, 1004, 900])
    )
    texts = [
        "ONE",
        "one\n",
        "Écu d'or",
        "écu d'or",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
        generate_text("no id", 60),
        generate_text("two texts", 70),
        generate_text("one id", 69),
        generate_text("long", 55_000),
        *(" ".join(short[:size]) for size in (104, 84, 67)),
        *(" ".join(long[:size]) for size in (1004, 804, 643)),
        *(" ".join(chain[start : start + 200]) for start in range(700, 0, -20)),
    ]
    rows = list(enumerate(texts, 20))
    groups_df = group_near_duplicates(create_edge_case_documents(spark, *rows))
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(
        EDGE_CASE_ROWS + rows, 5
    )


def test_clusters_with_outliers_and_shared_passages_match_brute_force(spark):
    rng = random.Random(2)
    original = generate_text("crowd", 200)
    passage = generate_text("passage", 300)
    outliers = [apply_random_edits(original, 7, rng) for _ in range(30)]
    texts = [original] * 30 + [
        apply_random_edits(original, rng.randint(1, 5), rng) for _ in range(120)
    ]
    texts += outliers + [apply_random_edits(text, 2, rng) for text in outliers[:15]]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(33, 70))}" for seed in range(100)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(4), block_documents=8
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(rows, 4)


@pytest.fixture
def places(monkeypatch):
    """Record the number of tile assignments in each pass."""
    counts = []
    confirm_links = near_duplicates._confirmed_links

    def count_and_confirm(tiles, *args):
        counts.append(tiles.count())
        return confirm_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", count_and_confirm)
    return counts


def test_large_duplicate_cluster_avoids_all_pairs_comparison(spark, places):
    rng = random.Random(4)
    original = generate_text("crowd", 150)
    docs = documents(
        spark, [(i, apply_random_edits(original, 1, rng)) for i in range(2_000)]
    )
    groups_df = group_near_duplicates(docs, block_documents=32)
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [
        (0, 2_000)
    ]
    assert sum(places) < 5 * 2_000


def test_templated_pages_avoid_all_pairs_comparison(spark, places):
    # The template has 200 shingles, so two pages are near-duplicates if they add at most 50 total.
    template = generate_text("template", 204)
    suffix_lengths = [10 + i % 100 for i in range(2_000)]
    rows = [
        (i, f"{template} page{i} {generate_text(i, size - 1)}")
        for i, size in enumerate(suffix_lengths)
    ]
    groups_df = group_near_duplicates(documents(spark, rows), block_documents=32)
    expected = [(i, 0 if size <= 40 else i) for i, size in enumerate(suffix_lengths)]
    assert collect_sorted_rows(groups_df.select("doc_id", "component_id")) == expected
    assert sum(places) < 5 * 2_000


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_edge_case_documents(
        spark, (20, generate_text("repeated row", 79)), (21, "ONE")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ]
    assert ids == [-(2**63), *range(1, 10), 2**63 - 1, None, None]


@pytest.mark.parametrize("links_per_task", [40, 1_000])
def test_chain_forms_one_component_within_and_across_tasks(spark, links_per_task):
    chain = random.Random(5).sample(range(100), 100)
    edges_df = create_df(
        spark, [*pairwise(chain), (200, 201), (300, 300)], "source long, target long"
    )
    components_df = find_connected_components(edges_df.repartition(3), links_per_task)
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 100)),
        (201, 200),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, []))) == []


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="enlarge the sketch"):
        SimilarityConfig(sketch_size=8)


def test_sample_documents_match_brute_force(spark, sample_dir, sample_rows):
    expected = brute_force_duplicate_groups(
        sample_rows("documents", "doc_id", "text"), 4
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, sample_dir))
        == expected
    )

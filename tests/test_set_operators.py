"""Compare pair, set similarity and subsequence operators to brute force, using small blocks."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import array, col, explode, lit, sequence, spark_partition_id

from shoptrail.operators import similarity
from shoptrail.operators.pairs import frequent_pairs, tiled_pairs
from shoptrail.operators.similarity import similar_sets
from shoptrail.operators.subsequences import (
    frequent_subsequences,
    match_pattern_prefixes,
)
from shoptrail.operators.support import SupportThreshold
from shoptrail.plans.products import similar_sessions
from tests.helpers.compare import connect, collect_sorted_rows
from tests.helpers.rows import click, create_df, write_tables


def test_tiled_pairs_yields_each_pair_once(spark):
    groups = {"lone": [1], "pair": [2, 1], "crowd": list(range(40))}
    members = [(name, item) for name, items in groups.items() for item in items]
    pairs_df = tiled_pairs(
        create_df(spark, members, "name string, item long"), ["name"], block_items=3
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (name, *pair)
        for name, items in groups.items()
        for pair in combinations(sorted(items), 2)
    )


@pytest.mark.parametrize("min_count", [1, 3, 5])
def test_frequent_pairs_matches_brute_force(spark, min_count):
    rng = random.Random(min_count)
    baskets = [
        rng.sample(range(40), rng.choice([0, 1, 2, 3, 4, 5, 12, 30])) for _ in range(40)
    ]
    baskets += [list(reversed(basket)) for basket in rng.choices(baskets, k=15)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    baskets_df = create_df(
        spark, [(basket,) for basket in baskets], "items array<long>"
    )
    assert collect_sorted_rows(
        frequent_pairs(baskets_df, min_count, block_items=4)
    ) == sorted((*pair, count) for pair, count in counts.items() if count >= min_count)


def test_frequent_pairs_avoids_quadratic_blowup_on_large_baskets(spark):
    large_baskets_df = spark.range(2).select(
        sequence("id", lit(200_000)).alias("items")
    )
    small_baskets_df = create_df(spark, [([5, 7],), ([0, 9],)], "items array<long>")
    assert collect_sorted_rows(
        frequent_pairs(large_baskets_df.union(small_baskets_df), 3)
    ) == [(5, 7, 3)]


def brute_force_similar_pairs(sets):
    eligible_sets = sorted(
        (name, set(items)) for name, items in sets.items() if len(set(items)) > 4
    )
    return [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(eligible_sets, 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]


@pytest.mark.parametrize("block", [1, 4, 1_000])
def test_similar_sets_matches_brute_force(spark, block):
    rng = random.Random(8)
    sets = {
        "huge": range(3_000),
        "huge too": range(300, 3_000),
        "small": [1, 2],
        "tiny": [1, 2],
    }
    for group_id in range(25):
        base_items = rng.sample(range(200), rng.randint(4, 20))
        for member_id in range(rng.randint(1, 8)):
            extra_items = rng.sample(range(200), rng.choice([0, 0, 1, 2]))
            sets[f"{member_id}_{group_id}"] = (
                base_items[rng.choice([0, 0, 1]) :] + extra_items
            )
    members = [
        (name, element) for name, elements in sets.items() for element in elements
    ]
    result_df = similar_sets(
        create_df(spark, members * 2, "set_id string, element long"), 0.8, 5, block
    )
    assert collect_sorted_rows(result_df) == brute_force_similar_pairs(sets)


def test_many_sets_below_similarity_threshold_yield_no_pairs(spark):
    elements = explode(array("id", *(lit(-shared) for shared in range(1, 5))))
    members_df = spark.range(100_000).select(
        col("id").alias("set_id"), elements.alias("element")
    )
    assert similar_sets(members_df, 0.8, 5).isEmpty()


def test_near_duplicate_sets_yield_all_pairs_without_task_skew(spark, monkeypatch):
    pairs_per_task = []
    candidate_pairs = similarity.candidate_pairs

    def spy_candidate_pairs(*args):
        pairs_df = candidate_pairs(*args)
        task_counts_df = (
            pairs_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        pairs_per_task.extend(pair_count for _, pair_count in task_counts_df.collect())
        return pairs_df

    monkeypatch.setattr(similarity, "candidate_pairs", spy_candidate_pairs)
    elements = explode(array("id", *(lit(-shared) for shared in range(1, 10))))
    members_df = spark.range(800).select(
        col("id").alias("set_id"), elements.alias("element")
    )
    assert (
        similar_sets(members_df, 0.8, 5).count()
        == sum(pairs_per_task)
        == 800 * 799 // 2
    )
    assert max(pairs_per_task) < sum(pairs_per_task) / 3


def test_similar_sessions_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    cursor = connect(data_dir).execute(
        "SELECT session_id, list(click_product_id) FROM visit_actions "
        "WHERE click_product_id <> -1 GROUP BY session_id"
    )
    expected = brute_force_similar_pairs(dict(cursor.fetchall()))
    assert collect_sorted_rows(similar_sessions(spark, data_dir)) == expected != []


def test_similar_sessions_ignores_null_and_sentinel_product_ids(spark, tmp_path):
    products_by_session = {
        "": [0, 2, 3, 4, 2**40, -1],
        "null": [0, 2, 3, 4, 2**40, None],
        "few": [0, 2, 3, 4, -1],
    }
    actions = [
        click(category=None, product=product_id, session_id=session_id, action_time="")
        for session_id, product_ids in products_by_session.items()
        for product_id in product_ids
    ]
    result_df = similar_sessions(spark, write_tables(tmp_path, visit_actions=actions))
    assert collect_sorted_rows(result_df) == [("", "null", 5, 1.0)]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(9)
    lengths = [1, 2, 3, 3, 4, 6, 9, 10, 27, 28, 80] * 2
    return {
        word_id: rng.choices("abcdz", [12, 6, 3, 1, 0.2], k=k)
        for word_id, k in enumerate(lengths)
    }


def create_letters_df(spark, words):
    rows = [
        (word_id, pos, letter)
        for word_id, word in words.items()
        for pos, letter in enumerate(word)
    ]
    return create_df(spark, rows, "word long, place long, letter string")


def get_matched_prefix_length(word, pattern):
    remaining_letters = iter(word)
    return sum(letter in remaining_letters for letter in pattern)


@pytest.mark.usefixtures("tiny_slices")
def test_match_pattern_prefixes_matches_brute_force(spark, words):
    patterns = ["a", "abc", "aaaaaaaaaaaa", "dcdcd", "axa", "xa", "bzab"]
    pattern_rows = [(pattern, list(pattern)) for pattern in patterns]
    patterns_df = create_df(
        spark, pattern_rows, "pattern_id string, pattern array<string>"
    )
    letters_df = create_letters_df(spark, words)
    depths_df = match_pattern_prefixes(
        letters_df, "word", ["place"], "letter", patterns_df, piece_items=3
    )
    assert collect_sorted_rows(depths_df) == sorted(
        (word_id, pattern, depth)
        for word_id, word in words.items()
        for pattern in patterns
        if (depth := get_matched_prefix_length(word, pattern))
    )


@pytest.mark.usefixtures("tiny_slices")
def test_frequent_subsequences_matches_brute_force(spark, words):
    patterns = [
        list(p) for length in range(1, 5) for p in product("abcdz", repeat=length)
    ]
    supports = [
        (
            p,
            sum(
                get_matched_prefix_length(word, p) == len(p) for word in words.values()
            ),
        )
        for p in patterns
    ]
    result_df = frequent_subsequences(
        create_letters_df(spark, words),
        "word",
        ["place"],
        "letter",
        6,
        max_length=4,
        piece_items=3,
    )
    assert collect_sorted_rows(result_df) == sorted(
        row for row in supports if row[1] >= 6
    )


@pytest.mark.parametrize(
    "groups, least", [(0, 5), (250, 5), (251, 6), (10**18 + 1, 2 * 10**16 + 1)]
)
def test_support_threshold(groups, least):
    assert SupportThreshold(at_least=5, one_in=50).among(groups) == least

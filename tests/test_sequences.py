"""Test that sliced windows match plain window results and split hot keys across slices."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from shoptrail.operators.asof import asof_join
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.slices import SLICE, slice_hot_keys
from shoptrail.session import spark_settings
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df

pytestmark = pytest.mark.usefixtures("tiny_slices")

EVENTS_DDL = "key string, time string, seq long, value long, mark long"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(5)
    keys = ["hot"] * 12 + ['wa"rm\\'] * 5 + ["", "\U0001f600", "Ａ"]
    times = ["", "10:00", "10:00", "10:01", "9:59", "null", "\U0001f600", "Ａ"]
    marks = [None] * 30 + [1, 2, 3]
    rows = [
        (
            rng.choice(keys),
            rng.choice(times),
            seq,
            rng.randrange(100),
            rng.choice(marks),
        )
        for seq in range(-200, 200)
    ]
    return [*rows, ("lone", "10:00", 2**63 - 1, 7, 1)]


def brute_force_sequence_results(events):
    for _, group in groupby(sorted(events), key=lambda event: event[0]):
        rows = list(group)
        values, marks = [row[3] for row in rows], [row[4] for row in rows]
        for i, row in enumerate(rows):
            yield (
                *row,
                i + 1,
                [*values, None][i + 1],
                [None, *values][i],
                values[i + 1 : i + 5],
                [None, *filter(None, marks[:i])][-1],
                sum(value > 50 for value in values[: i + 1]),
            )


OPERATIONS = [
    lambda sequences: sequences.with_position("result"),
    lambda sequences: sequences.with_next("value", "result"),
    lambda sequences: sequences.with_previous("value", "result"),
    lambda sequences: sequences.with_upcoming("value", 4, "result"),
    lambda sequences: sequences.with_last_seen("mark", "result"),
    lambda sequences: sequences.with_running_count(col("value") > 50, "result"),
]


@pytest.mark.parametrize(
    "partitions", ["1", "60"], ids=["long_slices", "slices_of_two"]
)
@pytest.mark.parametrize(
    "step_no",
    range(6),
    ids=["position", "next", "previous", "upcoming", "last_seen", "count"],
)
def test_matches_brute_force(spark, events, partitions, step_no):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        sequences = Sequences.of(
            create_df(spark, events, EVENTS_DDL), ["key"], ["time", "seq"]
        )
        result = collect_sorted_rows(OPERATIONS[step_no](sequences).rows)
    assert result == [
        (*row[:5], row[5 + step_no]) for row in brute_force_sequence_results(events)
    ]


def test_chained_operation_can_use_previous_result(spark, events):
    increases_df = (
        Sequences.of(create_df(spark, events, EVENTS_DDL), ["key"], ["time", "seq"])
        .with_previous("value", "before")
        .with_running_count(col("value") > col("before"), "rises")
        .rows.filter("key = 'hot'")
    )
    hot_key_rows = [
        row for row in brute_force_sequence_results(events) if row[0] == "hot"
    ]
    assert collect_sorted_rows(increases_df)[-1][-1] == sum(
        row[3] > row[7] for row in hot_key_rows[1:]
    )


def test_empty_partition_keys_produce_one_global_sequence(spark):
    numbered_df = Sequences.of(spark.range(500), [], ["id"]).with_position("place").rows
    assert collect_sorted_rows(numbered_df) == [(i, i + 1) for i in range(500)]


def test_hot_key_is_split_even_when_all_timestamps_tie(spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 10))
    skewed_df = spark.range(90_000).withColumns(
        {"key": skewed_key, "time": lit("10:00")}
    )
    slice_sizes_df = (
        slice_hot_keys(skewed_df, ["key"], ["time", "id"]).groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 16
    assert collect_sorted_rows(
        slice_sizes_df.filter(col(SLICE).isNotNull()).select("key").distinct()
    ) == [(-1,)]


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(6)
    left_rows = [(rng.choice("aaab_"), rng.randrange(60), i) for i in range(150)]
    right_rows = [
        (key, time, f"{key}{time}")
        for key in "abc"
        for time in rng.sample(range(60), 15)
    ]
    joined_df = asof_join(
        create_df(spark, left_rows, "key string, time long, number long"),
        create_df(spark, right_rows, "key string, time long, label string"),
        ["key"],
        ["time"],
    )

    def find_latest_label_before(key, time):
        earlier_rows = [row for row in right_rows if row[0] == key and row[1] < time]
        return max(earlier_rows)[2] if earlier_rows else None

    assert collect_sorted_rows(joined_df) == [
        (*row, find_latest_label_before(*row[:2])) for row in sorted(left_rows)
    ]

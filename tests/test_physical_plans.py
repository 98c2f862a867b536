"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptrail.analytics import audiences, categories, page_flow
from shoptrail.operators.joins import broadcast_if_small, with_group_size
from shoptrail.session import spark_settings
from shoptrail.sources.log_files import read_action_lines
from shoptrail.sources.parsing import ParsedLog
from shoptrail.sources.tables import read_actions
from tests.helpers.rows import write_log
from tests.helpers.small_shop import LOG

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_FORCED_SKEW_JOIN = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}


@pytest.fixture
def actions(spark, odd_shop):
    return read_actions(spark, odd_shop)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_top_categories_uses_one_pruned_scan_and_one_shuffle_of_partial_sums(
    actions, plan_of
):
    top_df = categories.top_categories(actions)
    plan = plan_of(top_df)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(top_df, "formatted")) == [
        "click_category_id:bigint,order_category_ids:string,pay_category_ids:string"
    ]


def test_top_sessions_applies_window_group_limit_before_category_shuffle(
    actions, plan_of
):
    top_df = audiences.top_category_sessions(actions)
    plan = plan_of(top_df)
    assert re.search(
        r"Exchange hashpartitioning\(category_id#\d+, 8\).*\n.*WindowGroupLimit", plan
    )
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)
    assert "Not(EqualTo(click_category_id,-1))" in plan_of(top_df, "formatted")


@pytest.mark.usefixtures("tiny_slices")
def test_page_hops_shuffle_actions_once_by_slice(actions, plan_of):
    plan = plan_of(page_flow.build_page_hops(actions))
    unaggregated_shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)\n(?!.*Aggregate)", plan
    )
    assert len(unaggregated_shuffles) == 1
    assert "_slice" in unaggregated_shuffles[0]
    assert "from_json" not in plan


def test_page_hops_use_plain_window_without_hot_keys(actions, plan_of):
    plan = plan_of(page_flow.build_page_hops(actions))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_page_conversion_computes_hops_and_views_in_one_scan(actions, plan_of):
    plan = plan_of(page_flow.page_conversion(actions))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


@pytest.mark.usefixtures("tiny_slices")
def test_page_conversion_uses_one_extra_scan_with_hot_keys(actions, plan_of):
    assert plan_of(page_flow.page_conversion(actions)).count("FileScan") == 2


def test_line_numbering_uses_materialized_offsets(spark, tmp_path, plan_of):
    parsed_log = ParsedLog(read_action_lines(spark, write_log(tmp_path / "a.log", LOG)))
    for plan in map(
        plan_of,
        [parsed_log.actions(), parsed_log.numbered_actions(), parsed_log.rejects()],
    ):
        assert plan.count("FileScan") == 2
        assert "Aggregate" not in plan
    assert plan_of(parsed_log.files()).count("FileScan") == 1


@pytest.mark.parametrize("next_keys", [[], ["key"]])
def test_with_group_size_uses_skew_join_for_hot_key(spark, plan_of, next_keys):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }
    with spark_settings(
        spark, NO_AUTOMATIC_BROADCAST | NO_FORCED_SKEW_JOIN | small_partition_conf
    ):
        skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
            "key", skewed_key
        )
        grouped = with_group_size(skewed_df, "key", "size").groupBy(next_keys)
        max_df = grouped.agg(F.max("size"), F.max("id")).drop("key")
        assert max(max_df.collect())[0] == 20_000
        assert max(max_id for _, max_id in max_df.collect()) == 59_999
        assert "skew=true" in plan_of(max_df)


@pytest.mark.parametrize(
    "max_rows, join", [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, plan_of, max_rows, join):
    with spark_settings(spark, NO_AUTOMATIC_BROADCAST):
        lookup_df = broadcast_if_small(spark.range(100), max_rows)
        assert join in plan_of(spark.range(1_000).join(lookup_df, "id"))

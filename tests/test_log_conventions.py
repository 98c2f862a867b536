"""Test row-level parsing and classification rules against hand-computed results."""

from datetime import datetime

from pyspark.sql.functions import col

from shoptrail.analytics.categories import extract_category_mentions
from shoptrail.functions.actions import category_tokens, parse_product_ids, search_term
from shoptrail.functions.times import (
    HOUR,
    day_label,
    floor_time,
    parse_strict_timestamp,
)
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import action, create_actions_df, click, create_df, order, pay


def assert_maps(spark, expression, expected, column="text"):
    input_df = create_df(spark, [(text,) for text in expected], f"{column} string")
    assert dict(input_df.select(column, expression).collect()) == expected


def test_category_tokens_drops_only_trailing_empty_tokens(spark):
    expected = {
        "1,2,2": ["1", "2", "2"],
        "1,2,,": ["1", "2"],
        "1,,2": ["1", "", "2"],
        ",1": ["", "1"],
        "": [""],
        ",": None,
        ",,": None,
        "1, 2, ": ["1", " 2", " "],
        "07,null": ["07", "null"],
        None: None,
    }
    assert_maps(spark, category_tokens("text"), expected)


def test_parse_product_ids_accepts_only_digit_tokens(spark):
    expected = {
        "1,07,1": [1, 7, 1],
        "1, 2,3 ,+4,-5,6.0,x7,٨,9\n,,10": [1, 10],
        f"{'9' * 18},{'9' * 19}": [10**18 - 1],
        "null": [],
        None: None,
    }
    assert_maps(spark, parse_product_ids("text"), expected)


def test_search_terms_are_normalized(spark):
    expected = {
        "  Desk   LAMP ": "desk lamp",
        "É\tÉ": "é\té",
        "NULL": "null",
        " null": "null",
    }
    expected |= dict.fromkeys(["null", "", "   ", None])
    assert_maps(spark, search_term(), expected, "search_keyword")


def test_parse_strict_timestamp_requires_exact_format_and_valid_datetime(spark):
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2023-02-29 10:00:00": None,
        "2024-03-05 24:00:00": None,
        "2024-03-05 23:59:60": None,
        "2024-3-5 10:00:00": None,
        "2024-03-05T10:00:00": None,
        "2024-03-05 10:00:00.0": None,
        "2024-03-05 10:00:00\n": None,
    }
    assert_maps(spark, parse_strict_timestamp(col("text")), expected)


def test_hour_truncation_is_independent_of_session_time_zone_and_epoch(spark):
    expected = {
        "2024-03-10 02:59:59": datetime(2024, 3, 10, 2),
        "1969-12-31 23:30:00": datetime(1969, 12, 31, 23),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23),
    }
    assert_maps(spark, floor_time(parse_strict_timestamp(col("text")), HOUR), expected)


def test_malformed_dates_map_to_undated_label(spark):
    expected = dict.fromkeys(["2024-03-05", "2024-03-05T10"], "2024-03-05")
    expected |= dict.fromkeys(
        ["", "../up", "2024-02-30", "2024/03/05", None], "undated"
    )
    assert_maps(spark, day_label(col("text")), expected)


def test_each_row_gets_one_action_type_by_precedence(spark):
    actions = [
        click(category=0, order_category_ids="9", pay_category_ids="8"),
        click(category=-2),
        order(categories="3,3", pay_category_ids="8", click_category_id=None),
        order(categories=",", pay_category_ids="8"),
        pay(categories="NULL", order_category_ids=None),
        action(search_keyword="lamp", pay_category_ids=None, click_product_id=5),
    ]
    mentions_df = extract_category_mentions(create_actions_df(spark, actions))
    assert collect_sorted_rows(
        mentions_df.select("action_seq", "item_no", "category_id", "action_type")
    ) == [
        (1, 1, "0", "click"),
        (2, 1, "-2", "click"),
        (3, 1, "3", "order"),
        (3, 2, "3", "order"),
        (5, 1, "NULL", "pay"),
    ]

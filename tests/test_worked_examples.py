"""Test the built-in queries on small tables against hand-computed expected results."""

from datetime import date
from itertools import count

import pytest

from shoptrail.plans.catalog import all_queries
from tests.helpers.compare import assert_same_rows, collect_sorted_rows
from tests.helpers.rows import action, at, click, order, pay, write_tables
from tests.helpers.small_shop import LOG, SECONDS_TO_MIDNIGHT

DAY, WEEK = 86_400, 7 * 86_400
MONDAY = date(2024, 3, 4)
NEXT_MONDAY = date(2024, 3, 11)

LOOKUP_TABLES = {
    "categories": [(1, None, "lamps")],
    "cities": [(1, "A", "north"), (2, "B", "north"), (3, "C", None)],
    "products": [(1, 7, "lamp"), (1, 7, "lamp"), (2, 7, None), (3, None, "desk")],
    "page_paths": [
        (1, 10, 3),
        (1, 20, 20),
        (1, 30, 4),
        (2, 1, 3),
        (2, 2, 4),
        (3, 1, 1),
    ],
    "product_prices": [
        (1, 1, at(0), 100),
        (2, 1, at(10), 999),
        (3, 1, at(10), 200),
        (4, 1, at(20), None),
        (5, 2, at(0), -1),
        (6, 3, at(0), 7),
    ],
}

# The sessions in the small_shop dataset visit pages [1,2,3,20,4,5], [1,1,2,1], [1] and [2,3].
EXPECTED_CATEGORY_RANKING = [
    ("1", 3, 1, 1, 1),
    ("3", 2, 2, 2, 2),
    ("2", 2, 2, 1, 3),
    ("10", 0, 1, 0, 4),
]
EXPECTED_CATEGORY_RANKING.append(("4", 0, 0, 1, 5))
EXPECTED_PATHS_BY_LENGTH = {
    3: ["1,1,2", "1,2,1", "1,2,3", "2,3,20", "20,4,5", "3,20,4"],
    4: ["1,1,2,1", "1,2,3,20", "2,3,20,4", "3,20,4,5"],
    5: ["1,2,3,20,4", "2,3,20,4,5"],
}
EXPECTED_SMALL_SHOP_RESULTS = {
    "category_counts": [
        ("1", "lamps", 3, 1, 1, 1 / 3, 1.0, 1),
        ("3", None, 2, 2, 2, 1.0, 1.0, 2),
        ("2", None, 2, 2, 1, 1.0, 0.5, 3),
        ("10", None, 0, 1, 0, None, 0.0, 4),
        ("4", None, 0, 0, 1, None, None, 5),
    ],
    "session_click_counts": [
        ("1", "s1", 2, 2 / 3),
        ("2", "s1", 1, 1 / 3),
        *((category, "s2", 1, 1 / 3) for category in "123"),
        ("3", "s3", 1, 1.0),
    ],
    "daily_top_categories": [
        ("2024-03-04", "1", 3, 1, 1, 1),
        ("2024-03-04", "3", 2, 1, 2, 2),
        ("2024-03-04", "2", 1, 2, 1, 3),
        ("2024-03-04", "10", 0, 1, 0, 4),
        ("2024-03-04", "4", 0, 0, 1, 5),
        ("2024-03-05", "2", 1, 0, 0, 1),
        ("2024-03-05", "3", 0, 1, 0, 2),
    ],
    "top_categories_by_place": [
        (*location, *row)
        for location in [("city", "1"), ("area", "north"), ("all", "all")]
        for row in EXPECTED_CATEGORY_RANKING
    ],
    "category_switches": [
        ("1", "2", 1, 1 / 3, 1),
        ("1", "3", 1, 1 / 3, 2),
        ("3", "2", 1, 0.5, 1),
    ],
    "page_transition_rates": [
        (1, 1, 1, 5, 0.2),
        (1, 2, 2, 5, 0.4),
        (2, 1, 1, 3, 1 / 3),
        (2, 3, 2, 3, 2 / 3),
        (3, 20, 1, 2, 0.5),
        (4, 5, 1, 1, 1.0),
        (20, 4, 1, 1, 1.0),
    ],
    "multi_path_conversion": [(1, 10, 3, 20, 1, 2, 0.5), (1, 20, 20, 4, 1, 1, 1.0)],
    "daily_page_conversion": [
        ("2024-03-04", 1, 2, 2, 4, 0.5),
        ("2024-03-04", 2, 3, 2, 2, 1.0),
        ("2024-03-04", 4, 5, 1, 1, 1.0),
    ],
    "top_category_page_conversion": [
        *((category, 1, 2, 2, 4, 0.5) for category in "12"),
        *((category, 2, 3, 1, 2, 0.5) for category in "12"),
        *((category, 4, 5, 1, 1, 1.0) for category in "12"),
        ("3", 1, 2, 1, 4, 0.25),
    ],
    "path_drop_off_pages": [
        (1, "exit", 2, 2 / 3, 1),
        (1, "1", 1, 1 / 3, 2),
        (2, "1", 1, 1.0, 1),
        (3, "20", 1, 0.5, 1),
        (3, "exit", 1, 0.5, 2),
        (5, "exit", 1, 1.0, 1),
    ],
    "page_traffic_summary": [
        (1, 5, 3, 3, 2, 1, 0.4, 1 / 3),
        (2, 3, 3, 1, 0, 0, 0.0, 0.0),
        (3, 2, 2, 0, 1, 0, 0.5, None),
        (4, 1, 1, 0, 0, 0, 0.0, None),
        (5, 1, 1, 0, 1, 0, 1.0, None),
        (20, 1, 1, 0, 0, 0, 0.0, None),
    ],
    "landing_page_conversion": [
        (1, 3, 2, 1, 2 / 3, (7.8416 - 1.96 * (3.8416 + 8 / 3) ** 0.5) / 13.6832),
        (2, 1, 1, 1, 1.0, 1 / 4.8416),
    ],
    "top_page_sequences": [
        (length, path, 1, 1, rank)
        for length, paths in EXPECTED_PATHS_BY_LENGTH.items()
        for rank, path in enumerate(paths, 1)
    ],
    "session_summary": [
        ("s1", 6, 1, 3, 1, 1, 1, 5, at(0), 25),
        ("s2", 4, 1, 3, 1, 0, 1, 1, at(SECONDS_TO_MIDNIGHT - 10), 19),
        ("s3", 1, 1, 1, 0, 0, 1, 1, at(0), 0),
        ("s4", 2, 1, 0, 1, 1, 2, 3, at(0), 0),
    ],
    "session_length_distribution": [
        ("actions", 1, 1, 0.25, 0),
        ("actions", 2, 1, 0.25, 1),
        ("actions", 4, 2, 0.5, 2),
        ("seconds", 0, 2, 0.5, 1),
        ("seconds", 16, 2, 0.5, 2),
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    run_ids = count()

    def run_query(name, actions, **tables):
        run_dir = tmp_path / str(next(run_ids))
        data_dir = write_tables(
            run_dir, visit_actions=actions, **LOOKUP_TABLES, **tables
        )
        return all_queries()[name](spark, data_dir)

    return run_query


@pytest.mark.parametrize("name", EXPECTED_SMALL_SHOP_RESULTS)
def test_small_shop_results_match_expected(ask, name):
    assert_same_rows(ask(name, LOG), EXPECTED_SMALL_SHOP_RESULTS[name])


@pytest.mark.usefixtures("tiny_slices")
def test_session_paths_split_after_ten_thousand_pages(ask):
    actions = [action(page, page_id=page) for page in reversed(range(10_001))]
    assert collect_sorted_rows(ask("session_paths", actions)) == [
        ("s1", 1, 10_000, ",".join(map(str, range(10_000)))),
        ("s1", 2, 1, "10000"),
    ]


def test_top_sessions_break_ties_by_lowest_session_id(ask):
    actions = [click(session_id=session) for session in "kjihgfedcbazz"]
    expected_sessions = ", ".join(
        ["(z,2)", *(f"({session},1)" for session in "abcdefghi")]
    )
    assert collect_sorted_rows(ask("nest_top_sessions", actions)) == [
        ("1", 12, expected_sessions, 11)
    ]


def test_weekly_rank_changes_track_top_ten_entries_and_exits(ask):
    actions = [
        click(week * WEEK, category) for week in (0, 1) for category in range(10, 21)
    ]
    changes = collect_sorted_rows(
        ask("weekly_category_rank_changes", [*actions, click(WEEK, 20)])
    )
    assert changes == [
        *((MONDAY, str(9 + rank), rank, None, "entered") for rank in range(1, 11)),
        *(
            (NEXT_MONDAY, str(9 + rank), rank + 1, rank, "stayed")
            for rank in range(1, 10)
        ),
        (NEXT_MONDAY, "19", 11, 10, "left"),
        (NEXT_MONDAY, "20", 1, 11, "entered"),
    ]


def test_retention_assigns_cohort_by_first_visit_week(ask):
    days_by_user = {0: [0, 7], 1: [0, 1, 14], 2: [6, 7], 3: [7]}
    actions = [
        action(day * DAY, user_id=user)
        for user in days_by_user
        for day in days_by_user[user]
    ]
    assert collect_sorted_rows(ask("weekly_retention", actions)) == [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 1, 1, 2, 0.5),
        (MONDAY, 2, 1, 2, 0.5),
        (NEXT_MONDAY, 0, 1, 1, 1.0),
    ]


def test_repeat_buyer_requires_payment_on_later_day(ask):
    days_by_user = {0: [0, 1], 1: [0, 2, 6], 2: [3, 3]}
    actions = [
        pay(day * DAY, user_id=user)
        for user in days_by_user
        for day in days_by_user[user]
    ]
    assert collect_sorted_rows(ask("category_repeat_buyers", actions)) == [
        ("1", 2, 1, 0.5, 3.0)
    ]


def test_frequent_category_sets_require_min_support_of_five(ask):
    baskets = ["1,2,2"] * 5 + ["1,3"] * 4 + ["3", ","]
    assert collect_sorted_rows(
        ask("frequent_category_sets", [order(0, basket) for basket in baskets])
    ) == [
        ("1", 1, 9, 0.9),
        ("1,2", 2, 5, 0.5),
        ("2", 1, 5, 0.5),
        ("3", 1, 5, 0.5),
    ]


def test_products_rank_by_clicks_then_orders_within_catalog_category(ask):
    actions = [
        click(product=2),
        click(product=3),
        order(products="1,01,x,9"),
        pay(products="1"),
    ]
    assert collect_sorted_rows(ask("top_products_per_category", actions)) == [
        (7, 1, "lamp", 0, 2, 1, 2),
        (7, 2, None, 1, 0, 0, 1),
    ]


def test_area_top_products_returns_top_three_with_top_city(ask):
    cities_by_product = {1: [2, 2, 1, 3, 404], 2: [2, 1], 4: [1], 5: [1]}
    actions = [
        click(product=product, city_id=city)
        for product in cities_by_product
        for city in cities_by_product[product]
    ]
    assert collect_sorted_rows(ask("area_top_products", actions)) == [
        ("north", 1, "lamp", 3, 1, 2, 2 / 3),
        ("north", 2, None, 2, 2, 1, 0.5),
        ("north", 4, None, 1, 3, 1, 1.0),
        ("unknown", 1, "lamp", 2, 1, 3, 0.5),
    ]


def test_next_products_within_three_clicks_count_once_per_session(ask):
    products_by_session = {"a": [1, 2, 2, 3, 4], "b": [1, 3]}
    actions = [
        click(product=product, session_id=session)
        for session in products_by_session
        for product in products_by_session[session]
    ]
    assert collect_sorted_rows(ask("products_clicked_next", actions)) == [
        (1, 2, 1, 2),
        (1, 3, 2, 1),
        (2, 3, 1, 1),
        (2, 4, 1, 2),
        (3, 4, 1, 1),
    ]


def test_quality_report_counts_issues_by_arrival_date(ask):
    actions = [
        action(0, received_at=at(3_600)),
        action(0, received_at=at(DAY), search_keyword=None),
        action(1, action_time="2024-3-4 10:00:01", action_date="?"),
        action(2, action_date="2024-03-03", city_id=404),
        click(3, category=404, order_category_ids="1"),
        click(4, category=404, product=404),
    ]
    assert collect_sorted_rows(ask("log_quality_report", actions)) == [
        (MONDAY, 5, 1, 1, 0, 1, 0, 2, 1, 1),
        (date(2024, 3, 5), 1, 0, 0, 1, 0, 1, 0, 0, 0),
    ]


def test_revenue_uses_price_as_of_payment_time(ask):
    actions = [pay(-1), pay(9), pay(9), pay(10, products="1,01,2,3,404"), pay(20)]
    actions.append(pay(action_time="noon"))
    assert collect_sorted_rows(ask("revenue_by_category", actions)) == [
        ("7", 7, 4, 500, 1),
        ("unknown", 2, 1, 7, 2),
    ]


def test_tied_customers_get_equal_scores(ask):
    actions = [
        pay(0),
        pay(10),
        pay(0, user_id=2),
        pay(DAY, products="", user_id=3),
        pay(user_id=0),
    ]
    assert collect_sorted_rows(ask("customer_value_scores", actions)) == [
        (1, 2, 300, 1, 1, 4, 4),
        (2, 1, 100, 1, 1, 1, 2),
        (3, 1, 0, 0, 4, 1, 1),
    ]


def test_lift_confidence_interval_uses_sessions_as_sampling_units(ask):
    pages_by_session = {"a": [1, 2], "b": [1], "c": [1, 2], "d": [1, 2], "both": [1]}
    assignments = [
        ("a", "control"),
        ("b", "control"),
        ("b", None),
        ("c", "new"),
        ("d", "new"),
    ]
    assignments += [("both", "new"), ("both", "control")]
    lift_df = ask(
        "experiment_conversion_lift",
        [
            action(page_id=page, session_id=session)
            for session in pages_by_session
            for page in pages_by_session[session]
        ],
        experiment_assignments=[
            (i, 1, *assignment) for i, assignment in enumerate(assignments)
        ],
    )
    assert_same_rows(
        lift_df,
        [
            (1, "control", 1, 2, 2, 2, 1, 0.5, None, None, None),
            (1, "control", 2, 3, 1, 1, 0, 0.0, None, None, None),
            (1, "new", 1, 2, 2, 2, 2, 1.0, 0.5, -0.48, 1.48),
            (1, "new", 2, 3, 2, 2, 0, 0.0, 0.0, None, None),
        ],
    )

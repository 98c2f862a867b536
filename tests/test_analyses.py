"""Boundary tests that check both sides of each analytics threshold against hand-computed results."""

from datetime import date

import pytest

from shoptrail.analytics import (
    categories,
    funnels,
    orders,
    page_flow,
    page_usage,
    search,
    users,
)
from shoptrail.analytics.trends import trending_categories
from shoptrail.schema import COOKIELESS_SESSION
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import (
    action,
    create_actions_df,
    at,
    click,
    create_df,
    order,
    pay,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark):
    return lambda analysis, actions, *args: collect_sorted_rows(
        analysis(create_actions_df(spark, actions), *args)
    )


def make_page_views(pages, start=0, **fields):
    return [
        action(start + offset, page_id=page, **fields)
        for offset, page in enumerate(pages)
    ]


def test_bot_detection_requires_15_distinct_clicks_in_one_calendar_minute(run):
    actions = [
        *(click(offset, 1, session_id="robot") for offset in range(15)),
        order(600, "1", session_id="robot"),
        *(
            click(50 + offset, 2, session_id="across two minutes")
            for offset in range(15)
        ),
        *(
            click(0, 3, session_id="resent", search_keyword=keyword)
            for keyword in ["null", None] * 10
        ),
    ]
    assert run(categories.top_categories_without_robots, actions) == [
        ("2", 15, 0, 0, 1),
        ("3", 1, 0, 0, 2),
    ]


def test_trending_requires_twice_the_weekly_mean_and_10_clicks(run):
    click_counts = {
        (0, 1): 35,
        (7, 1): 10,
        (0, 2): 36,
        (7, 2): 10,
        (7, 3): 9,
        (8, 4): 10,
        (6, 5): 50,
    }
    actions = [
        click(day * SECONDS_PER_DAY, category)
        for (day, category), count in click_counts.items()
        for _ in range(count)
    ]
    assert run(trending_categories, actions) == [
        (date(2024, 3, 11), "1", 10, 35, 2.0),
        (date(2024, 3, 12), "4", 10, 0, None),
    ]


def test_purchase_funnel_requires_stages_in_order(run):
    journeys = [
        [click, order, pay],
        [order, click, pay],
        [click, pay, order],
        [order, pay],
    ]
    actions = [
        step(offset, session_id=f"s{session_index}")
        for session_index, steps in enumerate(journeys)
        for offset, step in enumerate(steps)
    ]
    assert run(funnels.category_purchase_funnel, actions) == [("1", 3, 2, 1, 1 / 3)]


def test_direct_funnel_counts_overlaps_and_only_ordered_funnel_allows_gaps(spark, run):
    steps = [(1, 1, 1), (1, 5, 1), (1, 9, 2)]
    path = create_df(spark, steps, "path_id long, step_no long, page_id long")
    actions = make_page_views([1, 1, 1, 2]) + make_page_views(
        [1, 7, 1, 7, 2], session_id="s2"
    )
    direct_rows = run(funnels.direct_page_funnel, actions, path)
    assert [row[3:] for row in direct_rows] == [(5, 2), (2, 1), (1, 1)]
    assert [row[3] for row in run(funnels.ordered_page_funnel, actions, path)] == [
        2,
        2,
        2,
    ]


def test_alerts_when_conversion_drops_to_zero(run):
    actions = (
        make_page_views([1, 2] * 20)
        + make_page_views([1, 2] * 19 + [1, 9], SECONDS_PER_DAY)
        + make_page_views([1, 9] * 20, 2 * SECONDS_PER_DAY)
    )
    [alert] = run(page_flow.conversion_drop_alerts, actions)
    assert alert[:5] == (date(2024, 3, 6), 1, 2, 0.0, 39 / 40)


def test_dwell_times_include_zero_through_30_minutes(run):
    actions = [action(second) for second in (0, 0, 10, 1_810, 3_611)] + [
        action(action_time="?")
    ]
    assert run(page_usage.page_dwell_times, actions) == [(1, 3, 1_810 / 3, 10, 1_800)]


def test_inactivity_gap_of_exactly_30_minutes_does_not_split_visit(run):
    actions = [
        action(0),
        action(1_800, session_id="s2"),
        action(3_601),
        action(2_000, user_id=0),
    ]
    assert run(users.user_visits, actions) == [
        (1, 1, at(0), at(1_800), 2, 2, None),
        (1, 2, at(3_601), at(3_601), 1, 1, 1_801),
    ]


def test_placeholder_sessions_do_not_link_users(run):
    logins = {
        "a": [1, 2],
        "b": [2, 3, 0],
        "c": [0, 4],
        " null": [4, 5],
        COOKIELESS_SESSION: [1, 5],
    }
    actions = [
        action(session_id=session, user_id=user)
        for session in logins
        for user in logins[session]
    ]
    groups = run(users.linked_user_groups, actions)
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_click_is_attributed_to_preceding_search_excluding_same_row(run):
    actions = [
        click(0, 9),
        action(1, search_keyword="Lamp"),
        action(2),
        click(3, 10),
        click(4, 9, search_keyword="hose"),
    ]
    assert run(search.search_click_through, actions) == [
        ("hose", 1, 0, 0, 0.0, None),
        ("lamp", 1, 1, 2, 1.0, 9),
    ]


def test_reformulation_requires_preceding_search_without_click(run):
    terms = ["light", "LIGHT", "lamp", None, "hose"]
    actions = [
        action(offset, search_keyword=term) if term else click(offset)
        for offset, term in enumerate(terms)
    ]
    assert run(search.search_reformulations, actions) == [("light", "lamp", 1, 1, 1)]


def test_order_attribution_uses_7_day_lookback_excluding_same_row(run):
    actions = [
        click(0, product=1),
        click(1, product=2, page_id=8, session_id="other"),
        order(7 * SECONDS_PER_DAY + 1, products="1,2,02,3,4", click_product_id=3),
        click(7 * SECONDS_PER_DAY + 1, product=4),
    ]
    assert run(orders.order_click_attribution, actions) == [
        (3, 1, 1, None, None, None),
        (3, 2, 1, 2, 8, 7 * SECONDS_PER_DAY),
        (3, 3, 1, None, None, None),
        (3, 4, 1, None, None, None),
    ]


def test_payment_matches_orders_within_preceding_24_hours_inclusive(run):
    actions = [
        pay(-1, products="1"),
        pay(0, products="2"),
        order(0, products="1,2,3,4"),
        order(2, products="5"),
        pay(SECONDS_PER_DAY, products="3"),
        pay(SECONDS_PER_DAY + 1, products="4"),
        action(9 * SECONDS_PER_DAY, user_id=0),
    ]
    assert run(orders.unpaid_orders, actions) == [
        (3, 1, 1, at(0), False),
        (3, 4, 1, at(0), False),
        (4, 5, 1, at(2), True),
    ]

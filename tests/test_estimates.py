"""Compare estimates with exact results, including on a log too large for exact sketches."""

import random

import pytest

from shoptrail.analytics.estimates import (
    estimate_active_users,
    estimate_category_reach,
    build_daily_user_sketches,
)
from shoptrail.plans import estimates
from shoptrail.plans.log_views import ACTION_VIEWS
from shoptrail.sources.tables import read_actions
from tests.helpers.compare import connect, collect_sorted_rows
from tests.helpers.rows import action, create_actions_df, click, write_tables


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    rng = random.Random(3)
    actions = [
        click(
            rng.randrange(40 * 86_400),
            category=min(int(rng.paretovariate(1)), 12),
            user_id=rng.randrange(80_000),
            session_id=f"s{rng.randrange(50_000)}",
            search_keyword=f" Term  {int(rng.paretovariate(0.15))}",
        )
        for _ in range(100_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowd"), visit_actions=actions)


@pytest.fixture(params=["crowd", "odd_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql):
    return sorted(connect(data_dir).execute(f"{ACTION_VIEWS} {sql}").fetchall())


def about(count, scale=None):
    return pytest.approx(count, abs=max(2, 0.05 * (scale or count)))


def test_category_reach(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT category_id, count(*), count(DISTINCT nullif(user_id, 0)),
            count(DISTINCT session_id) FROM clicks GROUP BY ALL""",
    )
    assert collect_sorted_rows(estimates.approx_category_reach(spark, data_dir)) == [
        (category, clicks, about(users), about(sessions))
        for category, clicks, users, sessions in expected
    ]


def test_reach_counts_empty_session_id_and_excludes_anonymous_user(spark):
    actions = create_actions_df(spark, [click(user_id=0, session_id="")])
    assert collect_sorted_rows(estimate_category_reach(actions)) == [("1", 1, 0, 1)]


def test_reach_ignores_duplicate_actions_and_row_order(spark, crowd):
    actions = read_actions(spark, crowd)
    with_duplicates = actions.union(actions.sample(0.3, seed=1)).repartition(5)
    expected, actual = (
        collect_sorted_rows(estimate_category_reach(df).drop("click_count"))
        for df in (actions, with_duplicates)
    )
    assert expected == actual


def test_rolling_active_users(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """, active AS (SELECT acted_at::DATE AS day, user_id FROM timed WHERE user_id <> 0)
        SELECT d.day, count(*) FILTER (a.day = d.day),
            count(DISTINCT user_id) FILTER (a.day = d.day),
            count(DISTINCT user_id) FILTER (a.day > d.day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
        GROUP BY ALL""",
    )
    assert collect_sorted_rows(
        estimates.approx_rolling_active_users(spark, data_dir)
    ) == [(day, actions, *map(about, users)) for day, actions, *users in expected]


def test_daily_sketches_estimate_active_users_for_date_range(spark, crowd):
    [(users,)] = run_reference_query(
        crowd,
        """SELECT count(DISTINCT nullif(user_id, 0)) FROM timed
        WHERE acted_at::DATE BETWEEN '2024-03-09' AND '2024-03-21'""",
    )
    sketches = build_daily_user_sketches(read_actions(spark, crowd))
    assert collect_sorted_rows(
        estimate_active_users(sketches, "2024-03-09", "2024-03-21")
    ) == [(about(users),)]


def test_category_audience_overlap(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """, top AS (
            SELECT category_id AS id FROM clicks GROUP BY id ORDER BY count(*) DESC, id LIMIT 10
        ),
        members AS (
            SELECT a.id AS a, b.id AS b, user_id, count(DISTINCT category_id) AS sides
            FROM top a JOIN top b ON a.id < b.id JOIN clicks ON category_id IN (a.id, b.id)
            WHERE user_id <> 0 GROUP BY ALL
        )
        SELECT a, b, count(*), count(*) FILTER (sides = 2) FROM members GROUP BY ALL""",
    )
    assert len(expected) == 45
    assert collect_sorted_rows(
        estimates.approx_category_audience_overlap(spark, data_dir)
    ) == [
        (a, b, about(union), about(intersection, union))
        for a, b, union, intersection in expected
    ]


def test_session_duration_quantiles(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT day, list(duration ORDER BY duration)
        FROM (SELECT min(acted_at)::DATE AS day,
                  date_diff('second', min(acted_at), max(acted_at)) AS duration
              FROM timed GROUP BY session_id)
        GROUP BY day""",
    )
    result = collect_sorted_rows(
        estimates.approx_session_duration_quantiles(spark, data_dir)
    )
    for (day, count, *quantiles), (expected_day, durations) in zip(
        result, expected, strict=True
    ):
        assert (day, count) == (expected_day, len(durations))
        assert quantiles == sorted(quantiles)
        rank_tolerance = count // 1000 + 1
        for percentile, quantile in zip((50, 90, 99), quantiles, strict=True):
            rank = (percentile * count + 99) // 100
            assert (
                quantile
                in durations[max(rank - 1 - rank_tolerance, 0) : rank + rank_tolerance]
            )


def test_frequent_search_terms(spark, data_dir):
    counts = dict(
        run_reference_query(
            data_dir,
            "SELECT term, count(*) FROM typed WHERE term IS NOT NULL GROUP BY term",
        )
    )
    total = sum(counts.values())
    result = collect_sorted_rows(
        estimates.approx_frequent_search_terms(spark, data_dir)
    )
    assert {term for term, *_ in result} >= {
        term for term in counts if counts[term] >= total / 500
    }
    for term, estimate, reported_total in result:
        assert reported_total == total
        assert counts[term] >= total / 1000
        assert abs(estimate - counts[term]) <= total / 1000


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_category_reach,
        estimates.approx_rolling_active_users,
        estimates.approx_category_audience_overlap,
        estimates.approx_session_duration_quantiles,
        estimates.approx_frequent_search_terms,
    ],
)
def test_returns_no_rows_when_no_actions_qualify(spark, tmp_path, query):
    data_dir = write_tables(tmp_path, visit_actions=[action(action_time="")])
    assert query(spark, data_dir).collect() == []

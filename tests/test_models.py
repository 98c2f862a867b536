"""Test models against simple baselines on held-out days and on sparse training data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col
from shoptrail.models.click_forecast import forecast_category_clicks
from shoptrail.models.next_page import NextPageModel
from shoptrail.models.order_propensity import OrderPropensityModel
from shoptrail.models.recommendations import recommend_products
from shoptrail.models.search_category import SearchCategoryModel
from shoptrail.models.session_anomalies import session_anomaly_scores
from shoptrail.plans.log_views import ACTION_VIEWS
from shoptrail.sources.tables import read_actions
from tests.helpers.compare import connect, collect_sorted_rows
from tests.helpers.rows import action, create_actions_df, click, create_df, order, pay


def run_reference_query(data_dir, sql, **results):
    return connect(data_dir, **results).execute(f"{ACTION_VIEWS} {sql}").fetchall()


def compute_roc_auc(scores_pdf, score_col="order_probability", label_col="has_order"):
    positive_ranks = scores_pdf[score_col].rank()[scores_pdf[label_col]]
    positives = len(positive_ranks)
    negatives = len(scores_pdf) - len(positive_ranks)
    return (positive_ranks.sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_order_propensity_uses_only_first_actions_of_session(spark, odd_shop):
    model = OrderPropensityModel.fit(read_actions(spark, odd_shop))
    initial_clicks = [
        click(second, session_id=session_id)
        for session_id in "ab"
        for second in range(3)
    ]
    scores_df = model.predict(
        create_actions_df(spark, [*initial_clicks, order(9, session_id="b", user_id=2)])
    )
    non_buyer, buyer = scores_df.orderBy("session_id").collect()
    assert (non_buyer.has_order, buyer.has_order) == (False, True)
    assert non_buyer.order_probability == buyer.order_probability


def test_next_page_conditions_on_previous_page_when_informative(spark, tmp_path):
    def create_page_views_df(*page_paths):
        actions = [
            action(second, session_id=f"s{session_no}", page_id=page)
            for session_no, page_path in enumerate(page_paths)
            for second, page in enumerate(page_path)
        ]
        return create_actions_df(spark, actions)

    NextPageModel.fit(create_page_views_df(*[(1, 5, 2)] * 30, *[(3, 5, 4)] * 20)).save(
        str(tmp_path / "model")
    )
    model = NextPageModel.load(spark, str(tmp_path / "model"))
    predictions = (
        model.predict(create_page_views_df((3, 5, 9), (8, 5, 9)))
        .orderBy("action_seq")
        .collect()
    )
    assert [row.predicted_page for row in predictions] == [5, 4, 5, 2]


def test_search_category_classifies_unseen_spellings(spark):
    searches = [("desk lamp", 1)] * 2 + [("garden hose", 2)] * 3 + [("", 3)]
    actions = [
        row
        for i, (keyword, category) in enumerate(searches)
        for row in (action(2 * i, search_keyword=keyword), click(2 * i + 1, category))
    ]
    # The misspelling is synthetic test data.
    expected = {" DESK lamp ": 1, "floor lamp": 1, "deskk": 1, "台灯": 2, "  ": 3}
    keywords_df = create_df(
        spark, [(keyword,) for keyword in expected], "search_keyword string"
    )
    model = SearchCategoryModel.fit(create_actions_df(spark, actions))
    assert dict(collect_sorted_rows(model.predict(keywords_df))) == expected


@pytest.mark.usefixtures("tiny_slices")
def test_recommendations_reflect_user_preferences_and_consider_full_catalog(spark):
    products_by_user = {
        0: [99],
        1: range(1, 30),
        2: range(1, 31),
        3: [1, 2, 3, 4],
        4: [29, 30],
    }
    actions = [
        click(category=None if product > 25 else 1, product=product, user_id=user_id)
        for user_id, products in products_by_user.items()
        for product in products
    ]
    assert collect_sorted_rows(
        recommend_products(create_actions_df(spark, actions), k=2, prior_products=1)
    ) == [
        (1, 1, 30),
        (3, 1, 5),
        (3, 2, 6),
        (4, 1, 26),
        (4, 2, 27),
    ]


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    clicks_by_weekday = [2, 2, 2, 2, 3, 6, 0]
    actions = [
        click(86_400 * day)
        for day in range(28)
        for _ in range(clicks_by_weekday[day % 7])
    ]
    actions += [click(86_400 * 23)] * 100
    forecast_df = forecast_category_clicks(
        create_actions_df(spark, actions), date(2024, 4, 1)
    )
    assert [row[3] for row in collect_sorted_rows(forecast_df)] == clicks_by_weekday


def test_forecast_handles_new_and_inactive_categories(spark):
    def make_clicks(category, days, clicks_per_day):
        return [
            click(86_400 * day, category) for day in days for _ in range(clicks_per_day)
        ]

    actions = (
        make_clicks(1, range(-100, 21), 100)
        + make_clicks(2, range(21), 100)
        + make_clicks(3, [-90], 50)
    )
    forecasts = collect_sorted_rows(
        forecast_category_clicks(create_actions_df(spark, actions), date(2024, 3, 25))
    )
    assert all(80 < row[3] < 120 for row in forecasts if row[0] == "2")
    assert all(0 < row[3] < 1 for row in forecasts if row[0] == "3")


def test_detects_injected_anomalies(spark, data_root):
    # Synthetic sessions that simulate bot traffic and fraud.
    anomalous_actions = [
        *(action(i // 3, session_id="pace", page_id=1 + i % 2) for i in range(60)),
        *(
            action(30 * i, session_id="route", page_id=i % 2 or 900 + i)
            for i in range(60)
        ),
        order(session_id="basket", products=",".join(map(str, range(400)))),
        *(pay(30 * i, session_id="payment", page_id=1 + i % 2) for i in range(8)),
    ]
    actions_df = read_actions(spark, f"{data_root}/sf0.01").union(
        create_actions_df(spark, anomalous_actions).withColumn(
            "action_seq", -col("action_seq")
        )
    )
    scores_pdf = session_anomaly_scores(actions_df).toPandas().set_index("session_id")
    assert len(scores_pdf) == actions_df.select("session_id").distinct().count()
    for signal in ("pace", "route", "basket", "payment"):
        assert scores_pdf.main_signal[signal] == signal
        assert scores_pdf.anomaly_score[signal] > scores_pdf.anomaly_score.quantile(
            0.95
        )

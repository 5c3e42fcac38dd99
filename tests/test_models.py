"""Tests for model behavior on edge cases and accuracy on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.jobs import models
from footfall.marts.orders import current_orders
from footfall.models import automation, forecast, propensity, segments
from footfall.models.recommendations import PRIOR_CLICKS, TasteModel
from footfall.plans import predictions
from footfall.plans import statements as sql
from footfall.plans.loads import TRAINING_END
from footfall.schemas import ACCOUNT
from footfall.sources.extract import Extract
from tests.support import shop
from tests.support.rows import (
    at,
    catalog,
    make_click,
    clicks,
    make_df,
    collect_dicts,
    values,
)
from tests.support.sql import assert_matches_sql, run_query

TRAINING_FILTER = f"event_time < TIMESTAMPTZ '{TRAINING_END}'"


def get_products_by_user(extract, condition):
    by_user = defaultdict(set)
    query = f"""
        WITH {sql.CLICKS}
        SELECT user_id, product_id FROM clicks JOIN products USING (product_id) WHERE {condition}
    """
    for user, product in run_query(extract, query):
        by_user[user].add(product)
    return by_user


def group_recommendations_by_user(recommendations_df):
    by_user = defaultdict(list)
    for user, position, product, score in values(recommendations_df):
        by_user[user].append((product, score))
        assert position == len(by_user[user])
    return by_user


def test_recommendations_match_brute_force_scoring(spark, odd_extract):
    seen = get_products_by_user(odd_extract, TRAINING_FILTER)
    extract = Extract(spark, odd_extract)
    training_df = extract.clicks.where(F.col("event_time") < TRAINING_END)
    theme_by_product = dict(
        values(
            TasteModel.fit(training_df, extract.catalog).products, "product_id", "theme"
        )
    )
    popularity = Counter(product for products in seen.values() for product in products)
    theme_popularity = Counter(
        theme_by_product[product] for product in popularity.elements()
    )
    assert set(theme_by_product) == set(popularity) and 1 < len(theme_popularity) < len(
        popularity
    )

    recommended = group_recommendations_by_user(
        predictions.product_recommendations(spark, odd_extract)
    )
    assert set(recommended) <= set(seen)
    for user, products in seen.items():
        affinity = Counter(theme_by_product[product] for product in products)
        scores = {
            product: count
            * affinity[theme_by_product[product]]
            / theme_popularity[theme_by_product[product]]
            + count * PRIOR_CLICKS / popularity.total()
            for product, count in popularity.items()
            if product not in products
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [score for _, score in recommended[user]] == pytest.approx(top_scores)
        assert [scores[product] for product, _ in recommended[user]] == pytest.approx(
            top_scores
        )


def test_recommendations_outperform_popularity_baseline(spark, lake, large_extract):
    extract = Extract(spark, large_extract)
    recommendations_df = models.recommend_products(
        lake, extract.clicks, extract.catalog, TRAINING_END
    )
    recommended = group_recommendations_by_user(recommendations_df)
    seen = get_products_by_user(large_extract, TRAINING_FILTER)
    popularity = Counter(product for products in seen.values() for product in products)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    test_users = hits = baseline_hits = 0
    for user, holdout in get_products_by_user(
        large_extract, f"NOT {TRAINING_FILTER}"
    ).items():
        if user in seen and (relevant := (holdout & popularity.keys()) - seen[user]):
            unseen = [
                product for product in ranked_products if product not in seen[user]
            ]
            test_users += 1
            hits += not relevant.isdisjoint(product for product, _ in recommended[user])
            baseline_hits += not relevant.isdisjoint(unseen[:10])

    assert test_users >= 1000 and hits > 1.3 * baseline_hits
    assert values(lake.gold("recommendation_quality").read()) == [
        (test_users, hits / test_users, baseline_hits / test_users)
    ]


def test_propensity_scores_every_holdout_session(spark, odd_extract):
    scores_df = predictions.conversion_propensity(spark, odd_extract)
    assert all(
        0 < probability < 1 for (probability,) in values(scores_df, "probability")
    )
    holdout_sessions_sql = f"""
        WITH {sql.CLICKS}, {sql.sessionized()}
        SELECT session_id, user_id, count(*) FILTER (event_type = 'purchase') > 0 AS purchased
        FROM tagged GROUP BY ALL HAVING min(event_time) >= TIMESTAMPTZ '{TRAINING_END}'
    """
    assert_matches_sql(scores_df.drop("probability"), odd_extract, holdout_sessions_sql)


def test_session_features_have_no_target_leakage(spark):
    history = [make_click("a", "08:00", "purchase"), make_click("a", "09:00")]
    scenarios = [
        [make_click("a", "12:00")],
        [
            make_click("a", "12:00", "purchase"),
            make_click("a", "12:05", product="p2"),
            make_click("a", "15:00"),
        ],
    ]
    view_only_df, converted_df = (
        propensity.build_session_features(
            clicks(spark, *history, *scenario),
            catalog(spark),
            make_df(spark, [], ACCOUNT),
        ).where(F.col("session_id") == "a-3")
        for scenario in scenarios
    )
    assert values(view_only_df, *propensity.FEATURES) == values(
        converted_df, *propensity.FEATURES
    )


def test_purchase_predictions_meet_auc_and_calibration_thresholds(
    spark, lake, large_extract
):
    extract = Extract(spark, large_extract)
    scores_pdf = models.predict_purchases(
        lake, extract.clicks, extract.catalog, extract.user_accounts, TRAINING_END
    ).toPandas()
    n_pos = scores_pdf.purchased.sum()
    n_neg = (~scores_pdf.purchased).sum()
    auc = (
        scores_pdf.probability.rank()[scores_pdf.purchased].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.6
    assert scores_pdf.probability.mean() == pytest.approx(
        scores_pdf.purchased.mean(), abs=0.05
    )

    (metrics,) = collect_dicts(lake.gold("propensity_quality").read())
    assert metrics["auc"] == pytest.approx(auc, abs=0.001)
    rescored_df = models.score_sessions(
        lake, lake.silver("session_features").read(), metrics["saved_at"]
    )
    assert set(zip(scores_pdf.session_id, scores_pdf.probability)) < set(
        values(rescored_df, "session_id", "probability")
    )


def test_segments_include_exact_user_activity_counts(spark, odd_extract):
    users_df = predictions.user_segments(spark, odd_extract)
    assert set(values(users_df, "segment")) <= {(segment,) for segment in range(5)}
    activity_sql = f"""
        WITH {sql.CLICKS}
        SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
               count(*) FILTER (event_type = 'add_to_cart') AS carts,
               count(*) FILTER (event_type = 'purchase') AS purchases,
               count(DISTINCT {sql.day("event_time")}) AS active_days
        FROM clicks GROUP BY user_id
    """
    assert_matches_sql(users_df.drop("segment"), odd_extract, activity_sql)


def test_segments_are_compact_and_centroids_classify_new_users(
    spark, lake, sample_extract
):
    users_pdf = models.segment_shoppers(
        lake, Extract(spark, sample_extract).clicks
    ).toPandas()
    points = np.log1p(users_pdf[segments.ACTIVITY_METRICS].to_numpy())
    labels = users_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(0)) ** 2
    ).sum()

    new_user_df = segments.aggregate_user_activity(
        clicks(spark, make_click("new", "10:00"))
    )
    assigned_df = segments.assign_segments(
        new_user_df, lake.gold("segment_centres").read()
    )
    assert values(assigned_df, "segment") == [(0,)]


def test_forecasts_include_exact_actual_revenue(spark, odd_extract):
    forecasts_df = predictions.revenue_forecast(spark, odd_extract)
    assert all(0 <= amount < math.inf for (amount,) in values(forecasts_df, "forecast"))
    actuals_sql = f"""
        WITH {sql.LIVE_ORDERS},
        daily AS (
            SELECT coalesce(category, 'unknown') AS category, amount,
                   {sql.day("ordered_at")} AS forecast_date
            FROM live_orders LEFT JOIN products USING (product_id)
        ),
        grid AS (
            SELECT DISTINCT category, DATE '{TRAINING_END.date()}' + CAST(ahead AS INT)
                       AS forecast_date
            FROM daily, range(14) AS days (ahead)
            WHERE daily.forecast_date < DATE '{TRAINING_END.date()}'
        )
        SELECT category, forecast_date, {sql.total("amount")} AS actual
        FROM grid LEFT JOIN daily USING (category, forecast_date) GROUP BY ALL
    """
    assert_matches_sql(forecasts_df.drop("forecast"), odd_extract, actuals_sql)


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    forecast_start = date(2024, 4, 1)

    def get_typical_revenue(day):
        return 300 if day.weekday() >= 5 else 100

    days = [forecast_start + timedelta(days=offset) for offset in range(-35, 14)]
    outliers = {
        day: 9000 for day in days if day >= forecast_start or day == date(2024, 3, 20)
    }
    rows = [
        ("books", day, Decimal(outliers.get(day, get_typical_revenue(day))))
        for day in days
    ]
    daily_df = make_df(spark, rows, "category string, day date, revenue decimal(22,2)")
    assert values(
        forecast.forecast(daily_df, forecast_start), "forecast_date", "forecast"
    ) == [(day, pytest.approx(get_typical_revenue(day))) for day in days[-14:]]


def test_forecast_outperforms_recent_mean_baseline(spark, lake, large_extract):
    extract = Extract(spark, large_extract)
    orders_df = current_orders(extract.order_changes)
    forecasts_df = models.forecast_revenue(
        lake, orders_df, extract.catalog, TRAINING_END.date()
    )
    rows = values(forecasts_df, "actual", "forecast", "baseline")
    model_error, baseline_error = (
        sum(abs(row[i] - float(row[0])) for row in rows) for i in (1, 2)
    )
    assert model_error < baseline_error
    assert values(lake.gold("forecast_quality").read()) == [
        pytest.approx((model_error, baseline_error))
    ]


def test_distinguishes_fixed_interval_crawler_from_active_shopper(spark):
    rng = random.Random(4)

    def generate_clicks(user, start, gaps, event_types):
        event_time = at(start)
        for gap in gaps:
            event_time += timedelta(seconds=gap)
            yield user, rng.choice(event_types), "p1", None, event_time, event_time

    shopper_event_types = ["view", "view", "add_to_cart", "purchase"]
    rows = [
        *generate_clicks("crawler", "00:00", [60] * 900, ["view"]),
        *generate_clicks(
            "keen",
            "18:00",
            [rng.expovariate(1 / 40) for _ in range(90)],
            shopper_event_types,
        ),
        *[make_click("resent", "10:00")] * 500,
    ]
    scores_df = automation.automation_scores(clicks(spark, *rows))
    assert values(scores_df, "user_id", "clicks", "score", "is_automated") == [
        ("crawler", 900, pytest.approx(1, abs=0.01), True),
        ("keen", 90, pytest.approx(0, abs=0.1), False),
        ("resent", 1, 0.0, False),
    ]


def test_flags_crawler_faster_than_timestamp_resolution(spark):
    rows = [
        make_click("fast", f"10:00:{page % 20:02}", product=f"p{page}")
        for page in range(20_000)
    ]
    scores_df = automation.automation_scores(clicks(spark, *rows, *rows[:50]))
    signals = values(scores_df, "clicks", "peak_pages_per_hour", "is_automated")
    assert signals == [(20_000, 20_000, True)]


def test_human_daily_revenue_excludes_bot_purchases(spark, tmp_path):
    tables = shop.generate_edge_case_tables()
    times = [
        at("2025-03-10 00:00") + timedelta(minutes=minute) for minute in range(1000)
    ]
    tables["click_events"] += [
        ("robot", "purchase", "p1", None, time, time) for time in times
    ]
    extract = shop.write(tables, tmp_path)

    scores_df = predictions.automated_traffic_scores(spark, extract)
    assert values(scores_df.where("is_automated"), "user_id") == [("robot",)]
    human_sessions_sql = "(FROM valid_sessions WHERE user_id <> 'robot')"
    mart_df = predictions.human_daily_revenue(spark, extract)
    assert_matches_sql(
        mart_df,
        extract,
        f"WITH {sql.WEB_SESSIONS}, {sql.gold(human_sessions_sql)} FROM gold",
    )


def test_flags_only_automated_account_in_sample_data(spark, sample_extract):
    scores_df = predictions.automated_traffic_scores(spark, sample_extract)
    assert values(scores_df.where("is_automated"), "user_id") == [("u1",)]


@pytest.mark.slow
@pytest.mark.parametrize(
    "plan",
    [
        predictions.automated_traffic_scores,
        predictions.conversion_propensity,
        predictions.product_recommendations,
        predictions.revenue_forecast,
        predictions.user_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_extract, plan):
    assert plan(spark, empty_extract).isEmpty()

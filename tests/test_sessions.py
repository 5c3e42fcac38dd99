"""Tests for batch sessionization with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from footfall.marts.journeys import session_funnel
from footfall.marts.revenue import daily_revenue_from_clicks
from footfall.operators.sessions import (
    SessionRule,
    build_sessions,
    priced_slots,
    sessionize,
    sessions_from_slots,
)
from tests.support.rows import at, catalog, make_click, clicks, values

CLICKS = [
    # Inactivity equal to the session gap continues the session; one more second starts a new one.
    make_click("a", "10:00:00"),
    make_click("a", "10:30:00", "purchase"),
    make_click("a", "11:00:01", product="p2"),
    # Inactivity is measured in whole seconds.
    make_click("b", "10:00:00.100"),
    make_click("b", "10:30:00.900"),
    # A product missing from the catalog contributes no category or revenue.
    make_click("c", "10:00", product="p404"),
    make_click("c", "10:05", "purchase", "p2"),
    make_click("d", "10:00", "purchase", "p404"),
    make_click("e", "10:00", product="p404"),
    make_click("e", "10:01", "purchase", "p404"),
    make_click("f", "10:00", "purchase", "p3"),
    # Sessions can span midnight.
    make_click("g", "23:50"),
    make_click("g", "23:55", "add_to_cart"),
    make_click("g", "2024-03-02 00:10", "purchase"),
    # Resent clicks are not deduplicated.
    make_click("h", "10:00", "purchase"),
    make_click("h", "10:00", "purchase"),
    # All revenue is attributed to the session's first category; ties break alphabetically.
    make_click("i", "10:00", product="p2"),
    make_click("i", "10:00"),
    make_click("j", "10:00"),
    make_click("j", "10:20", "purchase", "p2"),
    make_click("j", "10:40"),
]


def test_build_sessions_computes_boundaries_category_and_revenue(spark):
    sessions_df = build_sessions(clicks(spark, *CLICKS), catalog(spark))
    assert values(sessions_df, "session_id", "category", "event_count", "revenue") == [
        ("a-1", "books", 2, 10),
        ("a-2", "toys", 1, 0),
        ("b-1", "books", 2, 0),
        ("c-1", "toys", 2, 25.5),
        ("d-1", "unknown", 1, None),
        ("e-1", "unknown", 2, 0),
        ("f-1", "home", 1, -5),
        ("g-1", "books", 3, 10),
        ("h-1", "books", 2, 20),
        ("i-1", "books", 2, 0),
        ("j-1", "books", 3, 25.5),
    ]


def test_daily_revenue_aggregates_valid_sessions_by_start_date(spark):
    day = date(2024, 3, 1)
    assert values(
        daily_revenue_from_clicks(clicks(spark, *CLICKS), catalog(spark))
    ) == [
        (day, "books", 6, 6, 65.5, 4, 0.6667),
        (day, "toys", 2, 2, 25.5, 1, 0.5),
        (day, "unknown", 1, 1, 0, 0, 0.0),
    ]


def test_funnel_matches_custom_steps_in_order(spark):
    steps = {
        "seen": "view",
        "carted": "add_to_cart",
        "bought": "purchase",
        "stayed": "view",
    }
    tied_clicks = [
        make_click("k", "10:00", event) for event in ("purchase", "add_to_cart", "view")
    ]
    funnel_df = session_funnel(clicks(spark, *CLICKS, *tied_clicks), steps)
    assert values(funnel_df) == [(date(2024, 3, 1), 12, 9, 2, 2, 1)]


@pytest.mark.parametrize(
    ("purchases", "revenue"), [(100, Decimal("9999999999")), (101, None)]
)
def test_revenue_is_null_on_decimal_overflow(spark, purchases, revenue):
    purchases_df = clicks(spark, *[make_click("a", "10:00", "purchase")] * purchases)
    sessions_df = build_sessions(
        purchases_df, catalog(spark, [("p1", "books", 99_999_999.99)])
    )
    assert values(sessions_df, "revenue") == [(revenue,)]


def test_pre_epoch_timestamps_are_floored_to_seconds(spark):
    times = ["1969-12-31 23:29:59.9", "1970-01-01 00:00:00.1", "1970-01-01 00:30:00.9"]
    result_df = sessionize(clicks(spark, *[make_click("a", time) for time in times]))
    assert values(result_df, "event_time", "session_number") == list(
        zip(map(at, times), [1, 2, 2])
    )


def test_slots_from_separate_loads_yield_same_sessions_as_single_load(spark):
    slot_dfs = [
        priced_slots(clicks(spark, *CLICKS[start::2]), catalog(spark))
        for start in (0, 1)
    ]
    expected_df = build_sessions(clicks(spark, *CLICKS), catalog(spark))
    assert values(sessions_from_slots(slot_dfs[0].union(slot_dfs[1]))) == values(
        expected_df
    )


def test_skewed_user_is_preaggregated_to_48_slots_per_day(spark):
    midnight = at("00:00")
    crawler_df = spark.range(86_400).select(
        F.lit("crawler").alias("user_id"),
        F.timestamp_seconds(F.col("id") + int(midnight.timestamp())).alias(
            "event_time"
        ),
    )
    rule = SessionRule()
    assert rule.slots(crawler_df).count() == 48
    assert values(rule.merge(rule.slots(crawler_df))) == [
        ("crawler", 1, midnight, midnight + timedelta(seconds=86_399), 86_400)
    ]


def test_session_gap_must_be_positive():
    with pytest.raises(ValueError, match="at least a minute"):
        SessionRule(gap_minutes=0)

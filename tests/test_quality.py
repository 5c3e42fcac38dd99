"""Tests for data contracts, quality checks, freshness, masking and dashboard input casting."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest

from footfall.marts import dashboard
from footfall.marts.audits import revenue_anomalies
from footfall.marts.revenue import daily_revenue_checks
from footfall.operators.masking import Mask, mask_columns
from footfall.operators.quality import (
    freshness,
    run_checks,
    session_contract,
    split_by_contract,
)
from footfall.schemas import DAILY_REVENUE, SESSION
from tests.support.rows import at, make_df, values

DAY = date(2024, 3, 1)


def test_contract_split_does_not_drop_rows_with_nulls(spark):
    rows = [
        ("valid", "", None, 1, Decimal(0)),
        ("no user", None, None, 0, None),
        (None, "a", None, 1, Decimal(1)),
        ("no count", "a", None, None, Decimal(1)),
        ("no revenue", "a", None, 1, None),
        ("negative", "a", None, 1, Decimal("-0.01")),
    ]
    valid_df, rejects_df = split_by_contract(
        make_df(spark, rows, SESSION), session_contract(), at("12:00")
    )
    assert values(valid_df, "session_id") == [("valid",)]
    assert values(rejects_df, "session_id", "reason", "quarantined_at") == [
        ("negative", "negative_revenue", at("12:00")),
        ("no count", "no_events", at("12:00")),
        ("no revenue", "null_revenue", at("12:00")),
        ("no user", "null_user", at("12:00")),
        (None, "null_session", at("12:00")),
    ]


def test_range_checks_accept_boundary_values_and_nulls(spark):
    rows = [
        {"activity_date": DAY, "revenue": Decimal(0), "conversion_rate": 1.0},
        {"activity_date": DAY, "revenue": None, "conversion_rate": None},
        {"activity_date": DAY, "revenue": Decimal(-1), "conversion_rate": 1.2},
        {"activity_date": DAY, "revenue": Decimal(1), "conversion_rate": -0.1},
    ]
    assert values(
        run_checks(make_df(spark, rows, DAILY_REVENUE), daily_revenue_checks())
    ) == [
        ("activity_date_not_null", 0, True),
        ("conversion_rate_range", 2, False),
        ("revenue_not_null", 1, False),
        ("revenue_range", 1, False),
    ]


def test_freshness_thresholds_are_inclusive(spark):
    latest_time = at("00:00")
    epsilon = timedelta(microseconds=1)
    ages = [
        timedelta(hours=hours) + delta
        for hours in (6, 24)
        for delta in (0 * epsilon, epsilon)
    ]
    end_times_df = make_df(spark, [(latest_time,), (None,)], "ended timestamp")
    results = values(
        freshness(end_times_df, "ended", [latest_time + age for age in ages])
    )
    assert [row[-1] for row in results] == ["pass", "warn", "warn", "error"]


def make_daily_revenue_df(spark, weekly_revenue, purchases):
    rows = [
        (DAY + timedelta(weeks=week), category, 1, 1, Decimal(amount), purchases)
        for category, amounts in weekly_revenue.items()
        for week, amount in enumerate(amounts)
    ]
    future_dated_row = date(2031, 1, 1), "steady", 1, 1, Decimal(1), 1
    return make_df(spark, [*rows, future_dated_row], DAILY_REVENUE)


def test_flags_missing_day_and_duplicate_load_as_anomalies(spark):
    weekly_revenue = {
        "lost": [10, 12, 11],
        "doubled": [10, 12, 11, 22],
        "steady": [10, 12, 11, 16],
    }
    last_day = DAY + timedelta(weeks=3)
    assert values(
        revenue_anomalies(
            make_daily_revenue_df(spark, weekly_revenue, purchases=500), last_day
        )
    ) == [
        (last_day, "doubled", 22, 11, "surge"),
        (last_day, "lost", 0, 11, "slump"),
    ]


def test_flags_missing_last_day_in_total_when_categories_have_low_volume(spark):
    mart_df = make_daily_revenue_df(
        spark, dict.fromkeys("abcdef", [10, 12, 11]), purchases=3
    )
    last_day = DAY + timedelta(weeks=3)
    assert values(revenue_anomalies(mart_df, last_day)) == [
        (last_day, None, 0, 66, "slump")
    ]


def test_dashboard_casts_string_columns(spark):
    rows = [
        ("yesterday", "toys", "many", "1", "n/a", "0", ""),
        ("2024-03-01", "books", "4", "3", "20.50", "1", "0.25"),
    ]
    string_df = make_df(
        spark, rows, ", ".join(f"{name} string" for name in DAILY_REVENUE.names)
    )
    assert [tuple(row) for row in dashboard.detail(string_df).collect()] == [
        (DAY, "books", 4, 3, 20.5, 1, 0.25, 1),
        (None, "toys", None, 1, None, 0, None, 2),
    ]


@pytest.fixture
def people(spark):
    # The personal data and salts in these tests are synthetic.
    rows = [
        ("u1", "Ada Example", "1 Sample Road"),
        (None, "", None),
        ("u1", None, None),
    ]
    return make_df(spark, rows, "user_id string, name string, address string")


def test_masking_hashes_redacts_and_drops(people):
    policy = {"user_id": Mask.HASH, "name": "redact", "address": "drop"}
    masked_df = mask_columns(people, policy, salt="pepper")
    digest = hashlib.sha256(b"pepper:u1").hexdigest()
    assert masked_df.columns == ["user_hash", "name"]
    assert values(masked_df) == [(digest, "***"), (digest, None), (None, "***")]


@pytest.mark.parametrize(
    ("policy", "salt"),
    [({"adress": "drop"}, "x"), ({"name": "hash"}, ""), ({"name": "hide"}, "x")],
)
def test_rejects_masking_policy_that_could_leak_pii(people, policy, salt):
    with pytest.raises(ValueError):
        mask_columns(people, policy, salt)

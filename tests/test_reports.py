"""Tests for reports on a small synthetic dataset with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from footfall.plans import audits, merchandising, orders, revenue, shoppers
from tests.support import shop
from tests.support.rows import PRODUCTS, at, make_click, values

FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)
MONDAY = date(2024, 3, 4)
FIRST_UPLOAD = at("2024-03-10")
SECOND_UPLOAD = at("2024-03-20")

# Ann's 10:25 click arrives a day late and merges two sessions. Cy's only session is invalid.
CLICKS = [
    make_click("ann", "10:00", url="/home?ref=x"),
    make_click("ann", "10:25", "add_to_cart", received="2024-03-02 10:25:01"),
    make_click("ann", "10:50", "purchase", received="10:50:15"),
    make_click("ann", "2024-03-04 00:00", "purchase", "p2", "/toys"),
    make_click(
        "bob",
        "2024-03-03 23:59",
        "view",
        "p2",
        "/home#top",
        received="2024-03-04 00:00",
    ),
    make_click("cy", "2024-03-04 09:00", "purchase", "p3", received="2024-03-04 08:59"),
    make_click("cy", "2024-03-04 09:01", "view", "p404"),
]


def make_order_change(
    seq, order_id, op, changed_at, landed_at=None, user=None, status=None, refunded=None
):
    order = (
        {"product_id": "p1", "amount": Decimal(10), "ordered_at": at("11:00")}
        if user
        else {}
    )
    timestamps = {
        "changed_at": at(changed_at),
        "landed_at": at(landed_at or changed_at),
    }
    state = {"user_id": user, "status": status, "refunded": refunded}
    return {
        "change_seq": seq,
        "order_id": order_id,
        "op": op,
        **order,
        **timestamps,
        **state,
    }


# Order 1's shipment event is duplicated and arrives out of order, after its refund.
# Order 2 has no insert event, and order 3 is deleted.
ORDER_CHANGES = [
    make_order_change(1, 1, "I", "11:00", user="ann", status="placed"),
    *[make_order_change(2, 1, "U", "14:00", "16:00", user="ann", status="shipped")] * 2,
    make_order_change(
        3, 1, "U", "15:00", user="ann", status="credited", refunded=Decimal(4)
    ),
    make_order_change(4, 2, "U", "12:00", user="ann2", status="paid"),
    make_order_change(5, 3, "I", "11:00", user="bob", status="placed"),
    make_order_change(6, 3, "D", "13:00"),
    make_order_change(7, 4, "I", "11:00", user="bob", status="cancelled"),
]

TABLES = {
    "click_events": CLICKS,
    "products": PRODUCTS,
    "catalog_uploads": [
        ("p1", "books", 10.001, FIRST_UPLOAD),
        ("p2", "games", 25.5, FIRST_UPLOAD),
        ("p1", "books", 11.0, SECOND_UPLOAD),
        ("p2", "games", 25.5, SECOND_UPLOAD),
        ("p3", None, 5.0, SECOND_UPLOAD),
    ],
    "legacy_sessions": [
        ("ann-1", "ann", "books", 1, Decimal(10), at("2024-01-31 23:59")),
        ("ann-2", "ann", "books", 1, Decimal(0), at("2024-02-01 00:00")),
        ("bob-1", "bob", None, 1, Decimal(5), at("2024-02-02 00:00")),
        ("bob-2", "bob", "toys", 0, Decimal(7), at("2024-02-03 00:00")),
    ],
    "order_changes": ORDER_CHANGES,
    "user_accounts": [
        ("ann", "Ann", "ann@example.com"),
        ("ann2", "Ann", " ANN@example.com"),
    ],
}

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
EXPECTED = {
    shoppers.customer_cohorts: [
        (date(2024, 2, 26), 0, 2, 2, 1.0, 10),
        (date(2024, 2, 26), 1, 2, 1, 0.5, 25.5),
    ],
    shoppers.user_features: [
        ("ann", 2, 1, 1, 2, 2, 35.5, "books", at("10:00"), at("2024-03-04 00:00")),
        (
            "bob",
            1,
            1,
            0,
            0,
            1,
            0,
            "toys",
            at("2024-03-03 23:59"),
            at("2024-03-03 23:59"),
        ),
        (
            "cy",
            1,
            1,
            0,
            1,
            2,
            -5,
            "home",
            at("2024-03-04 09:00"),
            at("2024-03-04 09:01"),
        ),
    ],
    shoppers.landing_pages: [
        ("/home", 2, 1, 1, 0.5),
        ("/toys", 1, 1, 1, 1),
        (None, 1, 0, 1, 0),
    ],
    shoppers.customer_value: [("ann", 2, 2, 16, at("11:00"), at("11:00"))],
    revenue.revenue_rollup: [
        ("category", None, "books", 2, 1, 10, 0.5),
        ("category", None, "unknown", 1, 1, 5, 1.0),
        ("month", JANUARY, None, 1, 1, 10, 1.0),
        ("month", FEBRUARY, None, 2, 2, 5, 0.5),
        ("month_category", JANUARY, "books", 1, 1, 10, 1.0),
        ("month_category", FEBRUARY, "books", 1, 1, 0, 0.0),
        ("month_category", FEBRUARY, "unknown", 1, 1, 5, 1.0),
        ("total", None, None, 3, 2, 15, 2 / 3),
    ],
    merchandising.top_products: [
        ("books", 1, "p1", 1, 1, 1, 1, 10),
        ("home", 1, "p3", 0, 0, 1, 1, -5),
        ("toys", 1, "p2", 1, 0, 1, 1, 25.5),
    ],
    merchandising.catalog_gaps: [
        ("p3", 1, 1, at("2024-03-04 09:00"), "negative_price"),
        ("p404", 1, 0, at("2024-03-04 09:01"), "unlisted"),
    ],
    merchandising.catalog_changes: [
        (FIRST_UPLOAD, "p2", "changed", "toys", "games", 25.5, 25.5),
        (FIRST_UPLOAD, "p3", "removed", "home", None, -5, None),
        (SECOND_UPLOAD, "p1", "changed", "books", "books", 10, 11),
        (SECOND_UPLOAD, "p3", "added", None, None, None, 5),
    ],
    audits.stale_session_audit: [
        (
            "ann-3",
            "ann",
            "toys",
            1,
            25.5,
            at("2024-03-04 00:00"),
            at("2024-03-04 00:00"),
        )
    ],
    audits.ingest_latency: [
        (FRIDAY, 2, 0, 0, 0, 0, 15),
        (SATURDAY, 1, 0, 1, 1, 1, 86_401),
        (MONDAY, 4, 1, 1, 0, 0, 60),
    ],
    audits.revenue_reconciliation: [
        (FRIDAY, "books", 1, 10, 2, 20, 4, -6),
        (MONDAY, "home", 1, -5, 0, 0, 0, -5),
        (MONDAY, "toys", 1, 25.5, 0, 0, 0, 25.5),
    ],
    orders.order_versions: [
        (1, 1, "placed", 10, None, at("11:00"), at("14:00"), False),
        (1, 2, "shipped", 10, None, at("14:00"), at("15:00"), False),
        (1, 3, "credited", 10, 4, at("15:00"), None, True),
        (2, 4, "paid", 10, None, at("12:00"), None, True),
        (3, 5, "placed", 10, None, at("11:00"), at("13:00"), False),
        (4, 7, "cancelled", 10, None, at("11:00"), None, True),
    ],
    orders.order_outcomes: [(FRIDAY, 3, 1, 1, 1, 4, 3.0)],
    orders.order_feed_health: [(FRIDAY, 7, 1, 1, 1, 7200)],
}


@pytest.fixture(scope="module")
def small_extract(tmp_path_factory):
    return shop.write(TABLES, tmp_path_factory.mktemp("small"))


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_report_matches_expected_rows(spark, small_extract, plan):
    assert values(plan(spark, small_extract)) == EXPECTED[plan]


def test_shorter_gap_splits_long_session(spark, small_extract):
    sweep_df = shoppers.session_gap_sweep(spark, small_extract).filter(
        "gap_minutes IN (15, 30)"
    )
    assert values(sweep_df) == [
        (15, 6, 5, 3, 7 / 6, 10, 60),
        (30, 4, 2, 3, 7 / 4, 765, 3000),
    ]

"""Generators for a small extract consisting mostly of edge cases.

All data is synthetic, including the PII and the malformed records. One hot-key user accounts for
a third of the clicks, and click gaps and arrival delays fall on and around every threshold.
"""

import json
import random
from datetime import timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq

from footfall import schemas
from tests.support.rows import make_arrow_table, at

SCHEMAS = {
    "click_events": schemas.RECEIVED_CLICK,
    "click_records": schemas.STREAM_RECORD,
    "products": schemas.PRODUCT_FILE,
    "catalog_uploads": schemas.CATALOG_UPLOAD,
    "legacy_sessions": schemas.SESSION,
    "order_changes": schemas.ORDER_CHANGE,
    "user_accounts": schemas.ACCOUNT,
}

HOT_KEY_USER = "u1"
USERS = [*(f"u{i}" for i in range(2, 26)), "U2", "u2 ", "u2-1", "", "ü7", "😀", "￿"]
CATEGORIES = [
    "books",
    "books",
    "toys",
    "home",
    "Books",
    "books ",
    "",
    "unknown",
    "émail",
    None,
]
PRICES = [10, 25.5, 19.99, 7, 0, -5, 0.004, 0.005, 2.675, 1e8, float("nan"), None]
PLACEHOLDER_PRICE = 99_999_999.99
PRODUCT_IDS = [f"p{i}" for i in range(1, 25)]
EVENT_TYPES = [
    *["view"] * 6,
    *["add_to_cart"] * 4,
    *["purchase"] * 4,
    "VIEW",
    "search",
    "",
    None,
]
QUERY_STRINGS = [
    *[""] * 8,
    "?utm_campaign=spring",
    "?utm_campaign=Spring",
    "?slot=top&utm_campaign=mail#top",
    "?utm_campaign=a%20b&utm_campaign=spring",
    "?utm_campaign=été",
    "?utm_campaign=&utm_campaign=mail",
    "?xutm_campaign=none",
    '?q="quoted"\\ \t\n 😀',
]
CLICK_GAPS_SECONDS = [
    0,
    0,
    1e-6,
    0.4,
    5,
    15,
    59.9,
    300,
    300.5,
    600,
    900,
    1799.999,
    1800,
    1800.0005,
    1801,
    3601,
]
ARRIVAL_DELAYS_SECONDS = [
    *[1] * 12,
    -30,
    0,
    15,
    16,
    3600,
    3600.001,
    86400 * 12,
    86400 * 30,
    86400 * 31,
]

_EVENT_TIME_JSON = '"event_time": "2025-03-09T10:00:00Z"'
MALFORMED_PAYLOADS = [
    "",
    "   ",
    "null",
    "17",
    "{}",
    f'[{{"user_id": "u3", {_EVENT_TIME_JSON}}}]',
    f'{{"user_id": "u3", {_EVENT_TIME_JSON}',
    f'{{"user_id": "u3", {_EVENT_TIME_JSON}}} junk',
    f'{{"user_id": "u3", {_EVENT_TIME_JSON}}}{{"user_id": "u4", {_EVENT_TIME_JSON}}}',
    f'{{"user_id": "u3", {_EVENT_TIME_JSON}}},{{"user_id": "u4", {_EVENT_TIME_JSON}}}',
    f'{{"user_id": "u3",\n{_EVENT_TIME_JSON}}}',
    f'{{"user_id": "u3", {_EVENT_TIME_JSON}}}\r',
    f"{{'user_id': 'u3', {_EVENT_TIME_JSON}}}",
    f'{{"userId": "u3", {_EVENT_TIME_JSON}}}',
    f'{{"user_id": null, {_EVENT_TIME_JSON}}}',
    f'{{"user": {{"user_id": "u3"}}, {_EVENT_TIME_JSON}}}',
    '{"user_id": "u3"}',
    '{"user_id": "u3", "event_time": 1741514400}',
    '{"user_id": "u3", "event_time": "2025-02-30T10:00:00Z"}',
    '{"user_id": "u3", "event_time": "2025-03-09T24:00:00Z"}',
    '{"user_id": "u3", "event_time": "2025-03-09"}',
    '{"user_id": "u3", "event_time": "2025-03-09T10:00:00.1234567Z"}',
    '{"user_id": "u3", "event_time": " 2025-03-09T10:00:00Z"}',
]
EDGE_CASE_PAYLOADS = [
    f' {{"user_id": 17, "product_id": true, {_EVENT_TIME_JSON}}} ',
    f'{{"user_id": "u3", "user_id": "u4", {_EVENT_TIME_JSON}}}',
    f'{{"user_id": "\\u00757", "url": "\\"a\\\\", {_EVENT_TIME_JSON}, "tags": [1, "]"], "geo": {{"a": 1}}}}',
    f'{{{_EVENT_TIME_JSON}, "user_id": "", "price": 1.5, "price": "1.5", "": false}}',
]


def write(tables, output_dir) -> str:
    """Write an extract as Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables():
    rng = random.Random(7)
    web_clicks = _generate_clicks(rng, visits=170)
    upload_times = [
        at("2025-03-18 09:30"),
        at("2025-04-03 00:00"),
        at("2025-04-03 16:00"),
    ]
    return {
        "click_events": web_clicks,
        "click_records": _generate_stream_records(
            rng, _generate_clicks(rng, visits=70)
        ),
        "products": _generate_products(rng),
        "catalog_uploads": [
            (*row, uploaded_at)
            for uploaded_at in upload_times
            for row in _generate_products(rng)
        ],
        "legacy_sessions": _generate_legacy_sessions(rng),
        "order_changes": _generate_order_changes(rng, web_clicks),
        "user_accounts": _generate_accounts(rng),
    }


def _generate_products(rng):
    product_ids = rng.sample(PRODUCT_IDS, 21)
    return [
        *[
            (product_id, rng.choice(CATEGORIES), rng.choice(PRICES))
            for product_id in product_ids
        ],
        ("placeholder", "home", PLACEHOLDER_PRICE),
    ]


def _generate_clicks(rng, visits):
    def generate_visit(user_id, event_time, num_clicks, arrival_time=None):
        product_ids = rng.sample(
            [*PRODUCT_IDS, "P1", "", None], 3 if num_clicks < 20 else 27
        )
        for _ in range(num_clicks):
            event_time += timedelta(
                seconds=rng.choice(
                    CLICK_GAPS_SECONDS[:9] if num_clicks > 20 else CLICK_GAPS_SECONDS
                )
            )
            url = rng.choice([None, "", *["/item" + query for query in QUERY_STRINGS]])
            received_at = (arrival_time or event_time) + timedelta(
                seconds=rng.choice(ARRIVAL_DELAYS_SECONDS)
            )
            yield user_id, rng.choice(EVENT_TYPES), rng.choice(
                product_ids
            ), url, event_time, received_at

    rows = []
    for _ in range(visits):
        day = at("2025-03-01 00:00") + timedelta(days=rng.randrange(61))
        start = day + timedelta(
            seconds=rng.choice([0, 36_000.25, 57_600, 85_500.999999])
        )
        rows += generate_visit(rng.choice([*USERS, None]), start, rng.randint(1, 9))
    for start in (
        "2025-03-14 22:00",
        "2025-03-20 22:30",
        "2025-04-04 23:00",
        "2025-04-16 23:00",
    ):
        rows += generate_visit(HOT_KEY_USER, at(start), visits * 3 // 4)
    rows += generate_visit(
        "u5", at("2001-01-01 00:00"), 3, arrival_time=at("2025-03-25 12:00")
    )
    for clock_reset_time in (at("1970-01-01 00:00"), at("1969-12-31 21:59:59")):
        for event_type, product_id in (
            ("view", "p1"),
            ("add_to_cart", "p1"),
            ("purchase", "p2"),
        ):
            rows.append(
                (
                    "u7",
                    event_type,
                    product_id,
                    "/?utm_campaign=mail",
                    clock_reset_time,
                    at("2025-03-05 12:00"),
                )
            )
    rows += [("u6", "view", "p1", "/no-time", None, at("2025-04-01 00:00"))] * 2

    burst_time = at("2025-04-11 00:00")
    rows += [
        ("u9", "purchase", "placeholder", "/test-run", burst_time, burst_time)
    ] * 101
    for *click, received_at in rng.sample(rows, visits // 3):
        rows.append((*click, received_at + timedelta(days=rng.choice([0, 0, 9, 25]))))
    rng.shuffle(rows)
    return rows


def _generate_stream_records(rng, clicks):
    def format_timestamp(ts):
        tz = timezone(timedelta(minutes=rng.choice([0, 0, 120, -330])))
        iso_string = ts.astimezone(tz).isoformat(rng.choice("T "))
        return iso_string.replace("+00:00", rng.choice(["+00:00", "Z", ""]))

    records = [
        (
            json.dumps(
                dict(
                    zip(
                        schemas.CLICK.names,
                        [*fields, event_time and format_timestamp(event_time)],
                    )
                )
            ),
            received_at,
        )
        for *fields, event_time, received_at in clicks
    ]
    for payload in [*MALFORMED_PAYLOADS, *EDGE_CASE_PAYLOADS] * 2:
        records.append((payload, rng.choice(clicks)[-1]))
    rng.shuffle(records)
    return [
        (sequence_number, "anonymous", *record)
        for sequence_number, record in enumerate(records)
    ]


def _generate_legacy_sessions(rng):
    rows = []
    for i in range(300):
        user_id = rng.choice([*USERS[:8], *[HOT_KEY_USER] * 4, "", None])
        start = at("2025-01-29 23:59:59.5") + timedelta(hours=rng.randrange(100))
        end = start + timedelta(seconds=rng.choice([-5, 0, 0.7, 60, 4000]))
        revenue = rng.choice(
            ["0", "0", "10", "10", "25.50", "-5", "9999999999.99", None]
        )
        rows.append(
            (
                None if i % 37 == 0 else f"{user_id}-{rng.randint(1, 30)}",
                user_id,
                rng.choice(CATEGORIES),
                rng.choice([1, 1, 2, 7, 40, 0, -1, None]),
                revenue and Decimal(revenue),
                None if i % 23 == 0 else start,
                None if i % 29 == 0 else end,
            )
        )
    duplicate_row = ("u4-99", "u4", "doubled", 1, Decimal(5), start, end)
    return [
        *rows,
        *rows[:20],
        duplicate_row,
        duplicate_row,
        ("u4-98", "u4", "no revenue", 1, None, start, end),
    ]


def _generate_order_changes(rng, clicks):
    purchases = [click for click in clicks if click[1] == "purchase" and click[4]]
    rows = []
    for order_id, (user_id, _, product_id, _, event_time, _) in enumerate(
        rng.sample(purchases, 140)
    ):
        ordered_at = event_time + timedelta(
            seconds=rng.choice([-1, 0, 40, 600, 600.000001, 1800, 1801])
        )
        changed_at = max(ordered_at, at("2025-03-01 00:00"))
        for change_index in range(150 if order_id == 0 else rng.randint(1, 4)):
            op = rng.choice("IIIIU" if change_index == 0 else "UUUUDI")
            order = {
                "user_id": user_id,
                "product_id": product_id,
                "status": rng.choice(
                    ["placed", "shipped", "cancelled", "Cancelled", None]
                ),
                "amount": rng.choice(
                    [Decimal("10"), Decimal("25.50"), Decimal("0"), None]
                ),
                "refunded": rng.choice([Decimal("2.25"), Decimal("30"), None, None]),
                "ordered_at": None if order_id % 19 == 1 else ordered_at,
            }
            changed_at += timedelta(hours=rng.choice([0, 1, 7]))
            rows.append(
                {
                    "change_seq": len(rows) * 20_011 - 1_000_000,
                    "op": op,
                    "order_id": order_id,
                    "changed_at": changed_at,
                    "landed_at": changed_at + timedelta(days=rng.choice([0, 0, 0, 15])),
                    **({} if op == "D" else order),
                }
            )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _generate_accounts(rng):
    def make_account(user_id, email, phone):
        name = rng.choice(["Ada Example", "Zoë Beispiel", "", None])
        channel = rng.choice(["email", "Email", "search", "", None])
        return (
            user_id,
            name,
            email,
            phone,
            "1 Sample Road\nTown",
            channel,
            at("2024-01-01 00:00"),
        )

    emails = [
        "a@example.com",
        " A@EXAMPLE.COM ",
        "É@example.com",
        "é@example.com",
        "555",
        " ",
    ]
    phones = ["555", *["", None] * 5]
    shopper_accounts = [
        make_account(user_id, rng.choice([*emails, *[None] * 6]), rng.choice(phones))
        for user_id in [HOT_KEY_USER, *USERS[2:]]
    ]
    shuffled_ids = rng.sample(range(40), 40)
    chained_accounts = [
        make_account(f"c{account_id}", f"{i // 2}@example.org", f"555-{(i + 1) // 2}")
        for i, account_id in enumerate(shuffled_ids)
    ]
    return shopper_accounts + chained_accounts

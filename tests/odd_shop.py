"""A small shop dataset made up of edge cases. All people, addresses and text are synthetic.

Values are sampled from small pools, so duplicate ids, tied timestamps and orphaned foreign keys
are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import ACCOUNT_TEXT_COLUMNS

ID_ABOVE_INT32 = 9_000_000_000

TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 6, 15, 12),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 9, 2, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 15),
    datetime(2024, 12, 2),
    datetime(2030, 1, 1),
]
# Offsets exactly at, and just past, the visit timeout, checkout window and return window.
TIME_OFFSETS = [
    boundary + epsilon
    for boundary in (
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=1),
        timedelta(days=30),
    )
    for epsilon in (timedelta(0), timedelta(microseconds=1))
]
PRICES = [
    Decimal(text)
    for text in ("0.00", "0.10", "-5.25", "19.99", "40.00", "9999999999.99")
]
PRODUCT_NAMES = [
    "Velmorik Oak Tray",
    "Velmorik Oak Tray",
    "velmorik oak tray",
    "Tray ",
    "Tray",
    "Ｚ",
    "🧺",
    None,
]
TEXTS = [
    "",
    " ",
    "North",
    " north ",
    "Süd",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "007",
    "#",
    "\\N",
]
FIRST_NAMES = ["Ana", " ANA", "Anna", "Ane", "Äna", "A🙂a", "Aa", "naA", ""]
DATE_TEXTS = [
    "2024-02-29",
    "2024-03-10 02:30:00",
    "2023-12-31 23:59:59",
    "0999-01-01",
    "2023-02-29",
    "0000-01-01",
    "2024-01-05 24:00:00",
    "2024-01-05T10:00:00",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-1-5",
    "2024",
    "",
]
URLS = [
    "/catalog",
    "/Catalog?a=?",
    "/cart",
    "/CART",
    "/shipping",
    "/billing",
    "/thank-you",
    "/home",
    "?x",
]
CHECKOUT_URLS = ["/catalog", "/cart", "/shipping", "/billing", "/thank-you"]


def generate_edge_case_shop(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def make_ids(count: int) -> list[int]:
        return [-3, 0, *range(1, count), ID_ABOVE_INT32]

    timestamps = [base + offset for base in TIMESTAMPS for offset in TIME_OFFSETS]
    order_ids = make_ids(40)
    item_ids = make_ids(120)
    product_ids = make_ids(9)
    user_ids = make_ids(14)
    session_ids = make_ids(25)

    def generate_with_duplicates(count: int, make_row) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        rows += rng.choices(rows, k=count // 5)
        return rng.sample(rows, len(rows))

    def make_account(user_id: int) -> dict:
        return {
            **{column: choice_or_null(TEXTS) for column in ACCOUNT_TEXT_COLUMNS},
            "user_id": user_id,
            "first_name": choice_or_null(FIRST_NAMES),
            "last_name": choice_or_null(["Lind", "lind ", "Lund"]),
            "email": choice_or_null(
                ["", *(f"{c}@shop.example" for c in "abcdefghijklmnopqrstABC")]
            ),
            "billing_postal_code": choice_or_null(["01234", " 01234", "99"]),
            "created_at": choice_or_null(timestamps),
        }

    accounts = {
        user_id: make_account(user_id) for user_id in [*user_ids, *range(100, 130)]
    }

    def make_user_update(update_id: int) -> dict:
        user_id = rng.choice([1, 1, 1, *user_ids])
        payload = rng.choice(
            [
                {"user_id": user_id},
                accounts[user_id],
                accounts[user_id],
                make_account(user_id),
            ]
        )
        is_deleted = rng.choice([1, 2]) if len(payload) == 1 else 0
        return {
            "update_id": update_id,
            "updated_at": rng.choice(timestamps[32:56]),
            "is_deleted": is_deleted,
            **payload,
        }

    def make_pageview(
        session_id: int | None, created_at: datetime | None, url: str | None
    ) -> dict:
        return {
            "website_pageview_id": rng.randrange(60),
            "created_at": created_at,
            "website_session_id": session_id,
            "pageview_url": url,
        }

    checkout_pageviews = [
        make_pageview(session_id, start + rng.choice(TIME_OFFSETS[:6]) * step, url)
        for session_id in range(200, 230)
        for start in [rng.choice(TIMESTAMPS)]
        for step, url in enumerate(CHECKOUT_URLS[: rng.randint(2, 7)])
    ]
    december_orders = [
        {"order_id": order_id, "created_at": datetime(2024, 12, day), "user_id": 1}
        for order_id, day in [(1, 1), (2, 31), (3, 31)]
    ]
    anonymous_sessions = [
        {
            "website_session_id": session_id,
            "created_at": choice_or_null(timestamps[56:]),
            "device_type": choice_or_null(["tv"]),
        }
        for session_id in range(200, 210)
    ]
    updates = [make_user_update(update_id) for update_id in rng.sample(range(1000), 70)]
    return {
        "products": [
            {
                "product_id": product_id,
                "created_at": choice_or_null(timestamps),
                "product_name": name,
                "description": choice_or_null(TEXTS),
            }
            for product_id, name in zip(
                rng.sample(product_ids, len(PRODUCT_NAMES)), PRODUCT_NAMES
            )
        ],
        "shop_users": [
            row for user_id, row in accounts.items() if user_id not in (2, 3)
        ],
        "user_updates": updates + rng.choices(updates, k=10),
        "employees": [{"employee_id": 1, "hire_date": date(2020, 2, 29)}],
        "shop_orders": december_orders
        + generate_with_duplicates(
            60,
            lambda: {
                "order_id": rng.choice(order_ids),
                "created_at": choice_or_null(timestamps),
                "website_session_id": choice_or_null(session_ids),
                "user_id": choice_or_null([1, 1, 1, *user_ids]),
                "primary_product_id": choice_or_null(product_ids),
                "items_purchased": choice_or_null(range(6)),
                "price_usd": choice_or_null(PRICES),
                "cogs_usd": choice_or_null(PRICES),
            },
        ),
        "order_items": generate_with_duplicates(
            200,
            lambda: {
                "order_item_id": choice_or_null(item_ids),
                "created_at": choice_or_null(timestamps),
                "order_id": choice_or_null(order_ids),
                "product_id": choice_or_null(product_ids),
                "is_primary_item": choice_or_null([0, 0, 1, 2, -1]),
                "price_usd": choice_or_null(PRICES),
                "cogs_usd": choice_or_null(PRICES),
            },
        ),
        "order_item_refunds": generate_with_duplicates(
            200,
            lambda: {
                "order_item_refund_id": rng.randrange(150),
                "created_at": choice_or_null(timestamps),
                "order_item_id": choice_or_null(item_ids),
                "order_id": choice_or_null(order_ids),
                "refund_amount_usd": choice_or_null(PRICES),
            },
        ),
        "website_sessions": anonymous_sessions
        + generate_with_duplicates(
            150,
            lambda: {
                "website_session_id": rng.choice(session_ids),
                "created_at": choice_or_null(timestamps),
                "user_id": choice_or_null([1, 1, 1, *user_ids]),
                "is_repeat_session": choice_or_null([0, 1]),
                "utm_source": choice_or_null(
                    ["", " ", "Search", " search", "mail", "Direct"]
                ),
                "utm_campaign": choice_or_null(TEXTS),
                "device_type": choice_or_null(["mobile", "Mobile"]),
            },
        ),
        "website_pageviews": checkout_pageviews
        + generate_with_duplicates(
            300,
            lambda: make_pageview(
                choice_or_null([1] * 12 + session_ids),
                choice_or_null(timestamps[40:64]),
                choice_or_null(URLS),
            ),
        ),
        "wholesale_orders": generate_with_duplicates(
            40,
            lambda: {
                "order_id": rng.choice(order_ids),
                "customer_id": choice_or_null(user_ids),
                "order_date": choice_or_null(DATE_TEXTS + DATE_TEXTS[:3] * 2),
                "status": choice_or_null(
                    ["completed", "shipped", "cancelled", "Cancelled", " cancelled"]
                ),
            },
        ),
        "wholesale_order_items": generate_with_duplicates(
            100,
            lambda: {
                "order_item_id": choice_or_null(item_ids),
                "order_id": choice_or_null(order_ids),
                "product_id": choice_or_null(product_ids),
                "quantity": choice_or_null([0, 1, -2, 500]),
                "price_usd": choice_or_null(PRICES),
            },
        ),
    }

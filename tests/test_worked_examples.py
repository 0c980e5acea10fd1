"""Report tests on tiny datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_records
from tillroll.jobs.star import fct_orders
from tillroll.reports.baskets import cross_sell_pairs, frequent_product_sets
from tillroll.reports.browsing import page_purchase_probability
from tillroll.reports.periods import late_line_restatements, sales_rollup
from tillroll.streaming.matching import stream_refund_matching

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
SHOP_TABLES = {
    "shop_orders": make_records(
        "order_id user_id created_at",
        (1, 7, "2024-01-10"),
        (2, 7, "2024-02-10"),
        (3, 8, "2024-02-20"),
        (4, None, "2024-02-25"),
    ),
    "products": make_records("product_id product_name", (1, "Alpha"), (2, "Beta")),
    "order_items": make_records(
        "order_item_id order_id product_id is_primary_item price_usd cogs_usd created_at",
        (1, 1, 1, 1, "10.00", "4.00", "2024-01-10"),
        (2, 1, 2, 0, "5.00", None, "2024-03-01"),
        (3, 2, 1, 1, "10.00", "4.00", "2024-02-10"),
        (4, 2, 2, 0, "6.00", "1.00", "2024-02-10"),
        (5, 3, 1, 1, "9.00", "4.00", "2024-02-20"),
        (6, 3, 2, 0, "1.00", "1.00", "2024-02-20"),
        (7, 4, 1, 1, "2.00", "1.00", "2024-02-25"),
    ),
    "order_item_refunds": make_records(
        "order_item_refund_id order_item_id order_id refund_amount_usd created_at",
        (1, 1, 99, "3.00", "2024-02-09 00:00:00"),
        (2, 1, 1, "2.00", "2024-02-09 00:00:01"),
        (3, 2, 1, None, "2024-02-29"),
        (4, 99, 1, "50.00", "2024-01-11"),
    ),
}


@pytest.fixture
def shop(shop_with):
    return shop_with(**SHOP_TABLES)


def test_order_profit_subtracts_cost_and_refunds_and_ignores_duplicates(
    spark, shop_with
):
    duplicated_shop = shop_with(
        **{name: rows * 2 for name, rows in SHOP_TABLES.items()}
    )
    first_order = min(fct_orders(spark, duplicated_shop).collect())
    assert first_order == (1, 7, None, date(2024, 1, 10), 2, 2, 15, 4, 5, 2, 6)


def test_rollup_counts_distinct_orders_and_customers_per_level(spark, shop):
    rows = {row[:3]: row[3:7] for row in sales_rollup(spark, shop).collect()}
    assert rows["month_product", FEBRUARY, "Alpha"] == (21, 3, 3, 2)
    assert rows["month", FEBRUARY, None] == (28, 5, 3, 2)
    assert rows["product", None, "Beta"] == (12, 3, 3, 2)
    assert rows["total", None, None] == rows["year", JANUARY, None] == (43, 7, 4, 2)


def test_late_arriving_line_restates_order_month(spark, shop):
    assert sorted(late_line_restatements(spark, shop).collect()) == [
        (JANUARY, JANUARY, 1, 10, 10, False),
        (JANUARY, MARCH, 1, 5, 15, True),
        (FEBRUARY, FEBRUARY, 5, 28, 28, False),
    ]


def test_basket_reports_find_add_on_in_three_of_four_orders(spark, shop):
    assert cross_sell_pairs(spark, shop).collect() == [(1, 2, 3, 4, 0.75)]
    assert frequent_product_sets(spark, shop).collect() == [
        (1, 2, None, None, 2, 3, 0.75, 1.0)
    ]


def test_refund_matches_within_inclusive_30_day_window_after_sale(spark, shop):
    [pair] = stream_refund_matching(spark, shop).collect()
    assert (pair.order_item_refund_id, pair.refund_amount_usd) == (1, Decimal("3.00"))


def test_computes_purchase_probability_per_page(spark, shop_with):
    sessions = [
        ["/", "/Cart?x=1", "/thank-you", "/"],
        ["/", "/", "/cart"],
        ["/", "/help"],
    ]
    views = [
        (n, "2024-01-01", *v)
        for n, urls in enumerate(sessions)
        for v in enumerate(urls)
    ]
    columns = "website_session_id created_at website_pageview_id pageview_url"
    result_df = page_purchase_probability(
        spark, shop_with(website_pageviews=make_records(columns, *views))
    )
    assert {row.page: row[1:] for row in result_df.collect()} == {
        "/": (4, pytest.approx(1 / 3)),
        "/cart": (2, 0.5),
        "/help": (1, 0),
        "/thank-you": (1, 1),
    }

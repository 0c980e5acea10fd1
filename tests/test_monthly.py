"""Test the monthly summary, its column contracts, and the job that publishes it."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import make_records
from tillroll.errors import SchemaDriftError
from tillroll.plans.conformed import CONTRACTS, preview_rows
from tillroll.quality.drift import check_incoming_columns
from tillroll.reports.periods import monthly_sales_by_channel
from tillroll.shop import Shop

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
FIRST_RUN = datetime(2024, 3, 1, 2)
SECOND_RUN = datetime(2024, 4, 1, 2)

SHOP_TABLES = {
    "shop_orders": make_records(
        "order_id user_id created_at",
        (1, 7, "2024-01-31 23:59:59"),
        (2, 7, "2024-01-01 00:00:00"),
        (3, 8, "2024-02-29 12:00:00"),
        (4, 9, "2024-03-05 08:00:00"),
    ),
    "products": make_records(
        "product_id product_name",
        (1, "Alpha"),
        (2, "Alpha"),
        (3, "Beta"),
        (4, "Unsold"),
    ),
    "order_items": make_records(
        "order_id product_id price_usd",
        (1, 1, "10.00"),
        (1, 2, "5.50"),
        (2, 1, "10.00"),
        (3, 3, "0.10"),
        (3, 3, None),
        (99, 1, "7.00"),
        (3, 99, "8.00"),
        (None, 1, "9.00"),
    ),
}
EXPECTED_SUMMARY = [
    (JANUARY, "Alpha", Decimal("25.50"), 2, 12.75, 3),
    (FEBRUARY, "Beta", Decimal("0.10"), 1, 0.10, 2),
]


@pytest.fixture
def shop(spark, shop_with):
    return Shop.open(spark, shop_with(**SHOP_TABLES))


def test_contract_renames_in_place_and_only_defaults_missing_columns(spark):
    orders_df = spark.createDataFrame(
        [(1, "x", 7, "kept")], ["order_id", "created_at", "user_id", "extra"]
    )
    assert CONTRACTS["orders"].apply("orders", orders_df).first().asDict() == {
        "order_id": 1,
        "order_date": "x",
        "customer_id": 7,
        "extra": "kept",
        "status": "completed",
    }
    null_status_df = orders_df.withColumn("status", lit(None).cast("string"))
    assert CONTRACTS["orders"].apply("orders", null_status_df).first().status is None


def test_contract_rejects_rename_to_existing_column(spark):
    orders_df = spark.createDataFrame(
        [(1, "x", 7, 8)], ["order_id", "created_at", "user_id", "customer_id"]
    )
    with pytest.raises(SchemaDriftError, match="ambiguous columns: customer_id"):
        CONTRACTS["orders"].apply("orders", orders_df)


def test_schema_drift_report_shows_status_of_each_column(spark, shop):
    table_names = [
        "orders",
        "order_items",
        "products",
        "wholesale_orders",
        "wholesale_order_items",
    ]
    tables = {shop.physical_name(name): shop.raw(name) for name in table_names}
    tables["order_items"] = tables["order_items"].withColumnRenamed(
        "price_usd", "PRICE_USD"
    )
    report = {
        row[:2]: row[2:] for row in check_incoming_columns(spark, tables).collect()
    }
    assert report["shop_orders", "customer_id"] == ("renamed", True)
    assert report["wholesale_orders", "status"] == ("present", True)
    assert report["order_items", "quantity"] == ("defaulted", False)
    assert report["order_items", "price_usd"] == ("missing", False)


def test_preview_returns_one_conformed_order_item(spark, shop):
    [row] = preview_rows(spark, shop).collect()
    assert row.quantity == 1
    assert (row.order_id, row.product_id) in {
        (r["order_id"], r["product_id"]) for r in SHOP_TABLES["order_items"]
    }

"""Staging models: rename and cast source columns to the warehouse schema, keeping every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.shop import Location, Shop

_CREATED_AT = "CAST(created_at AS TIMESTAMP_NTZ) AS created_at"

# Each model is a SQL select list, so it can back both a DataFrame and a catalog view.
_COLUMNS = {
    "orders": (
        "order_id",
        _CREATED_AT,
        "website_session_id",
        "user_id AS customer_id",
        "primary_product_id",
        "items_purchased",
        "price_usd AS order_total_usd",
        "cogs_usd AS order_cogs_usd",
    ),
    "order_items": (
        "order_item_id",
        _CREATED_AT,
        "order_id",
        "product_id",
        "CAST(is_primary_item AS BOOLEAN) AS is_primary_item",
        "price_usd",
        "cogs_usd",
    ),
    "products": (
        "product_id",
        _CREATED_AT,
        "product_name",
        "description AS product_description",
    ),
    "customers": (
        "user_id AS customer_id",
        "first_name",
        "last_name",
        "email",
        "billing_street_address",
        "billing_city",
        "billing_state",
        "billing_postal_code",
        "billing_country",
        "shipping_street_ddress AS shipping_street_address",
        "shipping_city",
        "shipping_state",
        "shipping_postal_code",
        "shipping_country",
        _CREATED_AT,
    ),
}


def stage_orders(orders: DataFrame) -> DataFrame:
    """Stage order headers, renaming their totals to distinguish them from line-level amounts."""
    return orders.selectExpr(*_COLUMNS["orders"])


def stage_order_items(order_items: DataFrame) -> DataFrame:
    """Stage order lines. Any non-zero `is_primary_item` flag is cast to true."""
    return order_items.selectExpr(*_COLUMNS["order_items"])


def stage_products(products: DataFrame) -> DataFrame:
    """Stage the product catalog."""
    return products.selectExpr(*_COLUMNS["products"])


def stage_customers(users: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage customers, fixing the misspelled street column and passing through `keep` columns."""
    return users.selectExpr(*_COLUMNS["customers"], *keep)


STAGING_MODELS = {
    "orders": stage_orders,
    "order_items": stage_order_items,
    "products": stage_products,
    "customers": stage_customers,
}


def staged(shop: Shop, name: str) -> DataFrame:
    """Return the staging model for the source table with the given logical name."""
    return STAGING_MODELS[name](shop.table(name))


def build_staging_query(name: str, table: str) -> str:
    """Return a staging model as a SQL query over a catalog table."""
    return f"SELECT {', '.join(_COLUMNS[name])} FROM {table}"


def create_staging_view(shop: Shop, name: str) -> DataFrame:
    """Register a staging model as the temp view `stg_<name>` and return it as a DataFrame."""
    staged(shop, name).createOrReplaceTempView(f"stg_{name}")
    return shop.spark.table(f"stg_{name}")


def stg_orders(spark: SparkSession, source: Location) -> DataFrame:
    """Create the `stg_orders` view: order headers with warehouse column names."""
    return create_staging_view(Shop.open(spark, source), "orders")


def stg_order_items(spark: SparkSession, source: Location) -> DataFrame:
    """Create the `stg_order_items` view: order lines with a boolean primary-item flag."""
    return create_staging_view(Shop.open(spark, source), "order_items")


def stg_products(spark: SparkSession, source: Location) -> DataFrame:
    """Create the `stg_products` view: the product catalog."""
    return create_staging_view(Shop.open(spark, source), "products")


def stg_customers(spark: SparkSession, source: Location) -> DataFrame:
    """Create the `stg_customers` view: the customer master data."""
    return create_staging_view(Shop.open(spark, source), "customers")

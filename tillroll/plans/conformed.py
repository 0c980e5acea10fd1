"""The conformed schema that every sales channel is mapped to before aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.functions.dates import coerce_to_date
from tillroll.functions.money import AMOUNT_TYPE, PRICE_TYPE
from tillroll.operators.conform import ColumnContract, ColumnDefault
from tillroll.operators.frames import union_all
from tillroll.shop import Location, Shop

# Column contracts for the summary's three inputs: required columns, source column renames, and
# default values for columns missing from a source.
CONTRACTS = {
    "orders": ColumnContract(
        required=("order_id", "customer_id", "order_date", "status"),
        renames={"user_id": "customer_id", "created_at": "order_date"},
        defaults={"status": ColumnDefault("completed", "string")},
    ),
    "order_items": ColumnContract(
        required=("order_item_id", "order_id", "product_id", "quantity", "price_usd"),
        defaults={"quantity": ColumnDefault(1, "int")},
    ),
    "products": ColumnContract(
        required=("product_id", "product_name", "category_id"),
        defaults={"category_id": ColumnDefault(None, "int")},
    ),
}

# Maps each conformed table to its logical source table, per sales channel.
CHANNELS = {
    "shop": {"orders": "orders", "order_items": "order_items", "products": "products"},
    "wholesale": {
        "orders": "wholesale_orders",
        "order_items": "wholesale_order_items",
        "products": "products",
    },
}


def conform_table(shop: Shop, table_name: str, channel: str = "shop") -> DataFrame:
    """Apply the column contract to a channel's orders, order_items or products table."""
    source_table = CHANNELS[channel][table_name]
    return CONTRACTS[table_name].apply(
        shop.physical_name(source_table), shop.raw(source_table)
    )


def conform_tables(shop: Shop, channel: str = "shop") -> dict[str, DataFrame]:
    """Return all three conformed tables of a channel, keyed by table name."""
    return {
        table_name: conform_table(shop, table_name, channel) for table_name in CONTRACTS
    }


def conform_orders(spark: SparkSession, source: Location) -> DataFrame:
    """Union the conformed order headers of all channels, flagging unparseable dates as `bad_date`."""
    shop = Shop.open(spark, source)

    def conform_channel_orders(channel: str) -> DataFrame:
        orders_df = conform_table(shop, "orders", channel)
        parsed_date = coerce_to_date(orders_df, "order_date")
        return orders_df.select(
            lit(channel).alias("source"),
            "order_id",
            "customer_id",
            parsed_date.alias("order_date"),
            "status",
            (col("order_date").isNotNull() & parsed_date.isNull()).alias("bad_date"),
        )

    return union_all(map(conform_channel_orders, CHANNELS))


def conform_order_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Union the conformed order lines of all channels, adding each line's exact total."""
    shop = Shop.open(spark, source)

    def conform_channel_lines(channel: str) -> DataFrame:
        price = col("price_usd").cast(PRICE_TYPE)
        return conform_table(shop, "order_items", channel).select(
            lit(channel).alias("source"),
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            price.alias("price_usd"),
            (col("quantity") * price).cast(AMOUNT_TYPE).alias("line_total_usd"),
        )

    return union_all(map(conform_channel_lines, CHANNELS))


def preview_rows(spark: SparkSession, source: Location, rows: int = 1) -> DataFrame:
    """Return up to `rows` arbitrary conformed order lines as a post-load smoke test."""
    lines_df = conform_table(Shop.open(spark, source), "order_items")
    return lines_df.select(*CONTRACTS["order_items"].required).limit(rows)

"""The order fact table: one row per order with its item counts, revenue, refunds and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from tillroll.functions.dates import timestamp_to_date
from tillroll.functions.money import to_dollars_or_zero, to_cents
from tillroll.operators.latest import get_latest_rows
from tillroll.shop import Shop


def order_fact(shop: Shop) -> DataFrame:
    """Return one row per order, using the latest record of each header, line and refund.

    Refunds are attributed by `order_item_id`, regardless of their own `order_id`. Refunds are
    aggregated per line and lines per order before joining, so every join is one-to-one and unskewed.
    """

    def read_deduplicated(table_name: str, key: str) -> DataFrame:
        return get_latest_rows(
            shop.table(table_name).dropna(subset=[key]), [key], ["created_at"]
        )

    refunds_by_line = read_deduplicated(
        "order_item_refunds", "order_item_refund_id"
    ).groupBy("order_item_id")
    refunds_by_line = refunds_by_line.agg(
        zeroifnull(F.sum(to_cents("refund_amount_usd"))).alias("refunded")
    )
    lines_df = read_deduplicated("order_items", "order_item_id").join(
        refunds_by_line, "order_item_id", "left"
    )
    order_totals_df = lines_df.groupBy("order_id").agg(
        count("*").alias("items_sold"),
        count_distinct("product_id").alias("product_count"),
        F.sum(to_cents("price_usd")).alias("revenue"),
        F.sum(to_cents("cogs_usd")).alias("cogs"),
        F.sum("refunded").alias("refunded"),
        count("refunded").alias("items_refunded"),
    )
    orders_df = read_deduplicated("orders", "order_id").join(
        order_totals_df, "order_id", "left"
    )
    return orders_df.fillna(0, order_totals_df.columns[1:]).select(
        "order_id",
        col("user_id").alias("customer_id"),
        "website_session_id",
        timestamp_to_date("created_at").alias("order_date"),
        "items_sold",
        "product_count",
        *(
            to_dollars_or_zero(name).alias(name)
            for name in ("revenue", "cogs", "refunded")
        ),
        "items_refunded",
        to_dollars_or_zero(col("revenue") - col("cogs") - col("refunded")).alias(
            "net_profit"
        ),
    )

"""Regional sales reports, by customer master address or by address as of the order time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when, year

from tillroll.functions.money import to_cents, safe_divide, total
from tillroll.functions.text import normalize_text
from tillroll.operators.frames import union_all
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import find_hot_keys, salted_join
from tillroll.plans.accounts import account_states
from tillroll.plans.sales import dated_headers, aggregate_sales
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop


def sales_by_region(spark: SparkSession, source: Location) -> DataFrame:
    """Return revenue, order and customer counts by year and customer master shipping region."""
    shop = Shop.open(spark, source)
    regions_df = staged(shop, "customers").select("customer_id", *_normalize_region())
    headers_df = dated_headers(shop).select("order_id", "customer_id", "year")
    sales_df = aggregate_sales(headers_df, staged(shop, "order_items")).drop(
        "items_sold"
    )
    return (
        salted_join(
            sales_df,
            regions_df,
            "customer_id",
            "left",
            hot=find_hot_keys(headers_df, "customer_id"),
        )
        .groupBy("year", "country", "state")
        .agg(
            total("revenue_cents").alias("revenue"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn("avg_order_value", safe_divide("revenue", "order_count"))
    )


def sales_by_region_as_of(spark: SparkSession, source: Location) -> DataFrame:
    """Return order counts and totals by year and the customer's shipping region at order time.

    This is an as-of join: orders and account states are sorted into one timeline per customer, and
    each order takes the latest preceding state. Deleted or unknown accounts have a null region.
    """
    shop = Shop.open(spark, source)
    is_active = ~col("is_deleted")
    account_states_df = account_states(shop).select(
        "customer_id",
        col("updated_at").alias("at"),
        lit(False).alias("is_order"),
        col("update_id").alias("id"),
        struct(*_normalize_region(is_active)).alias("region"),
    )
    orders_df = dated_headers(shop).select(
        "customer_id",
        col("created_at").alias("at"),
        lit(True).alias("is_order"),
        col("order_id").alias("id"),
        "order_total_usd",
    )
    sort_cols = ["at", "is_order", "id"]
    timeline = OrderedGroups.of(
        union_all([account_states_df, orders_df]),
        key="customer_id",
        order=sort_cols,
        collapse=lambda df: df.groupBy("customer_id", *sort_cols, "region").agg(
            F.sum(to_cents("order_total_usd")).alias("revenue_cents")
        ),
    )
    return (
        timeline.with_previous("home", col("region"))
        .rows()
        .where("is_order")
        .groupBy(year("at").alias("year"), "home.country", "home.state")
        .agg(
            count_distinct("id").alias("order_count"),
            total("revenue_cents").alias("revenue"),
        )
    )


def _normalize_region(condition: Column | None = None) -> list[Column]:
    """Return the shipping country and state, normalized so that spelling variants match."""
    condition = lit(True) if condition is None else condition
    return [
        when(condition, normalize_text(f"shipping_{field}")).alias(field)
        for field in ("country", "state")
    ]

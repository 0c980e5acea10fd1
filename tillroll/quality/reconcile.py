"""Reconciliation reports that explain discrepancies between totals that should match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import to_dollars_or_zero, to_cents, total
from tillroll.operators.skew import lookup_join, apply_per_key
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop


def reconcile_summary_to_fact(spark: SparkSession, source: Location) -> DataFrame:
    """Split monthly fact revenue into the amount in the summary and the amounts dropped, by reason.

    The fact table keeps lines with no matching header or product, while the summary drops them.
    """
    shop = Shop.open(spark, source)
    catalog = staged(shop, "products").select(
        "product_id", lit(True).alias("in_catalog")
    )
    lines = lookup_join(
        staged(shop, "order_items"), catalog, "product_id", "left"
    ).select(
        "order_id",
        col("in_catalog").isNotNull().alias("in_catalog"),
        to_cents("price_usd").alias("cents"),
    )
    headers = staged(shop, "orders").select(
        "order_id", truncate_to_month("created_at").alias("month")
    )

    def aggregate_and_join(lines: DataFrame, headers: DataFrame) -> DataFrame:
        line_totals = lines.groupBy("order_id", "in_catalog").agg(
            count("*").alias("lines"), F.sum("cents").alias("cents")
        )
        header_counts = headers.groupBy("order_id", "month").agg(
            count("*").alias("headers")
        )
        return line_totals.join(header_counts, "order_id", "left")

    has_header = col("headers").isNotNull()
    in_catalog = col("in_catalog")
    fan_out = coalesce("headers", lit(1))
    row_count = col("lines") * fan_out
    revenue = col("cents") * fan_out

    def sum_revenue_if(condition: Column) -> Column:
        return total(when(condition, revenue))

    return (
        apply_per_key([lines, headers], "order_id", aggregate_and_join)
        .groupBy("month")
        .agg(
            F.sum(row_count).alias("fact_rows"),
            total(revenue).alias("fact_revenue"),
            F.sum(when(has_header & in_catalog, row_count).otherwise(0)).alias(
                "summary_items"
            ),
            sum_revenue_if(has_header & in_catalog).alias("summary_revenue"),
            sum_revenue_if(~has_header).alias("no_header_revenue"),
            sum_revenue_if(has_header & ~in_catalog).alias("no_product_revenue"),
        )
    )


def reconcile_order_totals(spark: SparkSession, source: Location) -> DataFrame:
    """Return orders whose header does not match their lines, each with its first failed check."""
    shop = Shop.open(spark, source)
    headers = (
        staged(shop, "orders")
        .groupBy("order_id")
        .agg(
            count("*").alias("header_rows"),
            F.max("items_purchased").alias("header_items"),
            F.max("order_total_usd").alias("header_total"),
        )
    )
    lines = (
        staged(shop, "order_items")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_rows"),
            F.sum(to_cents("price_usd")).alias("line_cents"),
        )
    )
    orders = headers.join(lines, "order_id", "full").withColumns(
        {
            "header_rows": zeroifnull("header_rows"),
            "line_rows": zeroifnull("line_rows"),
            "line_total": to_dollars_or_zero("line_cents"),
        }
    )
    mismatch_reason = (
        when(col("header_rows") == 0, "no_header")
        .when(col("header_rows") > 1, "repeated_header")
        .when(col("line_rows") == 0, "no_lines")
        .when(~col("header_items").eqNullSafe(col("line_rows")), "item_count")
        .when(~col("header_total").eqNullSafe(col("line_total")), "total")
    )
    return orders.where(
        col("order_id").isNotNull() & mismatch_reason.isNotNull()
    ).select(
        "order_id",
        mismatch_reason.alias("problem"),
        "header_rows",
        "line_rows",
        "header_items",
        "header_total",
        "line_total",
    )

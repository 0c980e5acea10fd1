"""Product performance reports: margins, growth, best sellers, refunds and launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    lit,
    quarter,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tillroll.functions.dates import month_index
from tillroll.functions.money import (
    to_dollars_or_zero,
    to_cents,
    safe_divide,
    share_of_total,
    total,
)
from tillroll.operators.skew import find_hot_keys_across, lookup_join, salted_join
from tillroll.plans.marts import product_dimension
from tillroll.plans.sales import (
    catalog_lines,
    dated_headers,
    named_lines,
    product_names,
    aggregate_sales,
)
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop


def aggregate_product_months(shop: Shop) -> DataFrame:
    """Sum `revenue_cents` and `items_sold` by month and product name, for named products only."""
    headers_df = dated_headers(shop).select("order_id", "month")
    return (
        aggregate_sales(headers_df, named_lines(shop), by=["product_name"])
        .groupBy("month", "product_name")
        .agg(
            zeroifnull(F.sum("revenue_cents")).alias("revenue_cents"),
            F.sum("items_sold").alias("items_sold"),
        )
    )


def product_margin_by_quarter(spark: SparkSession, source: Location) -> DataFrame:
    """Return revenue, gross profit and margin per product and quarter.

    Profit and margin only include lines with both a price and a cost, since a missing cost would
    overstate profit. `uncosted_items` counts the excluded lines.
    """
    shop = Shop.open(spark, source)
    profit = to_cents("price_usd") - to_cents("cogs_usd")
    sales_df = aggregate_sales(
        dated_headers(shop).select(
            "order_id", "year", quarter("order_date").alias("quarter")
        ),
        staged(shop, "order_items"),
        by=["product_id"],
        profit_cents=profit,
        costed_cents=when(profit.isNotNull(), to_cents("price_usd")),
        uncosted_items=profit.isNull().cast("int"),
    )
    group_cols = ["year", "quarter", "product_id"]
    measures = {
        "items_sold": F.sum("items_sold"),
        "revenue": total("revenue_cents"),
        "uncosted_items": F.sum("uncosted_items"),
        "gross_profit": total("profit_cents"),
        "margin": safe_divide(F.sum("profit_cents"), F.sum("costed_cents")),
    }
    return (
        sales_df.groupBy(*group_cols)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .join(product_names(shop), "product_id", "left")
        .select(*group_cols, "product_name", *measures)
    )


def monthly_sales_growth(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly revenue per product with month-over-month and year-over-year growth."""
    product_window = Window.partitionBy("product_name").orderBy(month_index("month"))
    revenue = col("revenue_cents")
    prev_month_revenue, prev_year_revenue = (
        F.sum(revenue).over(product_window.rangeBetween(-n, -n)) for n in (1, 12)
    )
    return aggregate_product_months(Shop.open(spark, source)).select(
        "month",
        "product_name",
        to_dollars_or_zero(revenue).alias("revenue"),
        to_dollars_or_zero(prev_month_revenue).alias("prev_month_revenue"),
        to_dollars_or_zero(prev_year_revenue).alias("prev_year_revenue"),
        share_of_total(revenue - prev_month_revenue, prev_month_revenue).alias(
            "month_growth"
        ),
        share_of_total(revenue - prev_year_revenue, prev_year_revenue).alias(
            "year_growth"
        ),
    )


def top_products_per_month(
    spark: SparkSession, source: Location, top: int = 5
) -> DataFrame:
    """Return each month's `top` products by revenue, with their share of the monthly total."""
    month_window = Window.partitionBy("month")
    revenue = col("revenue_cents")
    ranked_df = aggregate_product_months(Shop.open(spark, source)).select(
        "month",
        row_number()
        .over(month_window.orderBy(revenue.desc(), "product_name"))
        .alias("revenue_rank"),
        "product_name",
        to_dollars_or_zero(revenue).alias("revenue"),
        "items_sold",
        share_of_total(revenue, F.sum(revenue).over(month_window)).alias(
            "revenue_share"
        ),
    )
    return ranked_df.where(col("revenue_rank") <= top)


def refunds_per_line(shop: Shop) -> DataFrame:
    """Return `refunded_cents` per refunded `order_item_id`, after dropping duplicate rows."""
    grouped_refunds = (
        shop.table("order_item_refunds").distinct().groupBy("order_item_id")
    )
    return grouped_refunds.agg(
        zeroifnull(F.sum(to_cents("refund_amount_usd"))).alias("refunded_cents")
    )


def net_revenue_after_refunds(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly revenue per product net of refunds, attributed to the month of the sale."""
    shop = Shop.open(spark, source)
    headers_df = dated_headers(shop).select("order_id", "month")
    lines_df = (
        catalog_lines(shop)
        .where(col("order_id").isNotNull())
        .select("order_item_id", "order_id", "product_name", "price_usd")
    )
    sales_df = aggregate_sales(
        headers_df,
        salted_join(lines_df, refunds_per_line(shop), "order_item_id", "left"),
        by=["product_name"],
        hot=find_hot_keys_across([headers_df, lines_df], "order_id"),
        refunded_cents=zeroifnull("refunded_cents"),
        items_refunded=col("refunded_cents").isNotNull().cast("int"),
    )
    return sales_df.groupBy("month", "product_name").agg(
        total("revenue_cents").alias("gross_revenue"),
        total("refunded_cents").alias("refunded"),
        total(zeroifnull("revenue_cents") - col("refunded_cents")).alias("net_revenue"),
        F.sum("items_sold").alias("items_sold"),
        F.sum("items_refunded").alias("items_refunded"),
    )


def product_launch_ramp(
    spark: SparkSession, source: Location, periods: int = 6, period_days: int = 30
) -> DataFrame:
    """Return each product's sales in the first periods after launch, zero-filling empty periods."""
    shop = Shop.open(spark, source)
    launches_df = (
        product_dimension(staged(shop, "products"))
        .select("product_id", "product_launch_date")
        .where(col("product_launch_date").isNotNull())
    )
    lines_df = lookup_join(staged(shop, "order_items"), launches_df, "product_id")
    period = (
        floor(datediff("order_date", "product_launch_date") / period_days).cast("int")
        + 1
    )
    sales_df = (
        aggregate_sales(
            dated_headers(shop).select("order_id", "order_date"),
            lines_df,
            by=launches_df.columns,
        )
        .where(period.between(1, periods))
        .groupBy("product_id", period.alias("period"))
        .agg(
            F.sum("items_sold").alias("items_sold"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("period")
    return (
        launches_df.withColumn("period", explode(sequence(lit(1), lit(periods))))
        .join(sales_df, ["product_id", "period"], "left")
        .select(
            "product_id",
            "period",
            "product_launch_date",
            zeroifnull("items_sold").alias("items_sold"),
            to_dollars_or_zero("revenue_cents").alias("revenue"),
            to_dollars_or_zero(F.sum("revenue_cents").over(cumulative_window)).alias(
                "revenue_to_date"
            ),
        )
    )

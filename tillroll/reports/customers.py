"""Customer reports: lifetime value, retention and RFM scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    first,
    lit,
    when,
    zeroifnull,
)

from tillroll.defaults import SCORING_DATE
from tillroll.functions.dates import month_index
from tillroll.functions.money import to_dollars_or_zero, to_cents, safe_divide, total
from tillroll.operators.ranks import quantile_scores
from tillroll.operators.skew import salted_join
from tillroll.plans.marts import customer_dimension
from tillroll.plans.sales import dated_headers, aggregate_sales
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize, materialize_and_count


def customer_lifetime_value(spark: SparkSession, source: Location) -> DataFrame:
    """Compute lifetime orders, revenue and gross profit per customer, including non-buyers."""
    shop = Shop.open(spark, source)
    sales = aggregate_sales(
        _customer_headers(shop).select("order_id", "customer_id", "order_date"),
        staged(shop, "order_items"),
        profit_cents=to_cents("price_usd") - to_cents("cogs_usd"),
    )
    customer_totals = sales.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("order_count"),
        *(
            F.sum(name).alias(name)
            for name in ("items_sold", "revenue_cents", "profit_cents")
        ),
    )
    return (
        customer_dimension(staged(shop, "customers"))
        .join(customer_totals, "customer_id", "left")
        .select(
            "customer_id",
            "customer_since",
            "first_order_date",
            "last_order_date",
            zeroifnull("order_count").alias("order_count"),
            zeroifnull("items_sold").alias("items_sold"),
            to_dollars_or_zero("revenue_cents").alias("revenue"),
            to_dollars_or_zero("profit_cents").alias("gross_profit"),
            safe_divide(to_dollars_or_zero("revenue_cents"), "order_count").alias(
                "avg_order_value"
            ),
        )
    )


def customer_cohort_retention(spark: SparkSession, source: Location) -> DataFrame:
    """Compute monthly active customers and retention for each first-order-month cohort."""
    # collect_set is bounded by the number of calendar months, regardless of a customer's order count.
    customer_months = (
        _customer_headers(Shop.open(spark, source))
        .groupBy("customer_id")
        .agg(F.min("month").alias("cohort_month"), collect_set("month").alias("months"))
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        customer_months.select("cohort_month", explode("months").alias("month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def new_vs_returning_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Break down monthly sales by customer type: new, returning or unknown."""
    shop = Shop.open(spark, source)
    headers = dated_headers(shop).select("order_id", "customer_id", "month")
    sales = materialize(
        aggregate_sales(headers, staged(shop, "order_items")).drop("items_sold")
    )
    first_months = sales.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    customer_type = (
        when(col("customer_id").isNull(), "unknown")
        .when(col("month") == col("first_month"), "new")
        .otherwise("returning")
    )
    return (
        salted_join(sales, first_months, "customer_id", "left")
        .groupBy("month", customer_type.alias("customer_type"))
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("order_id").alias("order_count"),
            total("revenue_cents").alias("revenue"),
        )
        .withColumn("avg_order_value", safe_divide("revenue", "order_count"))
    )


def compute_rfm_metrics(shop: Shop, as_of: date) -> DataFrame:
    """Compute `recency_days`, `order_count` and `revenue` per buyer from sales before `as_of`."""
    headers = _customer_headers(shop).where(col("order_date") < as_of)
    sales = aggregate_sales(
        headers.select("order_id", "customer_id", "order_date"),
        staged(shop, "order_items"),
    )
    return sales.groupBy("customer_id").agg(
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
        count_distinct("order_id").alias("order_count"),
        total("revenue_cents").alias("revenue"),
    )


def customer_rfm_scores(
    spark: SparkSession, source: Location, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score each buyer from 1 (worst quintile) to 5 on recency, frequency and monetary value."""
    buyers, buyer_count = materialize_and_count(
        compute_rfm_metrics(Shop.open(spark, source), as_of)
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("revenue"),
    }
    return buyers.withColumns(quantile_scores(buyers, buyer_count, metrics, levels=5))


def _customer_headers(shop: Shop) -> DataFrame:
    return dated_headers(shop).where(col("customer_id").isNotNull())

"""The star schema: three dimension tables and a fact table with one row per order line."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayname,
    dayofmonth,
    lit,
    month,
    monthname,
    quarter,
    year,
)

from tillroll.defaults import CALENDAR_DAYS, CALENDAR_START
from tillroll.functions.dates import timestamp_to_date, weekday_number
from tillroll.operators.buckets import apply_per_bucket
from tillroll.operators.skew import many_to_many_join

FACT_KEY = "order_item_id"


def customer_dimension(customers_df: DataFrame) -> DataFrame:
    """Return staged customers with their sign-up date. Accounts are neither merged nor versioned."""
    dated_df = customers_df.withColumn("created_at", timestamp_to_date("created_at"))
    return dated_df.withColumnRenamed("created_at", "customer_since")


def product_dimension(products_df: DataFrame) -> DataFrame:
    """Return all staged products, including unsold ones, with their launch date."""
    return products_df.select(
        "product_id",
        "product_name",
        "product_description",
        timestamp_to_date("created_at").alias("product_launch_date"),
    )


def date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, num_days: int = CALENDAR_DAYS
) -> DataFrame:
    """Return one row per day with its calendar attributes. Weekdays are numbered from 0 (Sunday)."""
    day = date_add(lit(start), col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(
        day.alias("date_day"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month_num"),
        monthname(day).alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        weekday_number(day).alias("day_of_week_num"),
        dayname(day).alias("day_of_week_name"),
        weekday_number(day).isin(0, 6).alias("is_weekend"),
    )


def fact_headers(orders_df: DataFrame) -> DataFrame:
    """Select the staged order header columns used by the fact table."""
    return orders_df.select(
        "order_id", "customer_id", timestamp_to_date("created_at").alias("order_date")
    )


def select_fact_columns(joined_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact table's columns from staged order lines joined to their `fact_headers`.

    The shop writes one line per unit, so the quantity is 1 and the line total equals the price.
    """
    return joined_df.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "is_primary_item",
        lit(1).alias("quantity"),
        col("price_usd").alias("unit_price_usd"),
        col("price_usd").cast("decimal(14,2)").alias("line_total_usd"),
        col("cogs_usd").alias("line_cogs_usd"),
        *extra_columns,
    )


def order_line_fact(
    lines_df: DataFrame,
    orders_df: DataFrame,
    *extra_columns: str,
    bucketed: bool = False,
) -> DataFrame:
    """Join each staged line to its header's customer and date, keeping the line's `extra_columns`.

    Lines without a header are kept with a null customer and date. Nothing is deduplicated, so a
    duplicate header duplicates its lines, which the data tests on the fact table's key detect.
    If both tables are `bucketed` identically by order ID, only the rows of hot orders are shuffled.
    """

    def join_colocated(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        return lines_df.join(headers_df, "order_id", "left")

    join_inputs = lines_df.drop("created_at"), fact_headers(orders_df)
    join_salted = partial(many_to_many_join, on="order_id", how="left")
    joined_df = (
        apply_per_bucket(join_inputs, "order_id", join_colocated, join_salted)
        if bucketed
        else join_salted(*join_inputs)
    )
    return select_fact_columns(joined_df, *extra_columns)

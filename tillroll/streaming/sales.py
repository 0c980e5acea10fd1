"""Streaming sales aggregates: monthly by product, and hourly."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillroll.functions.dates import (
    timestamp_to_date,
    truncate_to_hour,
    is_in_dates,
    truncate_to_month,
)
from tillroll.functions.money import to_cents, total
from tillroll.operators.batch_ids import BatchIdFilter
from tillroll.plans.conformed import CONTRACTS, conform_table
from tillroll.plans.summary import SUMMARY_COLUMNS, extended_summary
from tillroll.shop import Location, Shop
from tillroll.sources.layer import Store
from tillroll.streaming.runner import (
    Batch,
    Pace,
    read_stream,
    run_stream,
    run_stateful_stream,
    get_job_layer,
    create_empty_df,
)


def stream_monthly_summary(
    spark: SparkSession, source: Location, store: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the monthly summary as order lines arrive. Order headers and products are static.

    Each micro-batch is added to the stored aggregates. Streaming state holds a running line count
    per order and product name, which shows whether an order was already counted for a product.
    """
    shop = Shop.open(spark, source)
    layer = get_job_layer(Store(spark, store), "monthly_summary")
    orders = conform_table(shop, "orders")
    products = conform_table(shop, "products")
    lines = CONTRACTS["order_items"].apply(
        "order_items", read_stream(shop, "order_items", pace)
    )
    lines = lines.select("order_id", "product_id", "quantity", "price_usd")
    line_counts = (
        lines.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("order_id", "product_name")
        .agg(F.min("product_id").alias("product_id"), count("*").alias("lines"))
    )
    summary_table = layer.table("monthly_sales_summary").create(SUMMARY_COLUMNS)

    def process_batch(batch_id: int, batch: Batch) -> None:
        new_lines = batch["lines"]
        headers = BatchIdFilter(new_lines, "order_id").touched(orders)
        updated_summary = extended_summary(
            summary_table.read(), headers, new_lines, batch["counts"], products
        )
        summary_table.refresh(updated_summary, batch=batch_id)

    run_stateful_stream(
        {"lines": lines, "counts": line_counts}, layer, process_batch, pace, "update"
    )
    return summary_table.read()


def aggregate_hourly_sales(orders: DataFrame) -> DataFrame:
    """Compute header count, order count and revenue per hour, ignoring exact duplicate rows."""
    return (
        orders.distinct()
        .groupBy(truncate_to_hour("created_at").alias("hour_start"))
        .agg(
            (col("hour_start") + timedelta(hours=1)).alias("hour_end"),
            count("*").alias("header_rows"),
            count_distinct("order_id").alias("order_count"),
            total(to_cents("price_usd")).alias("revenue"),
        )
    )


def stream_hourly_sales(
    spark: SparkSession, source: Location, store: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain hourly order counts and revenue from order headers that may contain duplicates.

    A duplicate may arrive at any time, so all headers are retained, partitioned by month. Each
    micro-batch recomputes only the days for which it contains a header.
    """
    shop = Shop.open(spark, source)
    layer = get_job_layer(Store(spark, store), "hourly_sales")

    def add_date_columns(orders: DataFrame) -> DataFrame:
        timestamped_df = orders.where(col("created_at").isNotNull())
        return timestamped_df.withColumns(
            {
                "day": timestamp_to_date("created_at"),
                "month": truncate_to_month("created_at"),
            }
        )

    empty_df = add_date_columns(create_empty_df(shop, "orders"))
    headers_table = layer.table("headers").create(empty_df.schema, "month")
    hourly_table = layer.table("hourly_sales").create(
        aggregate_hourly_sales(empty_df).schema
    )

    def process_batch(batch_id: int, batch: Batch) -> None:
        headers_table.append(add_date_columns(batch["orders"]), batch=batch_id)
        affected_days = [
            day
            for (day,) in headers_table.read(batches=[batch_id])
            .select("day")
            .distinct()
            .collect()
        ]
        affected_headers = headers_table.read(
            headers_table.partitions([batch_id])
        ).where(is_in_dates("day", affected_days))
        existing_df = hourly_table.read().withColumn(
            "day", timestamp_to_date("hour_start")
        )
        unchanged_df = existing_df.where(~is_in_dates("day", affected_days)).drop("day")
        hourly_table.refresh(
            unchanged_df.unionByName(aggregate_hourly_sales(affected_headers)),
            batch=batch_id,
        )

    run_stream(shop, ["orders"], layer, process_batch, pace)
    return hourly_table.read()

"""Sample the source into a small smoke-test dataset that preserves referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillroll.functions.keys import is_sampled
from tillroll.operators.skew import salted_join
from tillroll.shop import Location, Shop
from tillroll.sources.base import Target
from tillroll.sources.layer import Store


def extract_sample(shop: Shop, target: Target, fraction: float, seed: int) -> Shop:
    """Write a sample of customers with all their orders and lines, using the source's names."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        target.load(shop.physical_name(name), df.select(*shop.raw(name).columns))
        return target.read(shop.physical_name(name))

    # Sampling depends only on the id, so the same predicate filters the orders before the join.
    in_sample = is_sampled(col("user_id"), fraction, seed)
    users = write_table("customers", shop.table("customers").where(in_sample))
    candidates = shop.table("orders").where(in_sample)
    orders = write_table(
        "orders",
        salted_join(candidates, users.select("user_id"), "user_id", "left_semi"),
    )
    order_ids = orders.select("order_id").distinct()
    write_table(
        "order_items",
        salted_join(shop.table("order_items"), order_ids, "order_id", "left_semi"),
    )
    return shop.copied_to(target)


def customer_sample_extract(
    spark: SparkSession,
    source: Location,
    store: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a deterministic sample of the shop, and count orders and lines per sampled customer."""
    sample = extract_sample(
        Shop.open(spark, source), Store(spark, store).layer("sample"), fraction, seed
    )
    orders = (
        sample.table("orders")
        .groupBy("user_id", "order_id")
        .agg(count("*").alias("order_rows"))
    )
    lines = (
        sample.table("order_items")
        .groupBy("order_id")
        .agg(count("*").alias("line_rows"))
    )
    per_user = (
        salted_join(orders, lines, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("line_rows").alias("line_rows"),
        )
    )
    return (
        sample.table("customers")
        .join(per_user, "user_id", "left")
        .select(
            col("user_id").alias("customer_id"),
            zeroifnull("order_rows").alias("order_rows"),
            zeroifnull("line_rows").alias("line_rows"),
        )
    )

"""Sales: order lines joined to their headers, the base for nearly every report.

The raw tables have no key constraints. A line counts as one sale per header row with its order id,
so duplicate headers fan out their lines. To avoid producing that fan-out, both sides are
pre-aggregated per order and the line totals are multiplied by the header row count. An order with
millions of lines or duplicate headers then enters the join as a few rows, and all other orders are
shuffled only once, for both the aggregation and the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from tillroll.functions.dates import timestamp_to_date, truncate_to_month
from tillroll.functions.money import to_cents
from tillroll.operators.skew import (
    find_hot_keys,
    lookup_join,
    apply_per_key,
    salted_join,
)
from tillroll.plans.staging import staged
from tillroll.shop import Shop


def sum_per_order(
    headers: DataFrame,
    lines: DataFrame,
    by: Sequence[str] = (),
    hot: Sequence[int] | None = None,
    co_partitioned: bool = False,
    **measures: Column,
) -> DataFrame:
    """Sum `measures` per distinct row of `headers` and per value of the line columns in `by`.

    `headers` must contain only `order_id` and the columns the caller will group by. A sum is null
    if all of its inputs are null. If `lines` is expensive to compute, pass the `hot` order ids of
    the upstream tables of both sides. Set `co_partitioned` to skip the shuffle when both sides are
    already partitioned by order and have no hot keys.
    """

    def sum_lines(lines: DataFrame) -> DataFrame:
        return lines.groupBy("order_id", *by).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def join_orders(
        headers: DataFrame, lines: DataFrame, salted_keys: Sequence[int] = ()
    ) -> DataFrame:
        header_counts = headers.groupBy(*headers.columns).agg(
            count("*").alias("_copies")
        )
        joined = salted_join(
            header_counts,
            sum_lines(lines) if by else lines,
            "order_id",
            hot=salted_keys,
        )
        return joined.withColumns({n: col(n) * col("_copies") for n in measures}).drop(
            "_copies"
        )

    def join_hot_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
        # An order id has few dates, but a placeholder id can be shared by any number of customers.
        if "customer_id" not in headers.columns:
            return join_orders(headers, lines)
        return join_orders(
            headers,
            lines,
            salted_keys=find_hot_keys(headers, "order_id") if by else hot,
        )

    values = lines.select(
        "order_id", *by, *(value.alias(name) for name, value in measures.items())
    )
    headers, values = (
        df.where(col("order_id").isNotNull()) for df in (headers, values)
    )
    if not by:
        # Per-order totals use the same shuffle as the join, so they can always be pre-aggregated.
        values = sum_lines(values)
        hot = find_hot_keys(headers, "order_id") if hot is None else hot
    if co_partitioned:
        return join_orders(headers, values)
    return apply_per_key(
        [headers, values], "order_id", join_orders, join_hot_orders, hot
    )


def aggregate_sales(
    headers: DataFrame,
    lines: DataFrame,
    by: Sequence[str] = (),
    hot: Sequence[int] | None = None,
    **measures: Column,
) -> DataFrame:
    """Apply `sum_per_order` to single-unit lines, including `items_sold` and `revenue_cents`."""
    default_measures = {"items_sold": lit(1), "revenue_cents": to_cents("price_usd")}
    return sum_per_order(headers, lines, by, hot, **default_measures, **measures)


def dated_headers(shop: Shop) -> DataFrame:
    """Return staged headers with a non-null timestamp, adding `order_date`, `month` and `year`."""
    headers = staged(shop, "orders").where(col("created_at").isNotNull())
    return headers.select(
        "*",
        timestamp_to_date("created_at").alias("order_date"),
        truncate_to_month("created_at").alias("month"),
        year("created_at").alias("year"),
    )


def product_names(shop: Shop) -> DataFrame:
    """Return `product_id` and `product_name` from the product catalog."""
    return staged(shop, "products").select("product_id", "product_name")


def catalog_lines(shop: Shop) -> DataFrame:
    """Inner-join staged lines to the product catalog, adding the nullable `product_name`."""
    return lookup_join(staged(shop, "order_items"), product_names(shop), "product_id")


def named_lines(shop: Shop) -> DataFrame:
    """Return the catalog lines with a non-null `product_name`."""
    return catalog_lines(shop).where(col("product_name").isNotNull())

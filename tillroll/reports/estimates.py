"""Approximate metrics from sketches, using bounded state per group instead of a sort or full count."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from tillroll.functions.money import PRICE_TYPE, to_cents, to_dollars
from tillroll.operators.frames import union_all
from tillroll.plans.sales import dated_headers, named_lines, aggregate_sales
from tillroll.shop import Location, Shop
from tillroll.sources.layer import Store

# HyperLogLog with 2^13 registers takes at most 8 KB and has a standard error of about 1.2%.
_SKETCH_BITS = 13
_ALL_TIME_DATE = "1900-01-01"

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000

# With this many counters, the frequent-items sketch's error is under 0.1% of the row count.
_MAX_TRACKED_KEYS = 10_000
MONITORED_KEYS = (
    ("website_pageviews", "website_session_id"),
    ("orders", "user_id"),
    ("order_items", "product_id"),
)


def build_order_sketches(shop: Shop) -> DataFrame:
    """Compute units sold and HLL sketches of orders and customers per month and product name."""
    headers = dated_headers(shop).select("order_id", "customer_id", "month")
    return (
        aggregate_sales(headers, named_lines(shop), by=["product_name"])
        .groupBy("month", "product_name")
        .agg(
            F.sum("items_sold").alias("items_sold"),
            hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )


def estimate_counts_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up `build_order_sketches` output into monthly, yearly and all-time product estimates."""
    periods = {
        "month": col("month"),
        "year": trunc("month", "year"),
        "all": lit(_ALL_TIME_DATE).cast("date"),
    }
    grains = [
        struct(lit(name).alias("grain"), start.alias("period"))
        for name, start in periods.items()
    ]
    return (
        sketches.select("*", inline(array(*grains)))
        .groupBy("grain", "period", "product_name")
        .agg(
            F.sum("items_sold").alias("items_sold"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def approx_order_counts(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct orders and customers at each grain.

    Exact distinct counts are not additive from months to years, whereas sketches can be merged.
    """
    table = Store(spark, store).table("analytics", "order_sketches")
    table.replace(build_order_sketches(Shop.open(spark, source)))
    return estimate_counts_from_sketches(table.read())


def approx_order_value_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the median and upper percentiles of order totals per month, which the mean hides.

    Each is an actual order total from that month, with a rank error of at most 0.05% of the orders.
    """
    headers = dated_headers(Shop.open(spark, source)).where(
        col("order_total_usd").isNotNull()
    )
    # The sketch stores doubles, which represent integer cents exactly.
    quantiles = percentile_approx(
        to_cents("order_total_usd"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return headers.groupBy("month").agg(
        count("*").alias("header_rows"),
        *(
            to_dollars(quantiles[index]).cast(PRICE_TYPE).alias(name)
            for index, name in enumerate(_QUANTILES)
        ),
    )


def approx_hot_keys(
    spark: SparkSession,
    source: Location,
    keys: Iterable[tuple[str, str]] = MONITORED_KEYS,
    min_share: float = 0.015,
) -> DataFrame:
    """Find approximate hot keys, such as crawler sessions, shared accounts and best sellers.

    `keys` holds (table, id column) pairs. Each takes one scan and does not shuffle the table's rows.
    """
    shop = Shop.open(spark, source)

    def find_heavy_hitters(table: str, column: str) -> DataFrame:
        values = (
            shop.table(table).select(col(column).cast("long").alias("value")).dropna()
        )
        k = lit(int(1 / min_share) + 1)
        top_k = call_function("approx_top_k", col("value"), k, lit(_MAX_TRACKED_KEYS))
        return (
            values.agg(top_k.alias("top"), count("*").alias("total_rows"))
            .select(inline("top").alias("key_value", "approx_rows"), "total_rows")
            .where(col("approx_rows") >= col("total_rows") * min_share)
            .select(
                lit(shop.physical_name(table)).alias("table_name"),
                lit(column).alias("column_name"),
                "*",
            )
        )

    return union_all(find_heavy_hitters(table, column) for table, column in keys)

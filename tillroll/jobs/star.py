"""Build and test the star schema, standalone or as the last stage of the warehouse pipeline."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit

from tillroll.concurrency import run_concurrently
from tillroll.functions.money import to_cents, total
from tillroll.jobs.layouts import joins_in_place
from tillroll.jobs.monthly import AnyStore
from tillroll.jobs.replication import MIRROR, WAREHOUSE, mirror, replicate
from tillroll.operators.checks import count_key_violations
from tillroll.operators.frames import create_small_df
from tillroll.operators.skew import lookup_join, salted_join
from tillroll.plans import marts
from tillroll.plans.orders import order_fact
from tillroll.plans.sessions import session_fact
from tillroll.plans.staging import (
    STAGING_MODELS,
    staged,
    build_staging_query,
    create_staging_view,
)
from tillroll.shop import Location, Shop
from tillroll.sources.base import Selection, Source, Target, load_together
from tillroll.sources.catalog import CatalogDatabase
from tillroll.sources.layer import Store

log = logging.getLogger(__name__)

MARTS = "marts"
FACT_TABLE = "fct_order_items"

MART_MODELS: dict[str, Callable[[Shop], DataFrame]] = {
    FACT_TABLE: lambda shop: marts.order_line_fact(
        staged(shop, "order_items"),
        staged(shop, "orders"),
        bucketed=joins_in_place(
            shop.source, *map(shop.physical_name, ("orders", "order_items"))
        ),
    ),
    "dim_customers": lambda shop: marts.customer_dimension(staged(shop, "customers")),
    "dim_products": lambda shop: marts.product_dimension(staged(shop, "products")),
    "dim_date": lambda shop: marts.date_dimension(shop.spark),
}

FACT_TESTS = (f"unique_{marts.FACT_KEY}", f"not_null_{marts.FACT_KEY}")


def land_sources(shop: Shop, raw: Target) -> Shop:
    """Overwrite the star schema's four source tables in `raw`, and return a shop backed by them."""
    names = [shop.physical_name(name) for name in STAGING_MODELS]
    load_together(shop.spark, raw, names, shop.source.read)
    return shop.copied_to(raw)


def build_marts(shop: Shop, target: Target) -> DataFrame:
    """Create the staging views, write the four marts, and test the stored fact's primary key.

    The report has one row per view, table and test. A failed test is logged and reported but does
    not roll back the tables, since marts with a few duplicate lines are more useful than none. In a
    catalog or a database, a failed write of any mart leaves all four unchanged.

    If the shop and the target are both in the catalog, the views are persistent and reflect changes
    to the shop's tables. Otherwise they are session-scoped temporary views.
    """
    spark = shop.spark
    view_counts = run_concurrently(
        spark,
        STAGING_MODELS,
        lambda name: _create_staging_view(shop, name, target).count(),
    )
    loads = load_together(
        spark, target, MART_MODELS, lambda name: MART_MODELS[name](shop)
    )
    failures = dict(
        zip(FACT_TESTS, count_key_violations(target.read(FACT_TABLE), [marts.FACT_KEY]))
    )
    for name, count in failures.items():
        if count:
            log.warning("%s: test %s has %d failures", FACT_TABLE, name, count)
    return create_small_df(
        spark,
        [
            *(
                (f"stg_{name}", "view", count, True)
                for name, count in view_counts.items()
            ),
            *((name, "table", load.rows_landed, True) for name, load in loads.items()),
            *((name, "test", count, count == 0) for name, count in failures.items()),
        ],
        "name string, kind string, row_count bigint, passed boolean",
    )


def run_warehouse_route(
    shop: Shop, store: AnyStore, load_number: int | None = None
) -> DataFrame:
    """Mirror the source, replicate the mirror, and build the marts from the replica.

    A failed stage stops the downstream stages. With a `load_number`, a restart skips the tables
    that this load has already completed. Returns the report from `build_marts`.
    """
    raw, warehouse, star = (
        store.layer(name, load_number) for name in (MIRROR, WAREHOUSE, MARTS)
    )
    mirrored = mirror(shop.spark, shop.source, raw)
    replicate(shop.spark, Selection(raw, (load.table for load in mirrored)), warehouse)
    return build_marts(shop.copied_to(warehouse), star)


def monthly_fact_report(star: Source) -> DataFrame:
    """Aggregate the stored fact by calendar month, and count the rows matching each dimension."""
    # The date dimension has a small, fixed size, so it is safe to broadcast.
    months = star.read("dim_date").select(
        col("date_day").alias("order_date"), "year", "month_num"
    )
    customers = star.read("dim_customers").select(
        "customer_id", lit(True).alias("has_customer")
    )
    products = star.read("dim_products").select(
        "product_id", lit(True).alias("has_product")
    )
    fact = star.read(FACT_TABLE).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "line_total_usd",
        "line_cogs_usd",
    )
    with_products = lookup_join(fact, products, "product_id", "left")
    return (
        salted_join(with_products, customers, "customer_id", "left")
        .join(broadcast(months), "order_date", "left")
        .groupBy("year", "month_num")
        .agg(
            F.count("*").alias("fact_rows"),
            count_distinct("order_id").alias("order_count"),
            total(to_cents("line_total_usd")).alias("revenue"),
            total(to_cents("line_cogs_usd")).alias("cogs"),
            F.count("has_customer").alias("rows_with_customer"),
            F.count("has_product").alias("rows_with_product"),
        )
    )


def build_star_schema(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Build the star schema directly from the source, and report on its models and tests."""
    return build_marts(Shop.open(spark, source), Store(spark, store).layer(MARTS))


def source_to_marts(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Run the full warehouse pipeline, and return a monthly report from the stored marts."""
    target_store = Store(spark, store)
    run_warehouse_route(Shop.open(spark, source), target_store)
    return monthly_fact_report(target_store.layer(MARTS))


def fct_order_items(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Build the order-line fact, overwriting any existing table, and return its rows."""
    return _build_mart(spark, source, store, FACT_TABLE)


def dim_customers(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Build the customer dimension, overwriting any existing table, and return its rows."""
    return _build_mart(spark, source, store, "dim_customers")


def dim_products(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Build the product dimension, overwriting any existing table, and return its rows."""
    return _build_mart(spark, source, store, "dim_products")


def fct_sessions(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Write and return a fact with one row per web session, with its landing page and orders."""
    table = Store(spark, store).table(MARTS, "fct_sessions")
    table.replace(session_fact(Shop.open(spark, source)))
    return table.read()


def fct_orders(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Write and return a fact with one row per order, with its basket, refunds and profit."""
    table = Store(spark, store).table(MARTS, "fct_orders")
    table.replace(order_fact(Shop.open(spark, source)))
    return table.read()


def _create_staging_view(shop: Shop, name: str, target: Target) -> DataFrame:
    if isinstance(shop.source, CatalogDatabase) and isinstance(target, CatalogDatabase):
        table = shop.source.table(shop.physical_name(name))
        return target.table(f"stg_{name}").show(
            build_staging_query(name, table.identifier)
        )
    return create_staging_view(shop, name)


def _build_mart(
    spark: SparkSession, source: Location, store: str | None, name: str
) -> DataFrame:
    target = Store(spark, store).layer(MARTS)
    target.load(name, MART_MODELS[name](Shop.open(spark, source)))
    return target.read(name)

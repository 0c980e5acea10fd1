"""Test mirroring, verified replication, and the star schema built from the replica."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    SQL_DEFINITIONS,
    assert_matches_sql,
    with_failing_task,
    settings,
)
from tillroll.errors import TableWriteError
from tillroll.jobs import star
from tillroll.operators.frames import upper_case_columns
from tillroll.plans.marts import date_dimension
from tillroll.plans.staging import STAGING_MODELS, stg_customers
from tillroll.shop import Shop
from tillroll.sources.base import Frames
from tillroll.sources.catalog import Catalog, CatalogDatabase
from tillroll.sources.folder import ParquetFolder


@pytest.fixture
def tables(spark, odd):
    folder = ParquetFolder(spark, str(odd))
    return {
        "users": folder.read("shop_users"),
        "nothing": folder.read("order_items").limit(0),
    }


def test_pipeline_creates_catalog_views_that_reflect_source_updates(spark, odd):
    shop = Shop.open(spark, odd)
    tables = {shop.physical_name(name): shop.raw(name) for name in STAGING_MODELS}
    catalog = Catalog(spark, "route_")
    star.run_warehouse_route(Shop.open(spark, tables), catalog)
    for name in ("stg_orders", "stg_order_items", "stg_customers", "fct_order_items"):
        published_df = spark.newSession().sql(f"SELECT * FROM route_marts.{name}")
        assert_matches_sql(published_df, odd, SQL_DEFINITIONS[name].read_text())

    catalog.layer(star.WAREHOUSE).load("products", tables["products"].limit(1))
    reader_session = spark.newSession()
    assert reader_session.table("route_marts.stg_products").count() == 1
    assert (
        reader_session.table("route_marts.dim_products").count()
        == tables["products"].count()
    )


def test_catalog_readers_see_previous_data_until_load_is_verified(spark):
    database = CatalogDatabase(spark, "published_shop")
    query = "FROM published_shop.orders"
    database.load("orders", spark.range(3))
    with pytest.raises(TableWriteError, match="orders"):
        database.load("orders", with_failing_task(spark.range(5)))
    assert spark.sql(query).count() == 3

    database.load("ORDERS", spark.range(2).toDF("ORDER_ID"))
    assert spark.sql(query).columns == ["ORDER_ID"] and spark.sql(query).count() == 2
    [unused_table] = database.unused_tables()
    assert spark.table(f"published_shop.{unused_table}").count() == 3


def test_catalog_load_replaces_preexisting_table_without_dropping_it(spark):
    spark.sql("CREATE DATABASE shared_shop")
    spark.range(4).write.saveAsTable("shared_shop.orders")
    database = CatalogDatabase(spark, "shared_shop")
    database.load("orders", spark.range(1).toDF("order_id"))
    [unused_table] = database.unused_tables()
    assert spark.table("shared_shop.orders").count() == 1
    assert spark.table(f"shared_shop.{unused_table}").count() == 4


def test_failed_stage_stops_downstream_stages(spark, store, odd):
    source = Shop.open(spark, odd).source
    tables = {name: source.read(name) for name in source.tables()}
    with pytest.raises(TableWriteError, match="employees"):
        star.run_warehouse_route(
            Shop.open(
                spark, {**tables, "employees": with_failing_task(tables["employees"])}
            ),
            store,
        )
    assert (
        store.layer(star.WAREHOUSE).tables() == store.layer(star.MARTS).tables() == []
    )


def test_star_schema_supports_mapped_table_names_and_uppercase_identifiers(
    spark, store, odd
):
    shop = Shop.open(spark, odd)
    name_mapping = {"orders": "orders", "customers": "users"}
    tables = {
        name_mapping.get(n, n).upper(): upper_case_columns(shop.raw(n))
        for n in STAGING_MODELS
    }
    marts = store.layer(star.MARTS)
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        report_df = star.build_marts(Shop(spark, Frames(tables), name_mapping), marts)
    assert {row.name for row in report_df.collect() if not row.passed} == set(
        star.FACT_TESTS
    )
    for name in ("fct_order_items", "dim_customers", "dim_products"):
        assert_matches_sql(marts.read(name), odd, SQL_DEFINITIONS[name].read_text())


def test_staging_view_can_be_queried_by_name(spark, odd):
    row_count = stg_customers(spark, odd).count()
    counts_df = spark.sql(
        "SELECT count(*), count(shipping_street_address) FROM stg_customers"
    )
    assert counts_df.first()[0] == row_count


def test_date_dimension_range_and_attributes(spark):
    dates_df = date_dimension(spark)
    days = {row.date_day: tuple(row)[1:] for row in dates_df.collect()}
    assert (len(days), min(days), max(days)) == (
        3653,
        date(2020, 1, 1),
        date(2029, 12, 31),
    )
    assert days[date(2020, 1, 5)] == (2020, 1, 1, "Jan", 5, 0, "Sun", True)
    assert days[date(2024, 2, 29)] == (2024, 1, 2, "Feb", 29, 4, "Thu", False)
    assert dates_df.where(col("is_weekend")).count() == 1044

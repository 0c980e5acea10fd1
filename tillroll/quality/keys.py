"""Primary key checks for the fact table and referential integrity checks for the source tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillroll.operators.checks import (
    count_orphans,
    find_duplicate_keys,
    find_rows_with_nulls,
)
from tillroll.operators.frames import union_all
from tillroll.operators.skew import salted_join
from tillroll.plans.marts import FACT_KEY, order_line_fact
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop


class ForeignKey(NamedTuple):
    """A column of `child` that references the column of the same name in `parent`."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("orders", "user_id", "customers"),
    ForeignKey("orders", "website_session_id", "website_sessions"),
    ForeignKey("website_pageviews", "website_session_id", "website_sessions"),
    ForeignKey("order_item_refunds", "order_item_id", "order_items"),
)


def check_unique(spark: SparkSession, source: Location) -> DataFrame:
    """Return the fact table's duplicate keys. An empty result means the check passes.

    If `fact_rows` exceeds `source_rows`, the cause is duplicate headers; otherwise it is duplicate
    lines. The check joins only the few duplicate headers instead of building the fact table.
    """
    shop = Shop.open(spark, source)
    lines = (
        staged(shop, "order_items")
        .where(col(FACT_KEY).isNotNull())
        .select(FACT_KEY, "order_id")
    )
    duplicate_headers = find_duplicate_keys(staged(shop, "orders"), ["order_id"])
    return (
        salted_join(lines, duplicate_headers, "order_id", "left")
        .groupBy(FACT_KEY)
        .agg(
            F.sum(coalesce("key_rows", lit(1))).alias("fact_rows"),
            count("*").alias("source_rows"),
        )
        .where(col("fact_rows") > 1)
    )


def check_not_null(spark: SparkSession, source: Location) -> DataFrame:
    """Return the fact rows with a null key. An empty result means the check passes."""
    shop = Shop.open(spark, source)
    null_key_lines = find_rows_with_nulls(staged(shop, "order_items"), [FACT_KEY])
    return order_line_fact(null_key_lines, staged(shop, "orders"))


def check_relationships(
    spark: SparkSession,
    source: Location,
    relationships: Iterable[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count orphan rows per foreign key. The summary drops these rows; the fact table keeps them."""
    shop = Shop.open(spark, source)

    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        return count_orphans(
            shop.table(fk.child), shop.table(fk.parent), fk.column
        ).select(
            lit(shop.physical_name(fk.child)).alias("child_table"),
            lit(fk.column).alias("column_name"),
            lit(shop.physical_name(fk.parent)).alias("parent_table"),
            "*",
            (col("orphan_rows") == 0).alias("passed"),
        )

    return union_all(map(check_foreign_key, relationships))

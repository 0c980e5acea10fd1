"""Names, schemas and accessors for the shop's source tables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import lower_case_columns
from tillroll.sources.base import Frames, Source, get_stats_provider
from tillroll.sources.folder import ParquetFolder

# Models reference tables by logical name. These two have a different physical name.
PHYSICAL_NAMES = {"orders": "shop_orders", "customers": "shop_users"}

# Explicit schemas for tables that are read as streams or from text files. The misspelling
# shipping_street_ddress matches the source column.
_ACCOUNT_SCHEMA = """
    user_id bigint, first_name string, last_name string, email string,
    billing_street_address string, billing_city string, billing_state string,
    billing_postal_code string, billing_country string,
    shipping_street_ddress string, shipping_city string, shipping_state string,
    shipping_postal_code string, shipping_country string, created_at timestamp_ntz"""
SCHEMAS = {
    "orders": """
        order_id bigint, created_at timestamp_ntz, website_session_id bigint, user_id bigint,
        primary_product_id bigint, items_purchased int, price_usd decimal(12,2),
        cogs_usd decimal(12,2)""",
    "order_items": """
        order_item_id bigint, created_at timestamp_ntz, order_id bigint, product_id bigint,
        is_primary_item int, price_usd decimal(12,2), cogs_usd decimal(12,2)""",
    "customers": _ACCOUNT_SCHEMA,
    "website_pageviews": """
        website_pageview_id bigint, created_at timestamp_ntz, website_session_id bigint,
        pageview_url string""",
    "order_item_refunds": """
        order_item_refund_id bigint, created_at timestamp_ntz, order_item_id bigint,
        order_id bigint, refund_amount_usd decimal(12,2)""",
    "user_updates": f"update_id bigint, updated_at timestamp_ntz, is_deleted int, {_ACCOUNT_SCHEMA}",
}


class Shop:
    """Provides access to the shop's tables in a source by logical name.

    `name_overrides` overrides entries of `PHYSICAL_NAMES`, e.g. `{"customers": "users"}`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        name_overrides: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self._names = {**PHYSICAL_NAMES, **(name_overrides or {})}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: Location) -> Shop:
        """Open a shop from a Parquet folder, a source, or a mapping of table names to DataFrames."""
        if isinstance(location, Shop):
            return location
        if isinstance(location, str | os.PathLike):
            return cls(spark, ParquetFolder(spark, os.fspath(location)))
        return cls(
            spark, Frames(location) if isinstance(location, Mapping) else location
        )

    def copied_to(self, source: Source) -> Shop:
        """Return a shop with the same table names backed by another source, such as a mirror."""
        return Shop(self.spark, source, self._names)

    def physical_name(self, name: str) -> str:
        return self._names.get(name, name)

    def raw(self, name: str) -> DataFrame:
        """Return a source table without any transformation."""
        if name not in self._opened:
            self._opened[name] = self.source.read(self.physical_name(name))
        return self._opened[name]

    def is_empty(self, name: str) -> bool:
        """Return whether a table is empty, pushing the check down to the database if possible."""
        if stats_provider := get_stats_provider(self.source):
            return stats_provider.is_empty(self.physical_name(name))
        return self.raw(name).isEmpty()

    def table(self, name: str) -> DataFrame:
        """Return a source table with its column names lowercased."""
        return lower_case_columns(self.raw(name))


Location = str | os.PathLike | Source | Mapping[str, DataFrame] | Shop
"""The location of the shop's tables for a job or report; see `Shop.open`."""

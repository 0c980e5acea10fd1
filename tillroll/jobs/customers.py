"""Current (SCD Type 1) and historical (SCD Type 2) customer dimensions from account changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.jobs.incremental import UpsertTable
from tillroll.jobs.star import MARTS
from tillroll.plans.accounts import (
    CHANGE_ORDER,
    account_changes,
    account_history,
    account_states,
    initial_account_states,
)
from tillroll.plans.marts import customer_dimension
from tillroll.shop import Location, Shop
from tillroll.sources.layer import Store
from tillroll.sources.table import Table


class CurrentCustomers:
    """The customer dimension, kept current by upserting account changes.

    A closed account stays in the table as a tombstone that is filtered out on read. Without it, a
    late-arriving older change would recreate the account.
    """

    def __init__(self, table: Table) -> None:
        self._stored = UpsertTable(table, "customer_id", CHANGE_ORDER)

    def start_from(self, users_df: DataFrame) -> None:
        """Load each account's sign-up state as batch 0, unless that batch is already loaded."""
        self._stored.merge(
            customer_dimension(initial_account_states(users_df)), batch=0
        )

    def merge(self, updates_df: DataFrame, batch: int | None = None) -> None:
        """Upsert account updates, sign-ups and closures. Batch numbers, if used, start at 1."""
        self._stored.merge(customer_dimension(account_changes(updates_df)), batch)

    def read(self) -> DataFrame:
        """Return one row per open account, with the customer dimension's columns."""
        return (
            self._stored.read()
            .where(~col("is_deleted"))
            .drop("is_deleted", "action", *CHANGE_ORDER)
        )


def dim_customers_upsert(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Upsert the source's account changes into the stored customer dimension, and return it.

    The dimension is initialized from the customer master if it does not exist yet. The merge is
    idempotent, so the change log may contain either new changes only or the full history.
    """
    shop = Shop.open(spark, source)
    customers = CurrentCustomers(
        Store(spark, store).table(MARTS, "dim_customers_current")
    )
    customers.start_from(shop.table("customers"))
    customers.merge(shop.table("user_updates"))
    return customers.read()


def dim_customers_history(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Write and return the version history of each customer's email and shipping address."""
    table = Store(spark, store).table(MARTS, "dim_customers_history")
    table.replace(account_history(account_states(Shop.open(spark, source))))
    return table.read()

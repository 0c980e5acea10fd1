"""Erase personal data for closed accounts while retaining all order and session records.

Readers see the updated tables immediately. The superseded data files are only listed by
`Table.unused_paths`, so erasure is not complete on disk until the retention job deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillroll.concurrency import run_concurrently
from tillroll.errors import TableError
from tillroll.functions.keys import named
from tillroll.jobs.replication import MIRROR, mirror
from tillroll.operators.latest import get_latest_rows
from tillroll.operators.skew import lookup_join
from tillroll.plans.accounts import CHANGE_ORDER
from tillroll.quality.columns import column_report
from tillroll.shop import Location, Shop
from tillroll.sources.base import Selection
from tillroll.sources.layer import Layer, Store
from tillroll.sources.scratch import materialize

_CHANGE_LOG_TABLE = "user_updates"

# Account ID column per table. Matching rows are deleted from PII tables; elsewhere the ID is nulled.
ACCOUNT_ID_COLUMNS = {
    "customers": "user_id",
    "orders": "user_id",
    "website_sessions": "user_id",
    "wholesale_orders": "customer_id",
    _CHANGE_LOG_TABLE: "user_id",
}
_PII_TABLES = ("customers", _CHANGE_LOG_TABLE)


def get_closed_accounts(updates_df: DataFrame) -> DataFrame:
    """Return the `user_id` of each account whose latest change marks it as deleted."""
    changes_df = updates_df.select("user_id", *CHANGE_ORDER, "is_deleted")
    latest_df = get_latest_rows(changes_df, ["user_id"], CHANGE_ORDER)
    return latest_df.where(col("is_deleted") != 0).select("user_id")


def erase(shop: Shop, raw_layer: Layer) -> None:
    """Delete closed accounts from `raw_layer` and null their IDs in orders and sessions.

    Each table is updated atomically, and only after an audit finds no closed accounts in the new
    rows. The change log is processed last because a restarted job needs it to identify the
    accounts that still have to be erased.
    """
    closed_df = materialize(
        get_closed_accounts(raw_layer.read(shop.physical_name(_CHANGE_LOG_TABLE)))
    )

    def erase_from_table(name: str) -> None:
        table = raw_layer.table(shop.physical_name(name))
        id_column = ACCOUNT_ID_COLUMNS[name]
        lookup_df = closed_df.toDF(id_column).withColumn("_closed", lit(True))
        table_df = table.read()

        def validate_erasure(table_name: str, written_df: DataFrame) -> None:
            if not lookup_join(
                written_df.select(id_column), lookup_df, id_column
            ).isEmpty():
                raise TableError(
                    table_name, "a closed account is left after the erasure"
                )

        flagged_df = lookup_join(table_df, lookup_df, id_column, "left")
        is_open = col("_closed").isNull()
        if name in _PII_TABLES:
            erased_df = flagged_df.where(is_open)
        else:
            erased_df = flagged_df.withColumn(id_column, when(is_open, col(id_column)))
        table.refresh(
            erased_df.select(*map(named, table_df.columns)), audit=validate_erasure
        )

    run_concurrently(
        shop.spark,
        [name for name in ACCOUNT_ID_COLUMNS if name != _CHANGE_LOG_TABLE],
        erase_from_table,
    )
    erase_from_table(_CHANGE_LOG_TABLE)


def erase_closed_accounts(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Mirror tables with account IDs, erase closed accounts there, and return before/after counts."""
    shop = Shop.open(spark, source)
    raw_layer = Store(spark, store).layer(MIRROR)
    table_names = [shop.physical_name(name) for name in ACCOUNT_ID_COLUMNS]
    mirror(spark, Selection(shop.source, table_names), raw_layer)

    def compute_phase_counts(phase: str, distinct: bool) -> DataFrame:
        return column_report(raw_layer, table_names, distinct).select(
            "table_name",
            "column_name",
            col("row_count").alias(f"rows_{phase}"),
            (col("row_count") - col("null_count")).alias(f"values_{phase}"),
            *([col("distinct_count").alias(f"distinct_{phase}")] if distinct else []),
        )

    before_df = materialize(compute_phase_counts("before", distinct=False))
    erase(shop, raw_layer)
    return before_df.join(
        compute_phase_counts("after", distinct=True), ["table_name", "column_name"]
    ).select(
        "table_name",
        "column_name",
        "rows_before",
        "rows_after",
        "values_before",
        "values_after",
        "distinct_after",
    )

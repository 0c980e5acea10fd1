"""Build a deduplicated fact table that passes its key tests, quarantining the rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tillroll.concurrency import run_concurrently
from tillroll.jobs.loads import QUARANTINE_LAYER
from tillroll.jobs.star import MARTS
from tillroll.operators.checks import Constraints, diff_rows
from tillroll.operators.latest import get_latest_rows
from tillroll.operators.skew import salted_join
from tillroll.plans.marts import FACT_KEY, select_fact_columns, fact_headers
from tillroll.plans.staging import stage_order_items, stage_orders
from tillroll.shop import Location, Shop
from tillroll.sources.layer import Store
from tillroll.sources.scratch import materialize
from tillroll.sources.table import Table

_TABLE_KEYS = {"order_items": FACT_KEY, "orders": "order_id"}


def settle(df: DataFrame, key: str, quarantine: Table) -> DataFrame:
    """Deduplicate to the latest row per key, and write all other rows to the quarantine table.

    Each distinct rejected row is written once, with a `rejected_rows` count and a `reason`:
    'keyless' (null key) or 'superseded'.
    """
    non_null_key_df = df.where(col(key).isNotNull())
    latest_df = materialize(
        get_latest_rows(non_null_key_df, [key], ["created_at"], _rows=count("*"))
    )

    # Only duplicate keys can have superseded rows, so nearly all rows skip the second shuffle.
    latest_duplicates_df = latest_df.where(col("_rows") > 1).drop("_rows")
    duplicates_df = salted_join(
        non_null_key_df, latest_duplicates_df.select(key), key, "left_semi"
    )
    rejected_df = diff_rows(
        duplicates_df.unionByName(df.where(col(key).isNull())), latest_duplicates_df
    )
    quarantine.replace(
        rejected_df.select(
            *df.columns,
            (col("source_rows") - col("replica_rows")).alias("rejected_rows"),
            when(col(key).isNull(), "keyless").otherwise("superseded").alias("reason"),
        )
    )
    return latest_df.drop("_rows")


def fct_order_items_clean(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Write and return the fact table of the latest line per ID and latest header per order."""
    shop = Shop.open(spark, source)
    table_store = Store(spark, store)
    deduplicated_dfs = run_concurrently(
        spark,
        _TABLE_KEYS,
        lambda name: settle(
            shop.table(name),
            _TABLE_KEYS[name],
            table_store.table(QUARANTINE_LAYER, name),
        ),
    )
    lines_df = stage_order_items(deduplicated_dfs["order_items"]).drop("created_at")
    headers_df = fact_headers(stage_orders(deduplicated_dfs["orders"]))
    fact_df = select_fact_columns(salted_join(lines_df, headers_df, "order_id", "left"))

    table = table_store.table(MARTS, "fct_order_items_clean")
    table.replace(
        fact_df, audit=Constraints(not_null=(FACT_KEY,), key=(FACT_KEY,)).enforce
    )
    return table.read()

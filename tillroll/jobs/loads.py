"""Validated loads that account for every row: typed loads, CSV staging and constraint checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.errors import (
    RowCountMismatchError,
    RejectionHandler,
    ConstraintViolationError,
    log_refusal,
)
from tillroll.functions.dates import coerce_to_date
from tillroll.operators.checks import Constraints
from tillroll.shop import SCHEMAS, Location, Shop
from tillroll.sources.base import LoadResult
from tillroll.sources.delimited import CsvStagingArea
from tillroll.sources.layer import Store
from tillroll.sources.table import Table

log = logging.getLogger(__name__)

LOADED_LAYER = "loaded"
QUARANTINE_LAYER = "quarantine"

# Every column of a wholesale line is required, and an order lists a product only once.
WHOLESALE_LINE_CONSTRAINTS = Constraints(
    not_null=("order_item_id", "order_id", "product_id", "quantity", "price_usd"),
    key=("order_id", "product_id"),
)


def load_with_date_validation(
    df: DataFrame, column: str, table: Table, quarantine: Table
) -> DataFrame:
    """Load `df` with `column` cast to a date, and quarantine unparseable rows unchanged.

    A bulk loader would silently drop such rows. Here they are retained and the count mismatch is
    logged. Returns a single row that reconciles the sent, loaded and rejected counts.
    """
    parsed_date = coerce_to_date(df, column)
    is_unparseable = col(column).isNotNull() & parsed_date.isNull()
    valid_df = df.where(~is_unparseable).withColumn(column, parsed_date)
    actions = {
        "landed": lambda: table.replace(valid_df).rows_landed,
        "rejected": lambda: quarantine.replace(df.where(is_unparseable)).rows_landed,
        "sent": df.count,
    }
    counts = run_concurrently(df.sparkSession, actions, lambda name: actions[name]())
    if counts["landed"] + counts["rejected"] != counts["sent"]:
        raise RowCountMismatchError(
            table.name, counts["sent"], counts["landed"] + counts["rejected"]
        )
    if counts["rejected"]:
        mismatch = RowCountMismatchError(table.name, counts["sent"], counts["landed"])
        log.warning("%s; the others are in %s", mismatch, quarantine.path)
    return table.read().agg(
        lit(counts["sent"]).cast("long").alias("rows_sent"),
        count("*").alias("rows_landed"),
        lit(counts["rejected"]).cast("long").alias("rows_rejected"),
        F.min(column).alias("first_date"),
        F.max(column).alias("last_date"),
        (count("*") == counts["sent"]).alias("verified"),
    )


def load_via_csv_stage(
    df: DataFrame, stage: CsvStagingArea, schema: StructType | str, table: Table
) -> None:
    """Stage `df` as CSV files, and load them into `table` with an explicit schema.

    The table is replaced only if every record parses and the row counts match.
    """
    rows_sent = stage.put(df)
    table.replace(
        stage.read(schema),
        audit=lambda name, loaded: LoadResult(
            name, rows_sent, loaded.count()
        ).verified(),
    )


def typed_load_reconcile(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Load wholesale orders with string dates into a typed table, and reconcile the row counts."""
    target_store = Store(spark, store)
    name = "wholesale_orders"
    orders = Shop.open(spark, source).table(name)
    return load_with_date_validation(
        orders,
        "order_date",
        target_store.table(LOADED_LAYER, name),
        target_store.table(QUARANTINE_LAYER, name),
    )


def staged_file_load(
    spark: SparkSession, source: Location, store: str | None = None
) -> DataFrame:
    """Load the customer master into the store via staged CSV files, and return the loaded rows."""
    shop = Shop.open(spark, source)
    target_store = Store(spark, store)
    name = shop.physical_name("customers")
    schema = StructType.fromDDL(SCHEMAS["customers"])
    table = target_store.table(LOADED_LAYER, name)
    customers = shop.table("customers").select(*schema.names)
    load_via_csv_stage(
        customers,
        CsvStagingArea(spark, target_store.folder("stage", name)),
        schema,
        table,
    )
    return table.read()


def enforce_constraints(
    spark: SparkSession,
    source: Location,
    store: str | None = None,
    table: str = "wholesale_order_items",
    constraints: Constraints = WHOLESALE_LINE_CONSTRAINTS,
    on_refusal: RejectionHandler = log_refusal,
) -> DataFrame:
    """Publish a source table only if it satisfies its constraints, and return any violations."""
    df = Shop.open(spark, source).table(table)
    try:
        constraints.enforce(table, df)
    except ConstraintViolationError as error:
        on_refusal(error)
    else:
        Store(spark, store).table(LOADED_LAYER, table).replace(df)
    return constraints.violations(df)

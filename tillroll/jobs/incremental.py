"""Incremental loads of the summary, the fact and the order lines that avoid a full reload."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillroll.functions.dates import add_months, timestamp_to_date, truncate_to_month
from tillroll.functions.money import to_cents, total
from tillroll.operators.batch_ids import BatchIdFilter
from tillroll.operators.latest import get_latest_rows
from tillroll.operators.skew import lookup_join, salted_join
from tillroll.plans.conformed import CONTRACTS
from tillroll.plans.marts import order_line_fact
from tillroll.plans.summary import (
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
    line_sums,
    order_months,
    summary_measures,
)
from tillroll.sources.layer import Layer
from tillroll.sources.table import Table

# `month` comes from the order header. `headers` counts that month's matching headers (null if none).
_STORED_LINES_SCHEMA = """
    order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_usd decimal(12,2),
    batch int, headers bigint, month date"""
_STORED_SUMMARY_SCHEMA = f"{SUMMARY_COLUMNS}, last_batch int"

_SETTLED, _PENDING = "settled", "pending"
_MAX_PENDING_RATIO = 0.25


class IncrementalSummary:
    """The monthly summary, updated incrementally from batches of conformed order lines.

    Distinct order counts are not additive, so each batch's lines are first stored, partitioned by
    order month. The affected months are then recomputed from the stored lines, and no other
    partition is read or written. Order headers and products must arrive before their lines.
    """

    def __init__(self, layer: Layer, orders: DataFrame, products: DataFrame) -> None:
        self._lines = layer.table("summary_lines").create(_STORED_LINES_SCHEMA, "month")
        self._summary = layer.table("monthly_sales_summary").create(
            _STORED_SUMMARY_SCHEMA, "month"
        )
        self._orders = order_months(orders)
        self._names = products.select("product_id", "product_name")

    def apply(self, batch: int, order_items: DataFrame) -> None:
        """Apply a batch. Batch numbers must increase; reruns are idempotent, even after a failure."""
        if batch > self._lines.last_batch():
            self._lines.append(
                self._dated(order_items).withColumn("batch", lit(batch)), batch=batch
            )

        pending_batches = range(
            self._summary.last_batch() + 1, self._lines.last_batch() + 1
        )
        if pending_batches:
            months = self._lines.partitions(pending_batches)
            summary = self._summarize(self._lines.read(months))
            self._summary.refresh(summary, months, batch=pending_batches[-1])
        self._lines.compact()

    def read(self) -> DataFrame:
        """Return the summary. `last_batch` is the latest batch with a sale in the row's month."""
        return self._summary.read()

    def _dated(self, order_items: DataFrame) -> DataFrame:
        """Add the order month to each line, pruning the header scan by the batch's order ids."""
        lines = order_items.select(*CONTRACTS["order_items"].required)
        pruned_orders = self._orders.where(BatchIdFilter(lines, "order_id").near)
        headers = pruned_orders.groupBy("order_id", "month").agg(
            count("*").alias("headers")
        )
        return salted_join(lines, headers, "order_id", "left")

    def _summarize(self, lines: DataFrame) -> DataFrame:
        sums = (
            F.sum(value * col("headers")).alias(name)
            for name, value in line_sums().items()
        )
        return (
            lookup_join(
                lines.where(col("headers").isNotNull()), self._names, "product_id"
            )
            .groupBy(*SUMMARY_KEY, "order_id")
            .agg(*sums, F.max("batch").alias("batch"))
            .groupBy(*SUMMARY_KEY)
            .agg(*summary_measures(count("*")), F.max("batch").alias("last_batch"))
            .withColumn(
                "last_batch", F.max("last_batch").over(Window.partitionBy("month"))
            )
        )


class MonthlyFact:
    """The order-line fact, partitioned by order month so that single months can be backfilled.

    Rows with a null date get their own partition. `load_number` records which load wrote a row.
    """

    def __init__(self, table: Table) -> None:
        self._table = table

    def load(self, load_number: int, fact: DataFrame) -> None:
        """Overwrite the whole table with the output of `order_line_fact`."""
        self._table.replace(
            _with_month_and_load_number(fact, load_number), partition_by="month"
        )

    def backfill(
        self,
        load_number: int,
        lines: DataFrame,
        orders: DataFrame,
        months: Collection[date],
    ) -> None:
        """Rebuild `months`, each given by its first day, from staged lines and order headers."""
        day = timestamp_to_date("created_at")
        # The date range can be pushed down to the header scan; the list of months cannot.
        in_range = (day >= min(months)) & (day < add_months(max(months), 1))
        headers = orders.where(in_range & truncate_to_month(day).isin(list(months)))
        # Lines have no order date, so push down the headers' order id bounds instead.
        pruned_lines = lines.where(BatchIdFilter(headers, "order_id").near)
        fact = order_line_fact(pruned_lines, headers).where(
            col("order_date").isNotNull()
        )
        self._table.refresh(_with_month_and_load_number(fact, load_number), months)

    def month_report(self) -> DataFrame:
        """Return the row count, revenue and latest load number of each stored month."""
        by_month = self._table.read().groupBy("month")
        return by_month.agg(
            count("*").alias("fact_rows"),
            total(to_cents("line_total_usd")).alias("revenue"),
            F.max("load_number").alias("load_number"),
        )


def _with_month_and_load_number(fact: DataFrame, load_number: int) -> DataFrame:
    return fact.withColumns(
        {"load_number": lit(load_number), "month": truncate_to_month("order_date")}
    )


class UpsertTable:
    """A merge-on-read table with one row per key, for upserting extracts and change logs.

    The row with the highest version is kept regardless of its batch, so batches may overlap or
    arrive out of order. A merge only appends its deduplicated rows to the pending partition, and
    `read` merges them with the settled partition. Once pending data exceeds a quarter of the
    settled size, the table is rewritten with the two merged. The amortized cost of a merge is thus
    proportional to its batch size for any key distribution. A failed merge leaves the table
    unchanged.
    """

    def __init__(self, table: Table, key: str, version_columns: Sequence[str]) -> None:
        self._table = table
        self._key = key
        self._version = version_columns

    def create(self, template_df: DataFrame) -> UpsertTable:
        """Create the table from the schema of `template_df` if it does not exist."""
        self._table.create(
            _with_state(_with_batch_columns(template_df, 0), _SETTLED).schema, "state"
        )
        return self

    def merge(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert `df` as the next batch, or as `batch` unless that batch was already applied.

        Rows with a null key are ignored. Merging the same rows again leaves their values unchanged.
        """
        table = self.create(df)._table
        batch = table.last_batch() + 1 if batch is None else batch
        if batch <= table.last_batch():
            return
        latest_df = self._winners(
            _with_batch_columns(df.where(col(self._key).isNotNull()), batch)
        )
        state = _PENDING if table.partitions() else _SETTLED
        table.refresh(
            _with_state(latest_df, state), partitions=(), batch=batch, gather=False
        )
        if table.size(_PENDING) > _MAX_PENDING_RATIO * table.size(_SETTLED):
            table.refresh(_with_state(self._settled(), _SETTLED), gather=False)
        table.compact()

    def read(self) -> DataFrame:
        """Return the current rows with the last merge's `action`: 'kept', 'inserted' or 'matched'."""
        last_batch = self._table.last_batch()
        action = (
            when(col("last_batch") < last_batch, "kept")
            .when(col("first_batch") == last_batch, "inserted")
            .otherwise("matched")
        )
        return (
            self._settled()
            .withColumn("action", action)
            .drop("first_batch", "last_batch")
        )

    def _settled(self) -> DataFrame:
        settled, pending = (
            self._table.read([state]).drop("state") for state in (_SETTLED, _PENDING)
        )
        if _PENDING not in self._table.partitions():
            return settled
        id_filter = BatchIdFilter(pending, self._key)
        candidates = id_filter.touched(settled).unionByName(pending)
        return id_filter.untouched(settled).unionByName(self._winners(candidates))

    def _winners(self, df: DataFrame) -> DataFrame:
        batch_aggs = {
            "first_batch": F.min("first_batch"),
            "last_batch": F.max("last_batch"),
        }
        return get_latest_rows(df, [self._key], self._version, **batch_aggs)


def _with_batch_columns(df: DataFrame, batch: int) -> DataFrame:
    return df.withColumns({"first_batch": lit(batch), "last_batch": lit(batch)})


def _with_state(df: DataFrame, state: str) -> DataFrame:
    return df.withColumn("state", lit(state))

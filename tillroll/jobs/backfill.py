"""Backfill a date range of the catalog's fact table without reprocessing other dates."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql.functions import col

from tillroll.errors import JobError
from tillroll.functions.dates import timestamp_to_date
from tillroll.jobs.star import FACT_TABLE
from tillroll.operators.batch_ids import BatchIdFilter
from tillroll.operators.skew import salted_join
from tillroll.plans.marts import order_line_fact
from tillroll.plans.staging import staged
from tillroll.shop import Shop
from tillroll.sources.base import LoadResult
from tillroll.sources.catalog import CatalogDatabase
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)


def backfill_fact(
    shop: Shop, marts: CatalogDatabase, start_date: date, end_date: date
) -> LoadResult:
    """Rebuild the fact table's daily partitions from `start_date` to `end_date`, inclusive.

    Order lines have no order date, so their scan is pruned by the IDs of the orders in the range.
    A line loaded before its order header is stored in the null-date partition. That partition is
    also rewritten, so the line moves to its date and is not double-counted. Other partitions are
    left untouched, even if their source data has changed.
    """
    if start_date > end_date:
        raise JobError(f"the first day, {start_date}, is after the last, {end_date}")
    orders_df = staged(shop, "orders")
    created_date = timestamp_to_date("created_at")
    partition_date = col("order_date")
    undated_df = marts.read(FACT_TABLE).where(partition_date.isNull())
    order_ids_df = materialize(
        orders_df.where(created_date.between(start_date, end_date))
        .select("order_id")
        .distinct()
    )
    id_prefilter = BatchIdFilter(order_ids_df, "order_id").near

    lines_df = salted_join(
        staged(shop, "order_items").where(id_prefilter),
        order_ids_df,
        "order_id",
        "left_semi",
    )
    headers_df = orders_df.where(
        id_prefilter
        & (created_date.between(start_date, end_date) | created_date.isNull())
    )
    still_undated_df = salted_join(undated_df, order_ids_df, "order_id", "left_anti")
    fact_df = order_line_fact(materialize(lines_df), headers_df).unionByName(
        still_undated_df
    )
    partition_filter = (
        partition_date.between(start_date, end_date) | partition_date.isNull()
    )
    load_result = marts.table(FACT_TABLE).refresh_where(fact_df, partition_filter)
    log.info(
        "%s: wrote %d rows for %s to %s",
        FACT_TABLE,
        load_result.rows_landed,
        start_date,
        end_date,
    )
    return load_result

"""Stream-stream joins in which either side may arrive first, with unbounded delay.

Spark keeps both sides in state. Each micro-batch joins its rows against all rows of the other side
and appends the new matches. Earlier matches are never rewritten.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tillroll.functions.dates import time_bucket
from tillroll.operators.frames import union_all
from tillroll.operators.skew import salted_join
from tillroll.plans.marts import select_fact_columns, fact_headers
from tillroll.plans.staging import stage_order_items, stage_orders
from tillroll.shop import Location, Shop
from tillroll.sources.layer import Store
from tillroll.streaming.lanes import SALT_COLUMN, add_salt, join_in_lanes
from tillroll.streaming.runner import (
    Batch,
    Pace,
    read_stream,
    run_stateful_stream,
    get_job_layer,
)

_FINAL = "final"
_BATCHES_PER_PENDING_PARTITION = 32


def stream_fact_order_items(
    spark: SparkSession,
    source: Location,
    store: str | None = None,
    pace: Pace = Pace(),
    lanes: int = 65_536,
) -> DataFrame:
    """Build the order-line fact table from streams of order lines and order headers.

    A line without a header is written immediately to a pending partition shared by several batches.
    When its header arrives, a single commit adds the complete row and rewrites that partition
    without the pending row. Orphan lines whose header never arrives thus soon stop being rewritten.

    The lines of a hot order are spread across up to `lanes` salts. This can change between runs.
    """
    shop = Shop.open(spark, source)
    layer = get_job_layer(Store(spark, store), "fact_order_items")
    lines = stage_order_items(read_stream(shop, "order_items", pace)).drop("created_at")
    headers = fact_headers(stage_orders(read_stream(shop, "orders", pace)))
    salted_lines = add_salt(lines, lanes)
    matched_df = join_in_lanes(salted_lines, headers, "order_id").withColumn(
        "state", lit(_FINAL)
    )
    fact_table = layer.table("fct_order_items").create(
        select_fact_columns(matched_df, "state").schema, "state"
    )

    def process_batch(batch_id: int, batch: Batch) -> None:
        matched_ids = batch["matched"].select("order_id").distinct()
        batch_partition = f"waiting-{batch_id // _BATCHES_PER_PENDING_PARTITION}"
        state = when(col("order_id").isNotNull(), batch_partition).otherwise(_FINAL)
        unmatched_df = salted_join(batch["lines"], matched_ids, "order_id", "left_anti")
        new_df = union_all([batch["matched"], unmatched_df.withColumn("state", state)])
        output_dfs = [select_fact_columns(new_df, "state")]
        affected_partitions = []
        if pending_partitions := fact_table.partitions() - {_FINAL}:
            resolved_df = salted_join(
                fact_table.read(pending_partitions),
                matched_ids,
                "order_id",
                "left_semi",
            )
            affected_partitions = [
                partition
                for (partition,) in resolved_df.select("state").distinct().collect()
            ]
            output_dfs.append(
                salted_join(
                    fact_table.read(affected_partitions),
                    matched_ids,
                    "order_id",
                    "left_anti",
                )
            )
        fact_table.refresh(
            union_all(output_dfs), affected_partitions, batch=batch_id, gather=False
        )

    run_stateful_stream(
        {"lines": salted_lines.drop(SALT_COLUMN), "matched": matched_df},
        layer,
        process_batch,
        pace,
    )
    return fact_table.read().drop("state")


def match_refunds_to_lines(
    lines: DataFrame, refunds: DataFrame, return_period: timedelta
) -> DataFrame:
    """Join each refund to its order lines that were sold within the preceding return period."""
    sales_df = lines.select(
        "order_item_id", "product_id", col("created_at").alias("sold_at"), "price_usd"
    )
    refunds_df = refunds.select(
        "order_item_refund_id",
        "order_item_id",
        col("created_at").alias("refunded_at"),
        "refund_amount_usd",
    )
    # An eligible refund falls in the time bucket of its sale or the next one, so join only those.
    bucket_width = max(return_period, timedelta(0)) + timedelta(seconds=1)
    refund_bucket = time_bucket(col("refunded_at"), bucket_width)
    sales_df = sales_df.withColumn("slot", time_bucket(col("sold_at"), bucket_width))
    refunds_df = refunds_df.withColumn(
        "slot", explode(array(refund_bucket, refund_bucket - 1))
    )
    return (
        sales_df.join(refunds_df, ["order_item_id", "slot"])
        .where(
            col("refunded_at").between(col("sold_at"), col("sold_at") + return_period)
        )
        .select(
            "order_item_refund_id",
            "order_item_id",
            "product_id",
            "sold_at",
            "refunded_at",
            "price_usd",
            "refund_amount_usd",
        )
    )


def stream_refund_matching(
    spark: SparkSession,
    source: Location,
    store: str | None = None,
    pace: Pace = Pace(),
    return_period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Match refunds to their order lines as both arrive, dropping exact duplicate input rows."""
    shop = Shop.open(spark, source)
    layer = get_job_layer(Store(spark, store), "refund_matching")
    lines, refunds = (
        read_stream(shop, name, pace)
        .dropna(subset=["order_item_id", "created_at"])
        .dropDuplicates()
        for name in ("order_items", "order_item_refunds")
    )
    matched_df = match_refunds_to_lines(lines, refunds, return_period)
    pairs_table = layer.table("refund_pairs").create(matched_df.schema)

    def process_batch(batch_id: int, batch: Batch) -> None:
        pairs_table.append(batch["found"], batch=batch_id)

    run_stateful_stream({"found": matched_df}, layer, process_batch, pace)
    return pairs_table.read()

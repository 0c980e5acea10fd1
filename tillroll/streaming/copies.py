"""Row-level replication streams: a raw table mirror and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillroll.functions.dates import timestamp_to_date
from tillroll.jobs.customers import CurrentCustomers
from tillroll.shop import Location, Shop
from tillroll.sources.base import LoadResult
from tillroll.sources.files import HadoopFileSystem, child
from tillroll.sources.layer import Store
from tillroll.streaming.runner import (
    Batch,
    Pace,
    read_stream,
    run_stream,
    get_job_layer,
    get_checkpoint_dir,
)

# Spark retains progress for only the last 100 batches, so poll well before entries are evicted.
_POLL_INTERVAL_SECONDS = 2


def mirror_to_raw_stream(
    shop: Shop, table_name: str, store: Store, pace: Pace = Pace()
) -> DataFrame:
    """Append a table's incoming rows to a raw mirror, unchanged and exactly once, and return it.

    The mirror uses Spark's file sink, whose metadata log hides files from uncommitted batches.
    When the run ends, the number of rows added is reconciled against the number of rows read.
    """
    layer = get_job_layer(store, f"mirror_{table_name}")
    stream_df = read_stream(shop, table_name, pace)
    sink_path = child(layer.path, shop.physical_name(table_name))

    def read_mirror() -> DataFrame:
        return shop.spark.read.schema(stream_df.schema).parquet(sink_path)

    initial_count = (
        read_mirror().count()
        if HadoopFileSystem(shop.spark, sink_path).exists(sink_path)
        else 0
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_dir(layer)
    )
    query = writer.trigger(**pace.trigger()).start(sink_path, "parquet")
    input_counts, is_terminated = {}, False
    try:
        while not is_terminated:
            is_terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            input_counts |= {
                p.batchId: p.numInputRows
                for p in query.recentProgress
                if p.numInputRows
            }
    finally:
        query.stop()
    LoadResult(
        shop.physical_name(table_name),
        sum(input_counts.values()),
        read_mirror().count() - initial_count,
    ).verified()
    return read_mirror()


def mirror_pageviews(
    spark: SparkSession, source: Location, store: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Mirror incoming page views and return the mirror's daily row, view and session counts."""
    mirror_df = mirror_to_raw_stream(
        Shop.open(spark, source), "website_pageviews", Store(spark, store), pace
    )
    return mirror_df.groupBy(timestamp_to_date("created_at").alias("view_date")).agg(
        count("*").alias("row_count"),
        count_distinct("website_pageview_id").alias("pageview_count"),
        count_distinct("website_session_id").alias("session_count"),
    )


def stream_dim_customers(
    spark: SparkSession, source: Location, store: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert account changes, which may arrive out of order, into the customer dimension."""
    shop = Shop.open(spark, source)
    layer = get_job_layer(Store(spark, store), "dim_customers")
    customers = CurrentCustomers(layer.table("dim_customers"))
    customers.start_from(shop.table("customers"))

    def process_batch(batch_id: int, batch: Batch) -> None:
        customers.merge(batch["user_updates"], batch=batch_id + 1)

    run_stream(shop, ["user_updates"], layer, process_batch, pace)
    return customers.read()

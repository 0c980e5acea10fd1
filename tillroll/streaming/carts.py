"""Streaming abandoned cart detection. A late page view can remove a session from the results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from tillroll.functions.dates import time_bucket
from tillroll.functions.text import normalize_page_path
from tillroll.jobs.incremental import UpsertTable
from tillroll.operators.frames import union_all
from tillroll.plans.sessions import SESSION_KEY, session_pageviews
from tillroll.reports.browsing import CART_PAGE, PURCHASE_PAGE
from tillroll.shop import Location, Shop
from tillroll.sources.layer import Store
from tillroll.streaming.runner import (
    Batch,
    Pace,
    read_stream,
    run_stateful_stream,
    get_job_layer,
)


def filter_checkout_views(pageviews: DataFrame) -> DataFrame:
    """Keep only views of the cart page and the order confirmation page."""
    page = normalize_page_path("pageview_url")
    return (
        session_pageviews(pageviews)
        .where(page.isin(CART_PAGE, PURCHASE_PAGE))
        .select(
            SESSION_KEY,
            "website_pageview_id",
            "created_at",
            (page == CART_PAGE).alias("is_cart"),
        )
    )


def compute_cart_states(checkout_views: DataFrame, patience: timedelta) -> DataFrame:
    """Compute the last cart view and its `is_abandoned` flag per session and time bucket.

    Expects the output of `filter_checkout_views`. The row with a null `slot` holds the session's
    total `cart_views`.

    The bucket width equals the abandonment timeout, `patience`. Only the last purchase in the same
    bucket or the first in the next is therefore needed to tell whether a cart converted, and the
    size of a state row is constant regardless of how many views a session has.
    """
    if patience <= timedelta(0) or patience.microseconds:
        raise ValueError(
            f"the time allowed must be a positive number of seconds, not {patience}"
        )
    viewed_at = col("created_at")
    is_cart = col("is_cart")
    bucket_offset = explode(sequence(lit(0), (~is_cart).cast("int"))).alias("back")
    bucketed_views = checkout_views.select("*", bucket_offset).withColumn(
        "slot", time_bucket(viewed_at, patience) - col("back")
    )
    distinct_cart_views = (
        checkout_views.where(is_cart)
        .select(SESSION_KEY, "website_pageview_id")
        .dropDuplicates()
    )

    last_cart_at = F.max(when(is_cart, viewed_at))
    purchased_in_bucket = (
        F.max(when(~is_cart & (col("back") == 0), viewed_at)) >= last_cart_at
    )
    purchased_in_next_bucket = (
        F.min(when(col("back") == 1, viewed_at)) <= last_cart_at + patience
    )
    by_bucket = union_all([bucketed_views, distinct_cart_views]).groupBy(
        SESSION_KEY, "slot"
    )
    return by_bucket.agg(
        last_cart_at.alias("last_cart_at"),
        (~(purchased_in_bucket | purchased_in_next_bucket).eqNullSafe(True)).alias(
            "is_abandoned"
        ),
        count_if(viewed_at.isNull()).alias("cart_views"),
    )


def stream_abandoned_carts(
    spark: SparkSession,
    source: Location,
    store: str | None = None,
    pace: Pace = Pace(),
    patience: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Track sessions that viewed the cart but did not complete an order within `patience`.

    A cart counts as abandoned until a matching purchase arrives, so filter on `last_cart_at` to get
    only carts whose timeout has expired. Each micro-batch re-evaluates the sessions it contains.
    """
    shop = Shop.open(spark, source)
    layer = get_job_layer(Store(spark, store), "abandoned_carts")
    cart_states = compute_cart_states(
        filter_checkout_views(read_stream(shop, "website_pageviews", pace)), patience
    )
    carts_table = UpsertTable(
        layer.table("abandoned_carts"), SESSION_KEY, ["last_cart_at", "judged_in"]
    )
    counts_table = UpsertTable(layer.table("cart_views"), SESSION_KEY, ["cart_views"])

    def build_upserts(
        batch_id: int, states_df: DataFrame
    ) -> dict[UpsertTable, DataFrame]:
        status_df = states_df.select(
            SESSION_KEY, "last_cart_at", "is_abandoned"
        ).dropna()
        return {
            carts_table: status_df.withColumn("judged_in", lit(batch_id)),
            counts_table: states_df.where(col("slot").isNull()).select(
                SESSION_KEY, "cart_views"
            ),
        }

    def process_batch(batch_id: int, batch: Batch) -> None:
        for table, updates_df in build_upserts(batch_id, batch["states"]).items():
            table.merge(updates_df, batch=batch_id)

    for table, template_df in build_upserts(0, cart_states).items():
        table.create(template_df)
    run_stateful_stream({"states": cart_states}, layer, process_batch, pace, "update")
    abandoned_df = (
        carts_table.read().where("is_abandoned").join(counts_table.read(), SESSION_KEY)
    )
    return abandoned_df.select(SESSION_KEY, "last_cart_at", "cart_views")

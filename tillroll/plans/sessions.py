"""Web session models built from the session log, page views and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, zeroifnull

from tillroll.functions.money import to_dollars_or_zero, to_cents
from tillroll.functions.text import traffic_channel, normalize_page_path
from tillroll.operators.latest import get_earliest_attributes
from tillroll.operators.skew import apply_per_key
from tillroll.shop import Shop

SESSION_KEY = "website_session_id"


def session_pageviews(pageviews: DataFrame) -> DataFrame:
    """Drop page views with a null session id or timestamp."""
    return pageviews.dropna(subset=[SESSION_KEY, "created_at"])


def pageview_sort_key() -> Column:
    """Return a struct that sorts page views chronologically and exposes `created_at` and `page`."""
    page = normalize_page_path("pageview_url")
    return struct(
        "created_at", "website_pageview_id", page.isNull(), page.alias("page")
    )


def session_orders(orders: DataFrame) -> DataFrame:
    """Return the order headers with a non-null session id."""
    return orders.where(col(SESSION_KEY).isNotNull())


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Deduplicate `session_orders` and compute `order_count` and `revenue_cents` per session."""
    return (
        orders.distinct()
        .groupBy(SESSION_KEY)
        .agg(
            count_distinct("order_id").alias("order_count"),
            zeroifnull(F.sum(to_cents("price_usd"))).alias("revenue_cents"),
        )
    )


def session_fact(shop: Shop) -> DataFrame:
    """Build one row per logged session with its entry attributes, page view count and orders.

    Duplicate session rows are resolved by keeping the earliest. All three inputs are aggregated to
    one row per session before the join, so crawler sessions do not skew it.
    """
    tables = [
        shop.table("website_sessions"),
        session_pageviews(shop.table("website_pageviews")),
        session_orders(shop.table("orders")),
    ]
    return apply_per_key(tables, SESSION_KEY, _build_session_rows)


def _build_session_rows(
    sessions: DataFrame, views: DataFrame, orders: DataFrame
) -> DataFrame:
    attributes = {
        "customer_id": col("user_id"),
        "channel": traffic_channel("utm_source"),
        "device_type": col("device_type"),
    }
    view_stats = views.groupBy(SESSION_KEY).agg(
        F.min(pageview_sort_key())["page"].alias("landing_page"),
        count_distinct("website_pageview_id").alias("view_count"),
    )
    return (
        get_earliest_attributes(sessions, SESSION_KEY, "created_at", attributes)
        .join(view_stats, SESSION_KEY, "left")
        .join(orders_per_session(orders), SESSION_KEY, "left")
        .select(
            SESSION_KEY,
            col("created_at").alias("started_at"),
            *attributes,
            "landing_page",
            zeroifnull("view_count").alias("view_count"),
            zeroifnull("order_count").alias("order_count"),
            to_dollars_or_zero("revenue_cents").alias("revenue"),
        )
    )

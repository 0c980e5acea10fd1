"""Traffic reports: conversion by channel and landing page, and order attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import to_cents, safe_divide, total
from tillroll.functions.text import traffic_channel
from tillroll.operators.frames import union_all
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import find_hot_keys_across, apply_per_key
from tillroll.plans.sessions import (
    SESSION_KEY,
    orders_per_session,
    session_fact,
    session_orders,
)
from tillroll.shop import Location, Shop

# Tie-breaker for events with the same timestamp: the look-back start sorts first and the order
# last, so the look-back window includes touches on both boundaries.
_LOOK_BACK_OPENS, _TOUCH, _ORDER = range(3)


def channel_conversion(spark: SparkSession, source: Location) -> DataFrame:
    """Return sessions, conversion rate and revenue by month, traffic channel and device."""
    shop = Shop.open(spark, source)
    group_cols = ["month", "channel", "device_type"]
    sessions_df = (
        shop.table("website_sessions")
        .where(col("created_at").isNotNull())
        .withColumns(
            {
                "month": truncate_to_month("created_at"),
                "channel": traffic_channel("utm_source"),
            }
        )
        .select(SESSION_KEY, *group_cols)
    )

    def join_orders(sessions_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        return sessions_df.distinct().join(
            orders_per_session(orders_df), SESSION_KEY, "left"
        )

    return (
        apply_per_key(
            [sessions_df, session_orders(shop.table("orders"))],
            SESSION_KEY,
            join_orders,
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("sessions"),
            count("revenue_cents").alias("converted_sessions"),
            safe_divide(count("revenue_cents"), count("*")).alias("conversion_rate"),
            total("revenue_cents").alias("revenue"),
        )
    )


def landing_page_conversion(spark: SparkSession, source: Location) -> DataFrame:
    """Return bounce rate, conversion rate and revenue by month and landing page.

    A bounce is a session with one page view. Sessions with no start time or landing page are dropped.
    """
    sessions_df = session_fact(Shop.open(spark, source)).dropna(
        subset=["started_at", "landing_page"]
    )
    return sessions_df.groupBy(
        truncate_to_month("started_at").alias("month"), "landing_page"
    ).agg(
        count("*").alias("sessions"),
        safe_divide(count_if(col("view_count") == 1), count("*")).alias("bounce_rate"),
        safe_divide(count_if(col("order_count") > 0), count("*")).alias(
            "conversion_rate"
        ),
        total(to_cents("revenue")).alias("revenue"),
    )


def order_attribution(
    spark: SparkSession, source: Location, look_back: timedelta = timedelta(days=30)
) -> DataFrame:
    """Attribute each order to its first-touch and last-touch channel within the look-back window.

    To avoid joining each order to all of its user's sessions, the sessions, orders and look-back
    starts are sorted into one timeline per user. The last touch is the session just before the
    order, and the first touch is the session just after the look-back start. Orders without a
    touch in the window have a null channel.
    """
    shop = Shop.open(spark, source)
    ordered_at = col("ordered_at")
    event_type = col("kind")
    orders_df = shop.table("orders").where(col("created_at").isNotNull())
    sessions_df = shop.table("website_sessions").dropna(
        subset=["user_id", "created_at"]
    )

    window_bounds_df = (
        orders_df.distinct()
        .select(
            "user_id",
            col("created_at").alias("ordered_at"),
            to_cents("price_usd").alias("revenue_cents"),
            explode(array(lit(_LOOK_BACK_OPENS), lit(_ORDER))).alias("kind"),
        )
        .withColumn(
            "at",
            when(event_type == _ORDER, ordered_at).otherwise(ordered_at - look_back),
        )
    )
    touches_df = sessions_df.select(
        "user_id",
        col("created_at").alias("at"),
        lit(_TOUCH).alias("kind"),
        "website_session_id",
        traffic_channel("utm_source").alias("channel"),
    )
    sort_cols = ["at", "kind", "website_session_id", "channel"]
    timeline = OrderedGroups.of(
        union_all([window_bounds_df, touches_df]),
        key="user_id",
        order=sort_cols,
        collapse=lambda events_df: events_df.groupBy(
            "user_id", *sort_cols, "ordered_at"
        ).agg(
            count("*").alias("orders"), F.sum("revenue_cents").alias("revenue_cents")
        ),
        hot=find_hot_keys_across([orders_df, sessions_df], "user_id"),
    )

    touch = when(event_type == _TOUCH, struct("at", "channel"))
    bounds_with_touches_df = (
        timeline.with_previous("last", touch)
        .with_next("first", touch)
        .rows()
        .where(event_type != _TOUCH)
    )
    attributed_touch = when(event_type == _ORDER, col("last")).otherwise(col("first"))
    is_in_window = attributed_touch["at"].between(ordered_at - look_back, ordered_at)
    return bounds_with_touches_df.groupBy(
        when(event_type == _ORDER, "last").otherwise("first").alias("model"),
        truncate_to_month(ordered_at).alias("month"),
        when(is_in_window, attributed_touch["channel"]).alias("channel"),
    ).agg(F.sum("orders").alias("order_count"), total("revenue_cents").alias("revenue"))

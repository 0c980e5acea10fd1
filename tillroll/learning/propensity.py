"""Propensity models for repeat purchases, session conversion and refunds.

Each job trains on data before `cutoff` and scores the period from `cutoff` onwards. The true label
is returned alongside the score so that the model can be evaluated on held-out rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    count_distinct,
    datediff,
    exists,
    floor,
    lit,
    log1p,
    size,
    transform,
    when,
)

from tillroll.defaults import TRAINING_END
from tillroll.functions.dates import add_months, timestamp_ntz_literal
from tillroll.functions.text import traffic_channel, normalize_text
from tillroll.learning.logistic import with_scores
from tillroll.operators.latest import get_earliest_attributes
from tillroll.plans.sales import dated_headers
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize


def predict_repeat_purchase(
    spark: SparkSession,
    source: Location,
    cutoff: date = TRAINING_END,
    horizon_months: int = 6,
) -> DataFrame:
    """Predict each customer's probability of ordering again within `horizon_months`.

    The horizon starts on the first day of the `cutoff` month. The model trains on a snapshot from
    one horizon earlier, whose labels are known by the cutoff.
    """
    order_date = col("order_date")
    # The set of distinct dates is bounded by the calendar, regardless of a customer's order count.
    customers_df = materialize(
        dated_headers(Shop.open(spark, source))
        .where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            collect_set(order_date).alias("days"),
            count_distinct(when(order_date < cutoff, col("order_id"))).alias(
                "prior_orders"
            ),
        )
    )

    def build_features(as_of: date) -> dict[str, Column]:
        ages = F.filter(
            transform("days", lambda d: datediff(lit(as_of), d)), lambda age: age > 0
        )
        return {
            "weeks_since_last": log1p(floor(array_min(ages) / 7)),
            "months_since_first": log1p(floor(array_max(ages) / 30)),
            "days_in_half_year": log1p(size(F.filter(ages, lambda age: age <= 182))),
            "days_in_year": log1p(size(F.filter(ages, lambda age: age <= 365))),
        }

    def build_snapshot(as_of: date) -> DataFrame:
        horizon_end = add_months(as_of, horizon_months)
        bought_again = exists("days", lambda d: (d >= as_of) & (d < horizon_end))
        existing_df = customers_df.where(array_min("days") < as_of)
        return existing_df.withColumns(
            {**build_features(as_of), "bought_again": bought_again}
        )

    as_of = add_months(cutoff, 0)
    scored_df = with_scores(
        build_snapshot(as_of),
        build_snapshot(add_months(as_of, -horizon_months)),
        list(build_features(as_of)),
        "bought_again",
    )
    return scored_df.select("customer_id", "prior_orders", "score", "bought_again")


def predict_session_conversion(
    spark: SparkSession, source: Location, cutoff: date = TRAINING_END
) -> DataFrame:
    """Predict each session's probability of leading to an order, using features known at its start."""
    shop = Shop.open(spark, source)
    features = {
        "channel": traffic_channel("utm_source"),
        "campaign": normalize_text("utm_campaign"),
        "device": normalize_text("device_type"),
        "is_repeat": col("is_repeat_session") != 0,
        "is_signed_in": col("user_id").isNotNull(),
    }
    valid_df = shop.table("website_sessions").dropna(subset=["created_at"])
    features_df = get_earliest_attributes(
        valid_df, "website_session_id", "created_at", features
    )
    conversions_df = (
        shop.table("orders")
        .groupBy("website_session_id")
        .agg(lit(True).alias("converted"))
    )
    sessions_df = materialize(
        features_df.join(conversions_df, "website_session_id", "left").fillna(
            {"converted": False}
        )
    )

    is_before_cutoff = col("created_at") < timestamp_ntz_literal(cutoff)
    scored_df = with_scores(
        sessions_df.where(~is_before_cutoff),
        sessions_df.where(is_before_cutoff),
        list(features),
        "converted",
    )
    return scored_df.select("website_session_id", "score", "converted")


def predict_refund_risk(
    spark: SparkSession,
    source: Location,
    cutoff: date = TRAINING_END,
    refund_delay: timedelta = timedelta(days=30),
) -> DataFrame:
    """Predict each new order line's refund probability, mainly from its product's refund history.

    Lines sold within `refund_delay` of the cutoff may still be refunded, so they are excluded from
    training to avoid underestimating the risk. A delay of 0 trains on every line before the cutoff.
    """
    shop = Shop.open(spark, source)
    features = {
        "product": col("product_id").cast("string"),
        "is_primary": col("is_primary_item"),
    }
    valid_df = staged(shop, "order_items").dropna(
        subset=["order_item_id", "created_at"]
    )
    # Use each line's earliest record so that later corrections cannot leak into the training data.
    features_df = get_earliest_attributes(
        valid_df, "order_item_id", "created_at", features
    )
    refunds_df = (
        shop.table("order_item_refunds")
        .groupBy("order_item_id")
        .agg(
            lit(True).alias("refunded"),
            bool_or(col("created_at") < timestamp_ntz_literal(cutoff)).alias(
                "refunded_by_cutoff"
            ),
        )
    )
    lines_df = materialize(
        features_df.join(refunds_df, "order_item_id", "left").fillna(
            False, refunds_df.columns[1:]
        )
    )

    holdout_df = lines_df.where(col("created_at") >= timestamp_ntz_literal(cutoff))
    train_df = lines_df.where(
        col("created_at") < timestamp_ntz_literal(cutoff) - refund_delay
    )
    scored_df = with_scores(
        holdout_df, train_df, list(features), "refunded_by_cutoff", caution=2.0
    )
    return scored_df.select("order_item_id", "score", "refunded")

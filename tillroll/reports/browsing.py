"""Clickstream reports: sessionization, the checkout funnel, and purchase probability per page.

A crawler session can account for a large share of all page views, so no report here sorts all of
a session's views in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillroll.functions.dates import truncate_to_month, time_bucket
from tillroll.functions.money import safe_divide
from tillroll.functions.text import normalize_page_path
from tillroll.operators.markov import compute_absorption_probabilities
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import apply_per_key
from tillroll.plans.sessions import SESSION_KEY, session_pageviews, pageview_sort_key
from tillroll.shop import Location, Shop

CART_PAGE = "/cart"
PURCHASE_PAGE = "/thank-you"

# The checkout funnel's pages, in step order.
FUNNEL_PAGES = ("/catalog", CART_PAGE, "/shipping", "/billing", PURCHASE_PAGE)


def pageview_visits(
    spark: SparkSession, source: Location, pause: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split sessions into visits at gaps longer than `pause`, with entry page and bounce flag."""
    views = session_pageviews(Shop.open(spark, source).table("website_pageviews"))
    return apply_per_key(
        [views], SESSION_KEY, lambda df: _sessionize_views(df.distinct(), pause)
    )


def _sessionize_views(views: DataFrame, pause: timedelta) -> DataFrame:
    """Group deduplicated page views into visits.

    A time bucket of length `pause` cannot contain a visit boundary. Views are therefore aggregated
    to one row per session and bucket, and only those rows, bounded by the time range, are sorted.
    """
    buckets = views.groupBy(
        SESSION_KEY, time_bucket(col("created_at"), pause).alias("slot")
    ).agg(
        F.min(pageview_sort_key()).alias("entry"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("view_count"),
    )
    session_window = Window.partitionBy(SESSION_KEY).orderBy("slot")
    is_same_visit = (
        col("entry.created_at") <= lag("ended_at").over(session_window) + pause
    )
    return (
        buckets.withColumn("starts_visit", when(is_same_visit, 0).otherwise(1))
        .withColumn(
            "visit_number", F.sum("starts_visit").over(session_window).cast("int")
        )
        .groupBy(SESSION_KEY, "visit_number")
        .agg(
            F.min("entry.created_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("view_count").alias("view_count"),
            (F.sum("view_count") == 1).alias("is_bounce"),
            F.min("entry")["page"].alias("entry_page"),
        )
    )


def checkout_funnel(
    spark: SparkSession, source: Location, pages: Sequence[str] = FUNNEL_PAGES
) -> DataFrame:
    """Count the sessions per month that reach each funnel step after all earlier steps in order."""
    views = session_pageviews(Shop.open(spark, source).table("website_pageviews"))
    step = col("step")
    reached = col("reached")
    steps = lit(list(pages))
    view_step = zeroifnull(
        array_position(steps, normalize_page_path("pageview_url"))
    ).cast("int")

    def drop_redundant_views(df: DataFrame) -> DataFrame:
        """Deduplicate views, keeping only the earliest for step 1 and for non-funnel pages."""
        grouped = df.groupBy(
            SESSION_KEY, "step", when(step > 1, col("created_at")).alias("at")
        )
        return grouped.agg(F.min("created_at").alias("created_at")).drop("at")

    ordered_views = OrderedGroups.of(
        views.select(SESSION_KEY, "created_at", view_step.alias("step")),
        key=SESSION_KEY,
        order=["created_at", "step"],
        collapse=drop_redundant_views,
    ).with_column("reached", when(step == 1, 1))
    for step_number in range(2, len(pages) + 1):
        reached_previous_step = when(reached == step_number - 1, True)
        reaches_current_step = (step == step_number) & col("on_the_way")
        ordered_views = ordered_views.with_previous(
            "on_the_way", reached_previous_step
        ).with_column(
            "reached", when(reaches_current_step, step_number).otherwise(reached)
        )

    sessions = (
        ordered_views.rows()
        .groupBy(SESSION_KEY)
        .agg(
            truncate_to_month(F.min("created_at")).alias("month"),
            zeroifnull(F.max("reached")).alias("reached"),
        )
    )
    step_counts = [
        count_if(reached >= step_number) for step_number in range(len(pages) + 1)
    ]
    counts = col("counts")
    return (
        sessions.groupBy("month")
        .agg(array(*step_counts).alias("counts"))
        .withColumn("step", explode(sequence(lit(1), lit(len(pages)))))
        .select(
            "month",
            "step",
            element_at(steps, step).alias("page"),
            counts[step].alias("sessions"),
            safe_divide(counts[step], counts[step - 1]).alias("step_rate"),
        )
    )


def page_purchase_probability(
    spark: SparkSession, source: Location, goal: str = PURCHASE_PAGE
) -> DataFrame:
    """Estimate, for each page, the probability that a visitor on it eventually makes a purchase.

    Sessions are truncated at their first purchase, and the observed page-to-page transitions are
    modeled as a Markov chain.
    """
    views = Shop.open(spark, source).table("website_pageviews").dropna()
    page = col("page")

    def deduplicate_views(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .withColumn("page", normalize_page_path("pageview_url"))
            .drop("pageview_url")
        )

    ordered_views = OrderedGroups.of(
        views,
        key=SESSION_KEY,
        order=["created_at", "website_pageview_id", "page"],
        collapse=deduplicate_views,
    )
    transitions = (
        ordered_views.with_previous("bought_before", when(page == goal, True))
        .where(col("bought_before").isNull())
        .with_next("next_state", page)
        .rows()
        .groupBy(page.alias("state"), "next_state")
        .count()
    )
    return compute_absorption_probabilities(transitions, goal).toDF(
        "page", "view_count", "probability"
    )

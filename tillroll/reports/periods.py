"""Time-based sales reports: daily calendar, weekday profile, dashboard rollups and restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    dayofyear,
    floor,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillroll.defaults import CALENDAR_DAYS, CALENDAR_START
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import (
    to_dollars_or_zero,
    safe_divide,
    share_of_total,
    total,
)
from tillroll.operators.frames import union_all
from tillroll.plans.conformed import CHANNELS, conform_table
from tillroll.plans.marts import date_dimension
from tillroll.plans.sales import (
    catalog_lines,
    dated_headers,
    aggregate_sales,
    sum_per_order,
)
from tillroll.plans.staging import staged
from tillroll.plans.summary import line_sums, order_months
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize

# Dashboard grain name -> (time unit or None, whether to group by product).
GRAINS = {
    "month_product": ("month", True),
    "month": ("month", False),
    "year_product": ("year", True),
    "year": ("year", False),
    "product": (None, True),
    "total": (None, False),
}


def daily_sales_calendar(
    spark: SparkSession,
    source: Location,
    start: date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Return zero-filled daily sales with rolling seven-day and year-to-date revenue."""
    daily_sales_df = (
        _sales_by_day(Shop.open(spark, source))
        .groupBy("date_day")
        .agg(
            count("*").alias("order_count"),
            F.sum("items_sold").alias("items_sold"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    # The windows run over the calendar, which has one row per day regardless of sales volume.
    rolling_7d_window = Window.orderBy("date_day").rowsBetween(-6, Window.currentRow)
    ytd_window = Window.partitionBy("year").orderBy("date_day")
    return (
        date_dimension(spark, start, days)
        .join(daily_sales_df, "date_day", "left")
        .select(
            "date_day",
            "is_weekend",
            zeroifnull("order_count").alias("order_count"),
            zeroifnull("items_sold").alias("items_sold"),
            to_dollars_or_zero("revenue_cents").alias("revenue"),
            to_dollars_or_zero(F.sum("revenue_cents").over(rolling_7d_window)).alias(
                "revenue_7d"
            ),
            to_dollars_or_zero(F.sum("revenue_cents").over(ytd_window)).alias(
                "revenue_ytd"
            ),
        )
    )


def weekday_sales_profile(
    spark: SparkSession,
    source: Location,
    start: date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Return day counts and average daily revenue per weekday, for each year with sales."""
    calendar_df = date_dimension(spark, start, days)
    weekday_keys = ["year", "day_of_week_num"]
    # A weekday occurs at most 53 times in a year, so its selling days fit in a 64-bit bitmask.
    week_of_year = floor((dayofyear("date_day") - 1) / 7).cast("int")
    day_bit = call_function("shiftleft", lit(1).cast("long"), week_of_year)
    sales_df = (
        _sales_by_day(Shop.open(spark, source))
        .join(broadcast(calendar_df), "date_day")
        .groupBy(*weekday_keys)
        .agg(
            bit_count(bit_or(day_bit)).alias("selling_days"),
            count_distinct("order_id").alias("order_count"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    return (
        calendar_df.groupBy(*weekday_keys, "day_of_week_name", "is_weekend")
        .agg(count("*").cast("int").alias("calendar_days"))
        .join(sales_df, weekday_keys, "left")
        .withColumn(
            "weekdays_with_sales", count("order_count").over(Window.partitionBy("year"))
        )
        .where(col("weekdays_with_sales") > 0)
        .select(
            *weekday_keys,
            "day_of_week_name",
            "is_weekend",
            "calendar_days",
            zeroifnull("selling_days").alias("selling_days"),
            zeroifnull("order_count").alias("order_count"),
            to_dollars_or_zero("revenue_cents").alias("revenue"),
            safe_divide(to_dollars_or_zero("revenue_cents"), "calendar_days").alias(
                "avg_daily_revenue"
            ),
        )
    )


def sales_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Roll up sales by month, year and product, with distinct orders and customers per grain."""
    shop = Shop.open(spark, source)
    headers_df = dated_headers(shop).select("order_id", "customer_id", "month")
    sales_df = materialize(
        aggregate_sales(headers_df, catalog_lines(shop), by=["product_name"])
    )
    group_cols = ["grain", "period", "product_name"]

    # Additive measures can be rolled up from the finest grain.
    finest_grain_df = sales_df.groupBy("month", "product_name").agg(
        F.sum("revenue_cents").alias("revenue_cents"),
        F.sum("items_sold").alias("items_sold"),
    )
    sums_df = (
        _explode_grains(finest_grain_df)
        .groupBy(*group_cols)
        .agg(
            total("revenue_cents").alias("revenue"),
            F.sum("items_sold").alias("items_sold"),
        )
    )

    # Unlike grouping sets, exploding the grains preserves partitioning. With rows partitioned by
    # order or customer, the distinct counts avoid shuffling six copies of each row.
    def count_distinct_by_grain(key: str, name: str) -> DataFrame:
        keys_df = (
            sales_df.select(key, "month", "product_name").distinct().repartition(key)
        )
        return (
            _explode_grains(keys_df)
            .groupBy(*group_cols)
            .agg(count_distinct(key).alias(name))
        )

    count_dfs = [
        count_distinct_by_grain("order_id", "order_count"),
        count_distinct_by_grain("customer_id", "customer_count"),
    ]
    measures = ["revenue", "items_sold", "order_count", "customer_count"]
    return (
        union_all([sums_df, *count_dfs])
        .groupBy(*group_cols)
        .agg(*(F.max(name).alias(name) for name in measures))
        .withColumn("avg_order_value", safe_divide("revenue", "order_count"))
    )


def monthly_sales_by_channel(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly sales and revenue share for the shop and wholesale channels.

    Revenue is gross, as in the summary, but also includes lines with unknown products. Orders
    without a parseable date are grouped under a null month so that their revenue is still reported.
    """
    shop = Shop.open(spark, source)

    def aggregate_by_month(channel: str) -> DataFrame:
        orders_df, lines_df = (
            conform_table(shop, name, channel) for name in ("orders", "order_items")
        )
        order_totals_df = sum_per_order(
            order_months(orders_df), lines_df, **line_sums()
        )
        return order_totals_df.groupBy(
            "month", lit(channel).alias("sales_channel")
        ).agg(
            count("*").alias("order_count"),
            zeroifnull(F.sum("units")).alias("items_sold"),
            zeroifnull(F.sum("revenue_cents")).alias("revenue_cents"),
        )

    revenue = col("revenue_cents")
    measures = {
        "revenue": to_dollars_or_zero(revenue),
        "avg_order_value": safe_divide(to_dollars_or_zero(revenue), "order_count"),
        "revenue_share": share_of_total(
            revenue, F.sum(revenue).over(Window.partitionBy("month"))
        ),
    }
    return (
        union_all(map(aggregate_by_month, CHANNELS))
        .withColumns(measures)
        .drop("revenue_cents")
    )


def late_line_restatements(spark: SparkSession, source: Location) -> DataFrame:
    """Return sales by order month and arrival month, flagging late lines as restatements."""
    shop = Shop.open(spark, source)
    lines_df = staged(shop, "order_items").withColumn(
        "line_month", truncate_to_month("created_at")
    )
    arrivals_df = (
        aggregate_sales(
            dated_headers(shop).select("order_id", "month"), lines_df, by=["line_month"]
        )
        .groupBy("month", greatest("month", "line_month").alias("arrival_month"))
        .agg(
            F.sum("items_sold").alias("items_sold"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    cumulative_window = Window.partitionBy("month").orderBy("arrival_month")
    return arrivals_df.select(
        "month",
        "arrival_month",
        "items_sold",
        to_dollars_or_zero("revenue_cents").alias("revenue"),
        to_dollars_or_zero(F.sum("revenue_cents").over(cumulative_window)).alias(
            "revenue_to_date"
        ),
        (col("arrival_month") > col("month")).alias("is_restatement"),
    )


def _sales_by_day(shop: Shop) -> DataFrame:
    headers_df = dated_headers(shop).select(
        "order_id", col("order_date").alias("date_day")
    )
    return aggregate_sales(headers_df, staged(shop, "order_items"))


def _explode_grains(df: DataFrame) -> DataFrame:
    """Emit each row once per grain, with `month` and `product_name` rolled up to that grain."""
    grain_structs = [
        struct(
            lit(grain).alias("grain"),
            (trunc("month", unit) if unit else lit(None).cast("date")).alias("period"),
            when(lit(per_product), col("product_name")).alias("product_name"),
        )
        for grain, (unit, per_product) in GRAINS.items()
    ]
    passthrough_cols = [
        name for name in df.columns if name not in ("month", "product_name")
    ]
    return df.select(*passthrough_cols, inline(array(*grain_structs)))

"""Anomaly detection on daily units sold, for the whole shop and per product."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofweek,
    explode,
    greatest,
    lit,
    log,
    median,
    month,
    sequence,
    signum,
    sqrt,
    when,
)

from tillroll.learning.seasons import predict_expected_counts
from tillroll.operators.frames import create_small_df
from tillroll.plans.sales import dated_headers, product_names, aggregate_sales
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize

# Days on each side of the rolling window for a product's baseline, so that it tracks slow trends.
_BASELINE_WINDOW_DAYS = 60
# Shrinkage prior: a product's seasonal or weekday factor gets half weight at this many units.
_FACTOR_PRIOR_UNITS = 50
# Early sales followed by a gap longer than this are assumed to have placeholder dates, such as 1970.
_PRE_TRADING_GAP = timedelta(days=366)


def detect_sales_anomalies(
    spark: SparkSession,
    source: Location,
    threshold: float = 5.0,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row per day and product, or whole shop, with anomalous units sold.

    `score` is the deviation from `expected_items`, scaled by the noise of the series. A row is
    returned if its absolute score is at least `threshold`. `finding` is 'no_sales', 'drop' or
    'surge'. If `shop_wide` is true, the whole shop was anomalous that day, which suggests a missed
    or duplicate load or a closure. Otherwise the anomaly is product-specific, such as a stock-out
    or a promotion.

    Every day from the start of trading through `as_of` is scored, so pass the last day that should
    have been loaded to detect a stalled load. It defaults to the latest sales date that is not in
    the future. A day with sales outside that range is reported as 'stray_date', with a null score.
    """
    shop = Shop.open(spark, source)
    headers = dated_headers(shop).select("order_id", col("order_date").alias("day"))
    daily_sales = materialize(
        aggregate_sales(headers, staged(shop, "order_items"), by=["product_id"])
        .groupBy("product_id", "day")
        .agg(F.sum("items_sold").alias("items_sold"))
    )

    units_by_day = dict(daily_sales.groupBy("day").agg(F.sum("items_sold")).collect())
    totals = _get_daily_units(units_by_day, as_of)
    trading_days = set(totals.index.date)
    out_of_range_days = create_small_df(
        spark,
        (
            (day, units, 0.0, True, "shop")
            for day, units in units_by_day.items()
            if day not in trading_days
        ),
        "day date, items_sold bigint, expected_items double, shop_wide boolean, scope string",
    )
    expected = predict_expected_counts(totals, totals.index, by_weekday=True)
    shop_days = _with_anomaly_score(
        create_small_df(
            spark,
            zip(
                totals.index.date,
                totals.tolist(),
                expected.tolist(),
                [None] * len(totals),
            ),
            "day date, items_sold bigint, expected_items double, product_id bigint",
        )
    ).withColumn("shop_wide", F.abs("score") >= threshold)

    date_bounds = min(trading_days, default=date.today()), max(
        trading_days, default=date.today()
    )
    product_days = _with_anomaly_score(
        _estimate_product_baselines(daily_sales, shop_days, *date_bounds)
    )
    product_days = product_days.join(product_names(shop), "product_id", "left")

    finding = (
        when(col("score").isNull(), "stray_date")
        .when(col("items_sold") == 0, "no_sales")
        .when(col("score") < 0, "drop")
        .otherwise("surge")
    )
    return (
        shop_days.withColumn("scope", lit("shop"))
        .unionByName(
            product_days.withColumn("scope", lit("product")), allowMissingColumns=True
        )
        .where(F.abs("score") >= threshold)
        .unionByName(out_of_range_days, allowMissingColumns=True)
        .select(
            col("day").alias("sales_date"),
            "scope",
            "product_id",
            "product_name",
            "items_sold",
            "expected_items",
            "score",
            finding.alias("finding"),
            "shop_wide",
        )
    )


def _get_daily_units(units_by_day: dict[date, int], as_of: date | None) -> pd.Series:
    """Return daily units from the start of trading through `as_of`, filling missing days with 0."""
    days = sorted(day for day in units_by_day if day <= (as_of or date.today()))
    if not days:
        return pd.Series([], index=pd.DatetimeIndex([]), dtype="int64")
    gap_ends = [
        day for prev_day, day in pairwise(days) if day - prev_day > _PRE_TRADING_GAP
    ]
    # A gap in the later half of the sales dates is treated as an outage and is still scored.
    first_day = max(
        (day for day in gap_ends if day <= days[len(days) // 2]), default=days[0]
    )
    date_index = pd.date_range(first_day, as_of or days[-1], unit="s")
    return pd.Series(
        [units_by_day.get(day, 0) for day in date_index.date],
        index=date_index,
        dtype="int64",
    )


def _estimate_product_baselines(
    daily_sales: DataFrame, shop_days: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Fit the shop's baseline to each product's daily sales, starting from its first sale.

    Every window is partitioned by product, so its size is bounded by the number of days.
    """
    shop_baseline = shop_days.select("day", "expected_items", "shop_wide")
    series = (
        daily_sales.where(
            col("day").between(first_day, last_day) & col("product_id").isNotNull()
        )
        .groupBy("product_id")
        .agg(F.min("day").alias("first_day"))
        .select(
            "product_id", explode(sequence("first_day", lit(last_day))).alias("day")
        )
        .join(daily_sales, ["product_id", "day"], "left")
        .fillna({"items_sold": 0})
        .join(broadcast(shop_baseline), "day")
        .repartition("product_id")
    )

    def adjust_baseline(
        df: DataFrame, window: WindowSpec, prior_units: float
    ) -> DataFrame:
        """Scale by the leave-one-out actual/expected ratio, excluding shop-wide anomalies."""

        def sum_other_days(column: str) -> Column:
            contribution = when(col("shop_wide"), 0).otherwise(col(column))
            return F.sum(contribution).over(window) - contribution + prior_units

        factor = sum_other_days("items_sold") / sum_other_days("expected_items")
        return df.withColumn("expected_items", col("expected_items") * factor)

    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy("day")
        .rowsBetween(-_BASELINE_WINDOW_DAYS, _BASELINE_WINDOW_DAYS)
    )
    series = adjust_baseline(series, rolling_window, prior_units=1)
    series = adjust_baseline(
        series, Window.partitionBy("product_id", month("day")), _FACTOR_PRIOR_UNITS
    )
    return adjust_baseline(
        series, Window.partitionBy("product_id", dayofweek("day")), _FACTOR_PRIOR_UNITS
    )


def _with_anomaly_score(series: DataFrame) -> DataFrame:
    """Add `score`: the Poisson deviance residual, scaled down for overdispersed series."""
    observed = col("items_sold")
    expected = col("expected_items")
    log_ratio = when(observed > 0, log(observed / expected)).otherwise(0)
    deviance = 2 * (observed * log_ratio - (observed - expected))
    residual = signum(observed - expected) * sqrt(greatest(deviance, lit(0.0)))
    # For Gaussian noise, the standard deviation is 1.4826 times the median absolute residual.
    robust_std = 1.4826 * median(F.abs(residual)).over(Window.partitionBy("product_id"))
    return series.withColumn("score", residual / greatest(robust_std, lit(1.0)))

"""Revenue forecasts per product."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    greatest,
    inline,
    lit,
    struct,
)

from tillroll.defaults import TRAINING_END, TRAINING_START
from tillroll.functions.dates import add_months
from tillroll.functions.money import to_dollars_or_zero
from tillroll.learning.seasons import predict_expected_counts
from tillroll.operators.frames import create_small_df
from tillroll.reports.products import aggregate_product_months
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize

# Half-life of the exponential decay applied to monthly sales when computing a product's share.
_HALF_LIFE = timedelta(days=240)


def forecast_product_revenue(
    spark: SparkSession,
    source: Location,
    start: date = TRAINING_START,
    cutoff: date = TRAINING_END,
    horizon_months: int = 6,
) -> DataFrame:
    """Return forecast and actual revenue per product for the months starting at `cutoff`.

    Most products sell too little to estimate their own seasonality, so the forecast is top-down:
    total units are forecast from trend and seasonality, allocated by each product's recent share,
    and valued at its recent price. The forecast is the median, which minimizes absolute error and
    is 0 for products that rarely sell.
    """
    start = add_months(start, 0)
    cutoff = add_months(cutoff, 0)
    monthly_df = materialize(
        aggregate_product_months(Shop.open(spark, source)).where(col("month") >= start)
    )
    history_df = monthly_df.where(col("month") < cutoff)

    monthly_units = dict(history_df.groupBy("month").agg(F.sum("items_sold")).collect())
    shop_forecast = _forecast_shop_units(monthly_units, cutoff, horizon_months)
    products_df = _recent_shares_and_prices(history_df, monthly_units, cutoff)
    # Approximate the Poisson median as floor(mean + 1/3), which is accurate to within one unit.
    median_units = floor(col("shop_units") * col("share") + 1 / 3)
    forecast = F.round(greatest(median_units * col("price"), lit(0.0)), 2)
    return (
        products_df.select("*", inline(shop_forecast))
        .join(monthly_df, ["product_name", "month"], "left")
        .select(
            "product_name",
            "month",
            forecast.alias("forecast_revenue"),
            to_dollars_or_zero("revenue_cents").alias("actual_revenue"),
        )
    )


def _forecast_shop_units(
    monthly_units: Mapping[date, int], cutoff: date, horizon_months: int
) -> Column:
    """Forecast total units from `monthly_units` as an array of (`month`, `shop_units`) structs."""
    training_months = pd.date_range(
        min(monthly_units, default=cutoff), add_months(cutoff, -1), freq="MS"
    )
    history = pd.Series(
        [monthly_units.get(month.date(), 0) for month in training_months],
        index=training_months,
    )
    forecast_months = pd.date_range(cutoff, periods=horizon_months, freq="MS")
    predictions = zip(
        forecast_months.date, predict_expected_counts(history, forecast_months).tolist()
    )
    return array(
        *(
            struct(lit(m).alias("month"), lit(n).alias("shop_units"))
            for m, n in predictions
        )
    )


def _recent_shares_and_prices(
    history_df: DataFrame, monthly_units: Mapping[date, int], cutoff: date
) -> DataFrame:
    """Compute each product's recency-weighted `share` of total units and average `price`.

    The denominator starts at the product's first sales month, so new products are not diluted.
    """
    decay = {month: 0.5 ** ((cutoff - month) / _HALF_LIFE) for month in monthly_units}
    weights_df = create_small_df(
        history_df.sparkSession,
        [
            (
                m,
                decay[m],
                sum(decay[n] * monthly_units[n] for n in monthly_units if n >= m),
            )
            for m in monthly_units
        ],
        "month date, weight double, shop_units_since double",
    )
    weighted_units = F.sum(col("weight") * col("items_sold"))
    products_df = (
        history_df.join(broadcast(weights_df), "month")
        .groupBy("product_name")
        .agg(
            (weighted_units / F.max("shop_units_since")).alias("share"),
            (F.sum(col("weight") * col("revenue_cents")) / weighted_units / 100).alias(
                "price"
            ),
        )
    )
    [(total_share,)] = products_df.agg(F.sum("share")).collect()
    return products_df.withColumn("share", col("share") / (total_share or 1.0))

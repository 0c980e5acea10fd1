"""Customer segments for campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillroll.concurrency import run_concurrently
from tillroll.defaults import SCORING_DATE
from tillroll.reports.customers import compute_rfm_metrics
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "revenue")
# K-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def customer_segments(
    spark: SparkSession,
    source: Location,
    as_of: date = SCORING_DATE,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM) using k-means.

    Features are log-transformed and standardized so that no single feature or big spender
    dominates. K-means is fitted on the distinct points, weighted by customer count, and each
    customer is then assigned to the nearest center. Segment 0 has the lowest spending.
    """
    rfm_df = materialize(compute_rfm_metrics(Shop.open(spark, source), as_of))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    features = _standardize_features(rfm_df, log_features)
    if features is None:
        return rfm_df.withColumn("segment", lit(0))

    def squared_distance(center: list[float]) -> Column:
        return sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(features, center)
        )

    centers = sorted(
        _fit_cluster_centers(rfm_df, features, segments, seed),
        key=lambda center: center[::-1],
    )
    distances = [
        struct(squared_distance(c), lit(i).alias("segment"))
        for i, c in enumerate(centers)
    ]
    return rfm_df.withColumn("segment", array_min(array(*distances))["segment"])


def _fit_cluster_centers(
    df: DataFrame, features: list[Column], num_clusters: int, seed: int
) -> list[list[float]]:
    points_df = df.groupBy(array(*features).alias("features")).agg(
        count("*").alias("weight")
    )
    points_df = materialize(
        points_df.withColumn("features", array_to_vector("features"))
    )

    def fit(run_seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=run_seed,
            weightCol="weight",
            maxIter=100,
            tol=1e-3,
            solver="row",
        )
        return kmeans.fit(points_df)

    models = run_concurrently(
        df.sparkSession, range(seed, seed + _NUM_RESTARTS), fit
    ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best_model.clusterCenters()]


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column] | None:
    """Scale features to mean 0 and variance 1, or to 0 if constant. Return None if `df` is empty."""
    moments = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if moments[0][0] is None:
        return None
    return [
        (feature - mean) * (1 / stddev if stddev > 1e-12 else 0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]

"""Logistic regression shared by the propensity jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.sources.scratch import materialize, new_scratch_path

_NUM_HASHED_FEATURES = 2**15


def with_scores(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    caution: float = 1.0,
) -> DataFrame:
    """Fit on `train_df` and add a `score` to `df`: the probability that `label_col` is true.

    Numeric features are continuous; string and boolean features are categorical. Categories are
    hashed, so no vocabulary is needed and null or unseen values contribute nothing. `caution` is
    the L2 regularization strength, which shrinks the coefficients of rare categories towards 0.

    Identical training rows are aggregated into weighted rows so the fit avoids the full table.
    """
    weighted_df = materialize(
        train_df.groupBy(*features, col(label_col).cast("double").alias("label")).agg(
            count("*").alias("weight")
        )
    )
    [(total, positives)] = weighted_df.agg(
        F.sum("weight"), F.sum(col("weight") * col("label"))
    ).collect()
    if not positives or positives == total:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        return df.withColumn("score", lit(((positives or 0) + 1) / ((total or 0) + 2)))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=caution / total, standardization=False, maxIter=60
    )
    # Save and reload: a freshly fitted model references the session, which is not always serializable.
    model_path = new_scratch_path(df.sparkSession, "model")
    regression.fit(
        hasher.transform(weighted_df.sortWithinPartitions(*weighted_df.columns))
    ).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(hasher.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )

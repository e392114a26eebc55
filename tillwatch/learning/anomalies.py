"""Unsupervised anomaly detection on customer features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop

from tillwatch.learning.points import PURCHASE_FEATURES, log_scale
from tillwatch.sources.folders import materialize

ANOMALY_FEATURES = (*PURCHASE_FEATURES, "max_daily_transactions")
# Keeps the covariance matrix invertible when a feature is constant or collinear with the others.
RIDGE = 1e-6
# The 99.9th percentile of the squared distance for normally distributed data in five dimensions.
ANOMALY_THRESHOLD = 20.5


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Compute each customer's squared Mahalanobis distance from the mean of all customers.

    A single aggregation estimates the mean and covariance. The distance is then a plain column expression.
    """
    log_features = materialize(
        features.select("customer_id", *log_scale(ANOMALY_FEATURES))
    )
    moments = log_features.agg(
        array(*map(avg, ANOMALY_FEATURES)),
        array(
            *(
                covar_pop(row, column)
                for row in ANOMALY_FEATURES
                for column in ANOMALY_FEATURES
            )
        ),
    ).first()
    mean, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = covariance.reshape(
        len(ANOMALY_FEATURES), len(ANOMALY_FEATURES)
    ) + RIDGE * np.eye(len(ANOMALY_FEATURES))

    # After whitening, the distance is a sum of squares, so it is guaranteed to be non-negative.
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    deviations = [
        col(name) - feature_mean
        for name, feature_mean in zip(ANOMALY_FEATURES, mean.tolist())
    ]
    whitened = (
        sum(deviation * weight for deviation, weight in zip(deviations, weights))
        for weights in whitening.tolist()
    )
    scored = log_features.select(
        "customer_id", sum(F.pow(value, 2) for value in whitened).alias("anomaly_score")
    )
    return scored.withColumn("is_anomaly", col("anomaly_score") > ANOMALY_THRESHOLD)

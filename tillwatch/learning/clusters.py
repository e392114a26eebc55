"""Segment customers by purchase behaviour using k-means."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillwatch.learning.points import PURCHASE_FEATURES, log_scale
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import materialize_counted

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITS = 3
# Convergence is reached once no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-3

Centroids = list[list[float]]

_FEATURE_INDICES = range(len(PURCHASE_FEATURES))


@dataclass(frozen=True)
class ClusteringModel:
    """Fitted per-feature scaling parameters and cluster centroids (the mean of each cluster's members)."""

    means: list[float]
    scales: list[float]
    centres: Centroids

    SCHEMA = "means array<double>, scales array<double>, centres array<array<double>>"

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Assign customers to the nearest fitted centroid, so cluster ids stay comparable across runs."""
        return _assign_clusters(
            _standardise_features(
                _log_scale_features(metrics), self.means, self.scales
            ),
            self.centres,
            self.centres,
        )


def cluster_customers(
    metrics: DataFrame, num_clusters: int = 5
) -> tuple[DataFrame, ClusteringModel]:
    """Return each customer's cluster and squared distance to its centroid, along with the fitted model.

    Fewer than `num_clusters` clusters are produced only if there are fewer distinct points than that.
    """
    log_features, customer_count = materialize_counted(_log_scale_features(metrics))
    means, scales = log_features.agg(
        array(*(coalesce(avg(name), lit(0.0)) for name in PURCHASE_FEATURES)),
        array(
            *(
                when(F.min(name) < F.max(name), 1 / stddev_pop(name)).otherwise(0.0)
                for name in PURCHASE_FEATURES
            )
        ),
    ).first()
    points = _standardise_features(log_features, means, scales)
    if customer_count:
        assignment_centroids, centroids = _refine_centroids(
            points, _select_initial_centroids(points, num_clusters), num_clusters
        )
    else:
        assignment_centroids = centroids = [[0.0] * len(PURCHASE_FEATURES)]
    return _assign_clusters(points, assignment_centroids, centroids), ClusteringModel(
        means, scales, centroids
    )


def _log_scale_features(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "customer_id", "customer_segment", *log_scale(PURCHASE_FEATURES)
    )


def _standardise_features(
    log_features: DataFrame, means: list[float], scales: list[float]
) -> DataFrame:
    standardised = (
        (col(name) - mean) * scale
        for name, mean, scale in zip(PURCHASE_FEATURES, means, scales)
    )
    return log_features.select(
        "customer_id", "customer_segment", array(*standardised).alias("point")
    )


def _assign_clusters(
    points: DataFrame, assignment_centroids: Centroids, centroids: Centroids
) -> DataFrame:
    return (
        points.withColumn(
            "cluster_id", _nearest_centroid(assignment_centroids)["cluster_id"]
        )
        .withColumn(
            "squared_distance", _squared_distance(lit(centroids)[col("cluster_id")])
        )
        .drop("point")
    )


def _squared_distance(centroid: Column) -> Column:
    return sum(
        F.pow(col("point")[index] - centroid[index], 2) for index in _FEATURE_INDICES
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its `cluster_id`."""
    candidates = (
        struct(
            _squared_distance(lit(centroid)).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _select_initial_centroids(points: DataFrame, num_clusters: int) -> Centroids:
    vectors = points.select(array_to_vector(col("point")).alias("features"))

    def fit_kmeans(seed: int) -> tuple[float, Centroids]:
        model = KMeans(k=num_clusters, seed=seed, tol=TOLERANCE, maxIter=100).fit(
            vectors
        )
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    return min(
        run_concurrently(
            points.sparkSession,
            (partial(fit_kmeans, seed) for seed in range(NUM_INITS)),
        )
    )[1]


def _refine_centroids(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> tuple[Centroids, Centroids]:
    """Iterate to convergence; return the centroids used for the final assignment and the exact cluster means.

    MLlib may leave a cluster empty. It is then reseeded with the point farthest from its assigned centroid.
    """
    while True:
        summaries = _summarize_clusters(points, centroids)
        means = [summary.mean for summary in summaries]
        splittable_ids = [
            summary.cluster_id for summary in summaries if any(summary.extent)
        ]
        if len(means) < num_clusters and splittable_ids:
            nearest = _nearest_centroid(centroids)
            farthest = (
                points.filter(nearest["cluster_id"].isin(splittable_ids))
                .orderBy(nearest["distance"].desc())
                .first()
            )
            centroids = [*means, farthest.point]
        elif len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=TOLERANCE
        ):
            return centroids, means
        else:
            centroids = means


def _summarize_clusters(points: DataFrame, centroids: Centroids) -> list[Row]:
    """Return the per-feature `mean` and range (`extent`) of each non-empty cluster, ordered by cluster id."""
    coordinates = [col("point")[index] for index in _FEATURE_INDICES]
    summaries = points.groupBy(
        _nearest_centroid(centroids)["cluster_id"].alias("cluster_id")
    ).agg(
        array(*map(avg, coordinates)).alias("mean"),
        array(
            *(F.max(coordinate) - F.min(coordinate) for coordinate in coordinates)
        ).alias("extent"),
    )
    return sorted(summaries.collect())

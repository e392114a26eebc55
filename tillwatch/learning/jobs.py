"""Machine learning jobs that run on a directory of input tables."""

from __future__ import annotations

import logging
from dataclasses import astuple
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwatch.learning import anomalies, churn, classifier, clusters, weights
from tillwatch.plans.shop import Shop
from tillwatch.risk.features import build_features
from tillwatch.sources.folders import Scratch, materialize
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import literal_table

logger = logging.getLogger(__name__)

_EVALUATION_SCHEMA = "model_path string, test_customers bigint, test_fraudulent bigint, model_auc double, rule_auc double"


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = classifier.TEST_START_DATE,
) -> DataFrame:
    """Train a fraud classifier on investigator-labeled cases and return each customer's fraud probability.

    Cases decided before `test_from` are used for training and later ones for testing. The model is saved under
    `models/`, and `fraud_model_quality` compares its test metrics with those of the rule score.
    """
    shop = Shop(spark, data_dir)
    store = TableStore.for_job(spark, "fraud_classifier", output_dir)
    model_folder = store.folder / "models" / f"fraud-{uuid4().hex}"
    customers = materialize(
        classifier.build_labeled_dataset(
            shop.assessed, shop.table("fraud_cases"), test_from
        )
    )
    scored = classifier.train_and_score(customers, model_folder.path)
    stored = store.replace(
        "fraud_probabilities",
        scored.select(
            "customer_id", "data_split", "label", "fraud_probability", "rule_score"
        ),
    )
    metrics = classifier.evaluate_holdout(stored)
    logger.info("fraud model: %s", metrics)
    model_path = model_folder.path if model_folder.names() else None
    store.replace(
        "fraud_model_quality",
        literal_table(spark, [(model_path, *metrics.values())], _EVALUATION_SCHEMA),
    )
    return stored.drop("rule_score")


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_cutoff: datetime = churn.TRAIN_CUTOFF,
    score_cutoff: datetime = churn.SCORE_CUTOFF,
    horizon_days: int = churn.HORIZON_DAYS,
) -> DataFrame:
    """Predict which buyers are likely to make no purchase in the next month, for the retention team.

    Trains on the buyers at `train_cutoff` and returns each buyer at `score_cutoff` with a churn probability and the
    observed outcome. The model is saved under `models/`; `churn_model_quality` compares it with two baselines.
    """
    churn.validate_no_leakage(train_cutoff, score_cutoff, horizon_days)
    shop = Shop(spark, data_dir)
    store = TableStore.for_job(spark, "churn_risk", output_dir)
    model_folder = store.folder / "models" / f"churn-{uuid4().hex}"
    cutoffs = {"train": train_cutoff, "score": score_cutoff}
    with Scratch(spark) as scratch:
        features = scratch.table(
            churn.build_churn_features(
                shop.profiles, shop.table("checkouts"), cutoffs, horizon_days
            )
        )
        scored, base_rate = churn.train_and_score(
            *(features.filter(features.cutoff == name) for name in cutoffs),
            model_folder.path,
        )
        predictions = scored.select(
            "customer_id", "recent_purchases", "churned", "churn_probability"
        )
        stored = store.replace("churn_probabilities", predictions)
    metrics = churn.quality(stored, base_rate)
    logger.info("churn model: %s", metrics)
    schema = ", ".join(["model_path string", *(f"{name} double" for name in metrics)])
    model_path = model_folder.path if model_folder.names() else None
    store.replace(
        "churn_model_quality",
        literal_table(spark, [(model_path, *metrics.values())], schema),
    )
    return stored


def learned_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the configured risk weights by regressing fraud labels on the six dimension scores.

    Returns the intercept and one coefficient per dimension. The result is empty unless both classes are present.
    """
    shop = Shop(spark, data_dir)
    return weights.fit_weights(
        shop.assessed, shop.table("fraud_cases"), shop.settings.weights
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five groups with k-means, for comparison with the fixed segments.

    Returns each customer's cluster and squared distance to its centroid. The scaling parameters and centroids
    are saved as `cluster_model`.
    """
    assignments, model = clusters.cluster_customers(Shop(spark, data_dir).metrics)
    model_df = literal_table(spark, [astuple(model)], model.SCHEMA)
    TableStore.for_job(spark, "customer_clusters", output_dir).replace(
        "cluster_model", model_df
    )
    return assignments


def customer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customers with an unusual combination of orders, spend and velocity, without rules or labels.

    Returns each customer's squared Mahalanobis distance from the mean, and whether it exceeds the anomaly
    threshold.
    """
    return anomalies.compute_anomaly_scores(
        build_features(Shop(spark, data_dir).assessed)
    )

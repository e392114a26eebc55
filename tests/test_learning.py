"""Tests for the ML jobs against NumPy reference implementations and held-out cases. All customers are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.support import collect_rows, run_sql, write_tables
from tillwatch.learning import anomalies, classifier, clusters, jobs
from tillwatch.learning.points import PURCHASE_FEATURES
from tillwatch.plain_sql import load_statement
from tillwatch.plans.shop import Shop
from tillwatch.risk.rules import COMPONENTS


def index_by_customer(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).set_index("customer_id").sort_index()


def load_log_features(data_dir: str, columns) -> np.ndarray:
    return np.log1p(
        index_by_customer(run_sql(data_dir, load_statement("ml_features")))[
            list(columns)
        ]
        .clip(lower=0)
        .to_numpy()
    )


def auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.astype(float).rank()
    positives = labels.astype(bool)
    return (ranks[positives].mean() - (positives.sum() + 1) / 2) / (~positives).sum()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 5:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == cluster_id].mean(axis=0)
                for cluster_id in np.unique(labels)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    actual = index_by_customer(collect_rows(jobs.customer_anomalies(spark, data_dir)))
    points = load_log_features(data_dir, anomalies.ANOMALY_FEATURES)
    deviations = points - points.mean(axis=0)
    covariance = np.cov(points.T, bias=True) + 1e-6 * np.eye(5)
    expected = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(axis=1)
    np.testing.assert_allclose(actual.anomaly_score, expected, rtol=1e-8)
    assert list(actual.is_anomaly) == list(expected > 20.5)


def test_learned_weights_minimize_regularized_log_loss(spark, data_dir):
    labels_sql = "SELECT customer_id, bool_or(is_fraud) AS label FROM fraud_cases GROUP BY ALL HAVING label NOT NULL"
    labeled = index_by_customer(
        run_sql(
            data_dir,
            f"FROM ({load_statement('fraud_scores')}) NATURAL JOIN ({labels_sql})",
        )
    )
    features = np.column_stack(
        [np.ones(len(labeled)), labeled[list(COMPONENTS)].astype(float)]
    )
    penalty = np.diag([0] + [0.001] * 6) * len(labeled)
    expected = np.zeros(7)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-features @ expected))
        gradient = (
            features.T @ (probability - labeled.label.to_numpy(float))
            + penalty @ expected
        )
        expected -= np.linalg.solve(
            features.T * (probability * (1 - probability)) @ features + penalty,
            gradient,
        )

    terms = jobs.learned_risk_weights(spark, data_dir).collect()
    assert [term.term for term in terms] == ["intercept", *COMPONENTS]
    assert [term.default_weight for term in terms[:2]] == [None, Decimal("0.25")]
    np.testing.assert_allclose(
        [term.coefficient for term in terms], expected, rtol=0, atol=1e-8
    )


def test_k_means_converges_with_cost_close_to_reference(spark, store, data_dir):
    actual = index_by_customer(
        collect_rows(jobs.customer_clusters(spark, data_dir, store.folder.path))
    )
    log_features = load_log_features(data_dir, PURCHASE_FEATURES)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = actual.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = squared_distances(points, centroids)
    np.testing.assert_allclose(
        actual.squared_distance, distances[np.arange(len(points)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert actual.squared_distance.sum() <= 1.25 * min(
        k_means_cost(points, seed) for seed in range(10)
    )

    model_row = store.read("cluster_model").first()
    np.testing.assert_allclose(
        (log_features - model_row.means) * model_row.scales, points, atol=1e-9
    )
    np.testing.assert_allclose(model_row.centres, centroids, atol=1e-9)
    predictions = index_by_customer(
        collect_rows(
            clusters.ClusteringModel(*model_row).assign(Shop(spark, data_dir).metrics)
        )
    )
    assert list(predictions.cluster_id) == list(distances.argmin(axis=1))


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_up_to_k_distinct_points_get_one_cluster_each(spark, distinct_points):
    metrics_df = spark.range(3000).selectExpr(
        "id AS customer_id",
        "'new' AS customer_segment",
        f"least(id, {distinct_points - 1}) AS total_orders",
        *(f"0.1D AS {feature}" for feature in PURCHASE_FEATURES[1:]),
    )
    actual = clusters.cluster_customers(metrics_df)[0].collect()
    assert {row.cluster_id for row in actual} == set(range(distinct_points))
    assert max(row.squared_distance for row in actual) < 1e-12


def test_classifier_is_calibrated_and_no_worse_than_rule_baseline(
    spark, store, sample_dir
):
    scored = index_by_customer(
        collect_rows(jobs.fraud_classifier(spark, sample_dir, store.folder.path))
    )
    scored = scored.join(
        index_by_customer(run_sql(sample_dir, load_statement("fraud_scores"))),
        how="outer",
    )
    train = scored[scored.data_split == "train"]
    test = scored[scored.data_split == "test"]
    model_auc = auc(test.fraud_probability, test.label)
    rule_auc = auc(test.composite_risk_score, test.label)
    assert scored.fraud_probability.between(0, 1).all()
    assert train.fraud_probability.mean() == pytest.approx(
        train.label.mean(), abs=0.005
    )
    assert model_auc >= rule_auc - 0.03

    report = store.read("fraud_model_quality").first()
    assert (report.model_auc, report.rule_auc) == pytest.approx((model_auc, rule_auc))
    assert PipelineModel.load(report.model_path).stages[-1].numFeatures == 18


def test_later_fraud_cases_do_not_leak_into_training_labels(spark, tmp_path):
    train_time = datetime(2025, 5, 31, 23, 59)
    test_time = classifier.TEST_START_DATE
    cases = [
        (1, False, train_time),
        (1, True, test_time),
        (2, False, test_time),
        (2, True, test_time),
        (3, True, None),
        (3, None, train_time),
        (4, False, train_time),
        (4, True, train_time),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_customers=[
            {"customer_id": customer_id, "email": "a@shop.example"}
            for customer_id in (1, 2, 3, 4)
        ],
        fraud_cases=[
            dict(zip(("customer_id", "is_fraud", "decided_at"), case)) for case in cases
        ],
    )
    shop = Shop(spark, data_dir)
    labeled_df = classifier.build_labeled_dataset(
        shop.assessed, shop.table("fraud_cases")
    ).orderBy("customer_id")
    assert labeled_df.select("data_split", "label").collect() == [
        ("train", False),
        ("test", True),
        ("unlabelled", None),
        ("train", True),
    ]


def test_single_class_training_set_falls_back_to_base_rate(spark, tmp_path):
    customers_df = spark.sql(
        "VALUES ('train', true), ('test', false) AS customers(data_split, label)"
    )
    scored_df = classifier.train_and_score(customers_df, str(tmp_path / "model"))
    assert [row.fraud_probability for row in scored_df.collect()] == [1.0, 1.0]


@pytest.mark.parametrize(
    "job",
    [
        jobs.fraud_classifier,
        jobs.learned_risk_weights,
        jobs.customer_clusters,
        jobs.customer_anomalies,
    ],
)
def test_ml_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

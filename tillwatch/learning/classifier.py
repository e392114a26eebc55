"""Train and evaluate a fraud classifier on labeled cases, using a time-based train/test split."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from tillwatch.functions.clock import timestamp_ntz_literal
from tillwatch.risk.features import FEATURES, feature_columns

logger = logging.getLogger(__name__)

TEST_START_DATE = datetime(2025, 6, 1)

# Unbounded features; without log scaling, a guest account or a placeholder age would dominate a linear model.
_LONG_TAILED_FEATURES = (
    "age",
    "total_spent",
    "total_orders",
    "avg_order_value",
    "customer_activity_score",
    "max_daily_transactions",
    "avg_daily_transactions",
)
# Strength of the L2 prior, expressed as an equivalent number of training customers.
_PRIOR_CUSTOMERS = 20


def build_labeled_dataset(
    assessed: DataFrame, fraud_cases: DataFrame, test_from: datetime = TEST_START_DATE
) -> DataFrame:
    """Return each customer's features and rule score with `data_split` and `label`.

    Customers with a case decided before `test_from` form the training split and are labeled from those cases only.
    """
    decided_cases = fraud_cases.filter(
        col("is_fraud").isNotNull() & col("decided_at").isNotNull()
    )
    labels = decided_cases.groupBy("customer_id").agg(
        bool_or(
            when(col("decided_at") < timestamp_ntz_literal(test_from), col("is_fraud"))
        ).alias("early_label"),
        bool_or("is_fraud").alias("any_label"),
    )
    split = (
        when(isnotnull("early_label"), "train")
        .when(isnotnull("any_label"), "test")
        .otherwise("unlabelled")
    )
    return assessed.join(labels, "customer_id", "left").select(
        "customer_id",
        split.alias("data_split"),
        coalesce("early_label", "any_label").alias("label"),
        col("composite_risk_score").cast("double").alias("rule_score"),
        *feature_columns(),
    )


def fit(train_df: DataFrame, train_count: int) -> PipelineModel:
    """Fit a ridge logistic regression. The intercept is unpenalized, so the mean prediction equals the fraud rate."""
    log_exprs = ", ".join(
        f"sign({name}) * log1p(abs({name})) AS log_{name}"
        for name in _LONG_TAILED_FEATURES
    )
    input_cols = [
        f"log_{name}" if name in _LONG_TAILED_FEATURES else name for name in FEATURES
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        LogisticRegression(labelCol="target", regParam=_PRIOR_CUSTOMERS / train_count),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("target", col("label").cast("double"))
    )


def predict(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Score customer feature rows and add `fraud_probability`."""
    return model.transform(customers).select(
        *customers.columns,
        vector_to_array(col("probability"))[1].alias("fraud_probability"),
    )


def train_and_score(customers: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training split from `build_labeled_dataset`, save the model, then reload it and score all rows.

    If a class is missing from the training split, no model is fitted and every row gets the training fraud rate.
    """
    train_df = customers.filter(col("data_split") == "train")
    train_count, fraud_count = train_df.agg(count("*"), count_if("label")).first()
    if fraud_count in (0, train_count):
        logger.warning(
            "no model: %d of %d training customers are fraudulent",
            fraud_count,
            train_count,
        )
        return customers.withColumn(
            "fraud_probability", lit(fraud_count / max(train_count, 1))
        )
    fit(train_df, train_count).save(model_path)
    return predict(PipelineModel.load(model_path), customers)


def evaluate_holdout(scored: DataFrame) -> dict[str, float | None]:
    """Return the test split's customer and fraud counts, and the ROC AUC of the model and of the rule score."""
    test_df = scored.filter(col("data_split") == "test")
    test_count, fraud_count = test_df.agg(count("*"), count_if("label")).first()
    return {
        "test_customers": test_count,
        "test_fraudulent": fraud_count,
        "model_auc": area_under_roc(test_df, col("fraud_probability"), col("label")),
        "rule_auc": area_under_roc(test_df, col("rule_score"), col("label")),
    }


def area_under_roc(df: DataFrame, score: Column, label: Column) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None unless both classes are present."""
    score_and_labels = df.select(
        score.cast("double").alias("score"), label.cast("double").alias("label")
    )
    if score_and_labels.agg(F.min("label") < F.max("label")).first()[0]:
        return BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(score_and_labels)
    return None

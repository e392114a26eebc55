"""Fraud risk reports built on the fraud mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from tillwatch.functions.labels import recode
from tillwatch.functions.money import rounded_ratio
from tillwatch.operators.ranking import top_n
from tillwatch.reports.figures import count_customers, mean_score
from tillwatch.risk.levels import RISK_LEVELS, requires_manual_review
from tillwatch.risk.rules import DIMENSIONS


def risk_distribution(fraud_mart: DataFrame) -> DataFrame:
    """Return the customer count and mean score per risk level, most severe first."""
    ranks = {level: rank for rank, level in enumerate(RISK_LEVELS, start=1)}
    return (
        fraud_mart.groupBy("risk_level")
        .agg(
            count_customers(),
            mean_score("composite_risk_score").alias("avg_risk_score"),
        )
        .withColumn("sort_rank", recode(col("risk_level"), ranks))
        .orderBy("sort_rank")
    )


def riskiest_customers(
    fraud_mart: DataFrame, segmentation: DataFrame | None = None, count: int = 20
) -> DataFrame:
    """Return the top `count` customers by risk score, regardless of risk level.

    If a persisted `segmentation` mart is provided, include only its customers and use its spend values. Marts
    derived from the same metrics already have matching customers and spend, so they don't need this join.
    """
    if segmentation is not None:
        customer_spend = segmentation.select("customer_id", "total_spent")
        fraud_mart = fraud_mart.drop("total_spent").join(customer_spend, "customer_id")
    score = col("composite_risk_score").alias("risk_score")
    report_df = fraud_mart.select(
        "customer_id",
        "full_name",
        "risk_level",
        score,
        "action_required",
        "total_spent",
    )
    return top_n(report_df, count, desc("risk_score"), "customer_id")


def risk_factors(fraud_mart: DataFrame) -> DataFrame:
    """Compute the mean score per risk dimension in a single pass, sorted highest first."""
    mean_scores = fraud_mart.agg(
        *(mean_score(f"{name}_risk").alias(name.capitalize()) for name in DIMENSIONS)
    )
    factors = mean_scores.unpivot(
        [], mean_scores.columns, "risk_factor", "average_score"
    )
    return factors.orderBy(desc("average_score"), "risk_factor")


def headline(fraud_mart: DataFrame) -> DataFrame:
    """Return one summary row: customers scored, count and percentage at high or critical risk, and mean score."""
    high_risk_count = count_if(requires_manual_review())
    return fraud_mart.agg(
        F.count("*").alias("total_analyzed"),
        high_risk_count.alias("high_risk"),
        rounded_ratio(100 * high_risk_count, F.count("*"), 4, 1).alias("high_risk_pct"),
        mean_score("composite_risk_score").alias("avg_risk_score"),
    )


def most_urgent(fraud_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` customers to block or manually review, by investigation priority."""
    priority_customers = top_n(
        fraud_mart.filter(requires_manual_review()),
        count,
        "investigation_priority",
        desc("composite_risk_score"),
        "customer_id",
    )
    return priority_customers.select(
        "place",
        "customer_id",
        "full_name",
        "email",
        "risk_level",
        "composite_risk_score",
        "action_required",
        "total_spent",
    )


def alarming_customers(fraud_mart: DataFrame) -> DataFrame:
    """Return all customers at high or critical risk, highest score first."""
    high_risk_df = fraud_mart.filter(requires_manual_review()).select(
        "customer_id", "full_name", "composite_risk_score", "risk_level"
    )
    return high_risk_df.orderBy(desc("composite_risk_score"), "customer_id")

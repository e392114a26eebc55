"""Scoring run outputs for the fraud team: alerts, customer risk profiles, an investigation queue and a summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    try_divide,
)

from tillwatch.functions.clock import EPOCH, timestamp_ntz_literal, seconds_between
from tillwatch.functions.labels import recode
from tillwatch.operators.ranking import with_running_sums
from tillwatch.risk.levels import RISK_LEVELS, requires_manual_review
from tillwatch.risk.scoring import indicator_types

# Recommended action and investigation priority for each risk level.
RECOMMENDED_ACTIONS = {
    "critical": "IMMEDIATE_INVESTIGATION_REQUIRED",
    "high": "PRIORITY_REVIEW",
    "medium": "ENHANCED_MONITORING",
    "low": "STANDARD_MONITORING",
}
URGENCIES = {
    "critical": "P1_URGENT",
    "high": "P2_HIGH",
    "medium": "P3_MEDIUM",
    "low": "P4_LOW",
}


def advice() -> list[Column]:
    """Derive the recommended action and investigation priority columns from `risk_level`."""
    level = col("risk_level")
    return [
        recode(level, RECOMMENDED_ACTIONS).alias("recommended_action"),
        recode(level, URGENCIES).alias("investigation_priority"),
    ]


def alerts(scored_customers: DataFrame) -> DataFrame:
    """Build one alert per customer at high or critical risk. Alert IDs are deterministic across reruns."""
    epoch_seconds = floor(
        seconds_between(timestamp_ntz_literal(EPOCH), col("analyzed_at"))
    )
    return scored_customers.filter(requires_manual_review()).select(
        "customer_id",
        concat_ws("_", lit("FRAUD"), "customer_id", epoch_seconds).alias("alert_id"),
        coalesce("full_name", lit("Unknown")).alias("customer_name"),
        "risk_level",
        col("composite_risk_score").alias("risk_score"),
        F.slice(indicator_types(), 1, 3).alias("primary_indicators"),
        col("analyzed_at").alias("alert_timestamp"),
        *advice(),
    )


def build_customer_risk_profiles(
    scored_customers: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Build one row per customer with value metrics, checkout history, risk and recommended action."""
    checkout_time_ranges = checkouts.groupBy("customer_id").agg(
        F.min("event_at").alias("first_transaction"),
        F.max("event_at").alias("last_transaction"),
    )
    return scored_customers.join(checkout_time_ranges, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "email",
        "country",
        "customer_segment",
        "total_orders",
        "total_spent",
        "first_transaction",
        "last_transaction",
        "max_daily",
        "avg_daily",
        "composite_risk_score",
        "risk_level",
        "confidence",
        indicator_types().alias("indicator_types"),
        *advice(),
    )


def investigation_queue(fraud_mart: DataFrame) -> DataFrame:
    """Rank all customers above low risk by investigation priority, with a running total of spend."""
    columns = (
        "customer_id",
        "composite_risk_score",
        "risk_level",
        "action_required",
        "investigation_priority",
        "primary_risk_factor",
        "total_spent",
    )
    queue = with_running_sums(
        fraud_mart.filter(col("risk_level") != "low").select(*columns),
        [
            col("investigation_priority"),
            -col("composite_risk_score"),
            col("customer_id"),
        ],
        place=lit(1),
        cumulative_spent=col("total_spent"),
    )
    return queue.select(
        "place", *columns, col("cumulative_spent").cast("decimal(30,2)")
    )


def summarize_scoring_run(scores: DataFrame) -> DataFrame:
    """Return customer count and percentage per risk level, including empty levels, along with run-level metrics."""
    totals = scores.agg(
        *(count_if(col("risk_level") == level).alias(level) for level in RISK_LEVELS),
        count("*").alias("total"),
        F.sum("composite_risk_score").cast("double").alias("score_sum"),
        count_if(requires_manual_review()).alias("alarming"),
    )

    def divide_by_customer_count(numerator: Column) -> Column:
        return coalesce(try_divide(numerator, "total"), lit(0.0))

    return totals.unpivot(
        ["total", "score_sum", "alarming"], list(RISK_LEVELS), "risk_level", "customers"
    ).select(
        "risk_level",
        "customers",
        divide_by_customer_count(100 * col("customers")).alias("percentage"),
        col("total").alias("total_customers_analyzed"),
        divide_by_customer_count(col("score_sum")).alias("average_risk_score"),
        col("alarming").alias("high_risk_customers"),
        divide_by_customer_count(100 * col("alarming")).alias("fraud_detection_rate"),
    )

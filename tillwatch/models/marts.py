"""The three marts that dashboards read.

Each takes `customers`: customer metrics with risk scores, either joined from persisted tables by
`with_scores` or computed by `risk.scoring.assess_risk`. Marts are stored unsorted; reports
sort them at display time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwatch.functions.clock import EPOCH, timestamp_ntz_literal, seconds_between
from tillwatch.functions.labels import band, first_match, recode
from tillwatch.operators.ranking import with_ntiles
from tillwatch.risk.levels import SCORE_TYPE, requires_manual_review
from tillwatch.risk.rules import COMPONENTS

# Labels used in the marts, with the minimum total spend for each tier.
VALUE_TIERS = {"VIP": 10000, "High Value": 5000, "Medium Value": 1000}
BASE_VALUE_TIER = "Standard"
HIGH_VALUE_TIERS = {
    "Tier 1 - VIP": 10000,
    "Tier 2 - Premium": 5000,
    "Tier 3 - Gold": 2000,
}
ACTIONS_BY_RISK_LEVEL = {
    "critical": "BLOCK_IMMEDIATELY",
    "high": "MANUAL_REVIEW",
    "medium": "ENHANCED_MONITORING",
    "low": "STANDARD",
}
FRAUD_RISK = "High Fraud Risk"
SINGLE_ORDER = "New Customer - Retention Risk"
LOW_ENGAGEMENT = "Low Engagement"
STABLE = "Stable"
RETENTION_STATUSES = (FRAUD_RISK, SINGLE_ORDER, LOW_ENGAGEMENT, STABLE)

# Candidates for the primary risk factor, in order of precedence, and the score they must exceed.
PRIMARY_RISK_DIMENSIONS = ("velocity", "geographic", "behavioral", "amount")
PRIMARY_RISK_THRESHOLD = 0.7


def with_scores(metrics: DataFrame, score_table: DataFrame) -> DataFrame:
    """Left-join the metrics to the persisted risk scores. Unscored customers get nulls."""
    scores = score_table.select(
        "customer_id", *COMPONENTS, "composite_risk_score", "risk_level", "analyzed_at"
    )
    return metrics.join(scores, "customer_id", "left")


def with_value_tier(metrics: DataFrame) -> DataFrame:
    """Add `value_tier`, based only on total spend."""
    return metrics.withColumn(
        "value_tier", band(col("total_spent"), VALUE_TIERS, BASE_VALUE_TIER)
    )


def _risk_level_or_low() -> Column:
    return coalesce("risk_level", lit("low")).alias("risk_level")


def _value_rankings() -> dict[str, Column]:
    return {
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_spent"),
    }


def customer_segmentation(
    customers: DataFrame, stored_count: int | None = None
) -> DataFrame:
    """Return every customer with risk, value tier, order count and spend quintiles (1 is best), and 0/1 flags.

    If `customers` is a persisted table, pass its row count as `stored_count` to avoid materializing a copy.
    """
    enriched = with_value_tier(customers).select(
        "customer_id",
        "full_name",
        "email",
        "age",
        "country",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "product_diversity_score",
        "customer_segment",
        "customer_activity_score",
        "profile_completeness",
        _risk_level_or_low(),
        coalesce("composite_risk_score", lit(0))
        .cast(SCORE_TYPE)
        .alias("fraud_risk_score"),
        "value_tier",
    )
    flags = {
        "is_high_value": col("total_spent") > 5000,
        "is_frequent_buyer": col("total_orders") >= 10,
        "is_high_risk": requires_manual_review(),
    }
    ranked = with_ntiles(enriched, 5, "customer_id", _value_rankings(), stored_count)
    return ranked.withColumns({name: flag.cast("int") for name, flag in flags.items()})


def fraud_analytics(customers: DataFrame) -> DataFrame:
    """Return scored customers with the required action, a priority from 1 (highest) to 5, and the primary risk factor."""
    risk_level = col("risk_level")
    total_spent = col("total_spent")
    is_critical = risk_level == "critical"
    is_high = risk_level == "high"
    priority = first_match(
        [
            (is_critical & (total_spent > 5000), 1),
            (is_critical, 2),
            (is_high & (total_spent > 2000), 3),
            (is_high, 4),
        ],
        5,
    )
    risk_factor_cases = (
        (col(f"{name}_risk") > PRIMARY_RISK_THRESHOLD, name.capitalize())
        for name in PRIMARY_RISK_DIMENSIONS
    )
    return customers.filter(risk_level.isNotNull()).select(
        "customer_id",
        "full_name",
        "email",
        "customer_segment",
        "total_spent",
        "total_orders",
        "composite_risk_score",
        "risk_level",
        *COMPONENTS,
        recode(risk_level, ACTIONS_BY_RISK_LEVEL, ACTIONS_BY_RISK_LEVEL["low"]).alias(
            "action_required"
        ),
        priority.alias("investigation_priority"),
        first_match(risk_factor_cases, "Multiple Factors").alias("primary_risk_factor"),
        "analyzed_at",
    )


def high_value_customers(customers: DataFrame) -> DataFrame:
    """Return high-value customers with their tier and retention status."""
    total_spent = col("total_spent")
    order_count = col("total_orders")
    retention_status = first_match(
        [
            (requires_manual_review(), FRAUD_RISK),
            (order_count == 1, SINGLE_ORDER),
            (order_count < 3, LOW_ENGAGEMENT),
        ],
        STABLE,
    )
    return customers.filter(total_spent >= min(HIGH_VALUE_TIERS.values())).select(
        "customer_id",
        "full_name",
        "email",
        "country",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "customer_segment",
        _risk_level_or_low(),
        band(total_spent, HIGH_VALUE_TIERS, None).alias("customer_tier"),
        retention_status.alias("retention_status"),
    )


MARTS = {
    mart.__name__: mart
    for mart in (customer_segmentation, fraud_analytics, high_value_customers)
}


def rfm_scores(metrics: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Assign all customers exact quintiles (1 is best) by latest checkout, order count and spend."""
    latest_checkouts = checkouts.groupBy("customer_id").agg(
        F.max("event_at").alias("last_checkout_at")
    )
    customers = metrics.join(latest_checkouts, "customer_id", "left").select(
        "customer_id", "last_checkout_at", "total_orders", "total_spent"
    )
    recency = seconds_between(timestamp_ntz_literal(EPOCH), col("last_checkout_at"))
    return with_ntiles(
        customers, 5, "customer_id", {"recency_score": recency, **_value_rankings()}
    )

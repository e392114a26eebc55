"""Numeric customer features for training fraud models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillwatch.risk.rules import COMPONENTS, RULES

_METRIC_COLUMNS = (
    "profile_completeness",
    "total_spent",
    "total_orders",
    "avg_order_value",
    "product_diversity_score",
    "customer_activity_score",
)

# Maps each feature to a SQL expression over scored customers. Unlike the geographic rule, is_international treats
# the United Kingdom as international. has_risk_indicators is a placeholder that existing models expect to be 0.
FEATURES = {
    "age": "coalesce(age, 0)",
    **{name: name for name in _METRIC_COLUMNS},
    **{f"risk_{component}": component for component in COMPONENTS},
    "max_daily_transactions": "max_daily",
    "avg_daily_transactions": "avg_daily",
    "is_international": "country IS NULL OR country NOT IN ('UNITED STATES', 'CANADA')",
    "is_premium_customer": "customer_segment = 'premium'",
    "has_risk_indicators": "false",
}


def feature_columns(flag_indicators: bool = False) -> list[Column]:
    """Return the features as doubles. With `flag_indicators`, has_risk_indicators is 1 if any rule triggered."""
    overrides = (
        {"has_risk_indicators": " OR ".join(rule.flag for rule in RULES)}
        if flag_indicators
        else {}
    )
    return [
        expr(f"CAST({sql} AS double) AS {name}")
        for name, sql in (FEATURES | overrides).items()
    ]


def build_features(
    scored_customers: DataFrame, flag_indicators: bool = False
) -> DataFrame:
    """Return one row of non-null, unscaled features per customer."""
    return scored_customers.select("customer_id", *feature_columns(flag_indicators))

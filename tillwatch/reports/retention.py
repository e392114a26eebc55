"""Retention reports built on the high-value customers mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillwatch.models.marts import FRAUD_RISK, STABLE
from tillwatch.reports.figures import count_customers, revenue


def _summarize_by_revenue(
    big_spenders: DataFrame, revenue_alias: str, *group_cols: str
) -> DataFrame:
    return (
        big_spenders.groupBy(*group_cols)
        .agg(count_customers(), revenue(revenue_alias))
        .orderBy(desc(revenue_alias), *group_cols)
    )


def tiers_by_status(big_spenders: DataFrame) -> DataFrame:
    """Return customer count and revenue per tier and retention status."""
    return _summarize_by_revenue(
        big_spenders, "revenue", "customer_tier", "retention_status"
    )


def statuses_by_tier(big_spenders: DataFrame) -> DataFrame:
    """Return customer count and revenue (as `at_risk_revenue`) per retention status and tier."""
    return _summarize_by_revenue(
        big_spenders, "at_risk_revenue", "retention_status", "customer_tier"
    )


def revenue_at_risk(big_spenders: DataFrame) -> DataFrame:
    """Return customer count and revenue per retention status, excluding stable customers."""
    return _summarize_by_revenue(
        big_spenders.filter(col("retention_status") != STABLE),
        "revenue_at_risk",
        "retention_status",
    )


def suspected_of_fraud(big_spenders: DataFrame) -> DataFrame:
    """Return high-value customers whose retention status indicates high fraud risk."""
    fraud_risk_df = big_spenders.filter(col("retention_status") == FRAUD_RISK)
    return fraud_risk_df.select(
        "customer_id", "full_name", "total_spent", "retention_status"
    )

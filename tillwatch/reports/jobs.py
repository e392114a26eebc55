"""Dashboard and report jobs that run on a directory of input tables.

Each job computes only what it needs from the raw tables. Once a refresh has persisted the marts, the `stored`
module serves the same reports from them at a fraction of the cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.shop import Shop
from tillwatch.reports import estimates, fraud, retention, trends, value
from tillwatch.settings import ALERTING_SETTINGS, Settings
from tillwatch.sources.tables import read_table


def dash_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment (premium, regular, new), largest first."""
    return value.customers_by_segment(Shop(spark, data_dir).metrics)


def dash_revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and customer count per value tier."""
    return value.revenue_by_tier(Shop(spark, data_dir).tiered_metrics)


def dash_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by spend, breaking ties by lowest customer ID."""
    return value.top_spenders(Shop(spark, data_dir).metrics)


def dash_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per activity score band."""
    return value.activity_bands(Shop(spark, data_dir).metrics)


def dash_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue and mean activity score per segment and value tier."""
    return value.segment_matrix(Shop(spark, data_dir).tiered_metrics)


def dash_lifecycle(
    spark: SparkSession, data_dir: str, separate_non_buyers: bool = False
) -> DataFrame:
    """Return customer count and revenue per lifecycle stage, earliest stage first.

    Customers without orders fall into the final stage unless `separate_non_buyers` assigns them a separate one.
    """
    return value.lifecycle(Shop(spark, data_dir).metrics, separate_non_buyers)


def report_revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and per-customer revenue by segment and value tier, highest total first."""
    return value.revenue_breakdown(Shop(spark, data_dir).tiered_metrics)


def report_segment_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lifetime value (spend to date) per segment, counting non-buyers as 0."""
    return value.segment_lifetime_value(Shop(spark, data_dir).metrics)


def dash_risk_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the customer count and mean score per risk level, most severe first."""
    return fraud.risk_distribution(Shop(spark, data_dir, settings).fraud_analytics)


def dash_top_risk_customers(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the top 20 customers by risk score, regardless of risk level, with required action and spend."""
    return fraud.riskiest_customers(Shop(spark, data_dir, settings).fraud_analytics)


def dash_risk_factors(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the mean score for each of the six risk dimensions, highest first."""
    return fraud.risk_factors(Shop(spark, data_dir, settings).fraud_analytics)


def dash_fraud_summary(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return one summary row: customers scored, count and percentage at high or critical risk, and mean score."""
    return fraud.headline(Shop(spark, data_dir, settings).fraud_analytics)


def report_top_risk(
    spark: SparkSession, data_dir: str, settings: Settings = ALERTING_SETTINGS
) -> DataFrame:
    """Return the 10 highest-priority customers to block or review, using the alerting cutoffs."""
    return fraud.most_urgent(Shop(spark, data_dir, settings).fraud_analytics)


def report_high_risk(
    spark: SparkSession, data_dir: str, settings: Settings = ALERTING_SETTINGS
) -> DataFrame:
    """Return all customers at high or critical risk under the alerting cutoffs, highest score first."""
    return fraud.alarming_customers(Shop(spark, data_dir, settings).fraud_analytics)


def dash_vip_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Summarize high-value customers by tier and retention status, highest revenue first."""
    return retention.tiers_by_status(
        Shop(spark, data_dir, settings).high_value_customers
    )


def dash_revenue_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return revenue from at-risk high-value customers, grouped by retention status."""
    return retention.revenue_at_risk(
        Shop(spark, data_dir, settings).high_value_customers
    )


def report_retention(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return revenue per retention status and tier, for targeting retention campaigns."""
    return retention.statuses_by_tier(
        Shop(spark, data_dir, settings).high_value_customers
    )


def report_vip_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = ALERTING_SETTINGS
) -> DataFrame:
    """Return high-value customers flagged for fraud under the alerting cutoffs. False positives cost most here."""
    return retention.suspected_of_fraud(
        Shop(spark, data_dir, settings).high_value_customers
    )


def regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and line, cart and buyer counts per region, product category and month."""
    return trends.regional_revenue(read_table(spark, data_dir, "raw_orders"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per month and segment transition, including those whose segment is unchanged."""
    shop = Shop(spark, data_dir)
    return trends.segment_migration(shop.profiles, shop.table("raw_orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for buyer cohorts defined by first purchase month."""
    return trends.cohort_retention(read_table(spark, data_dir, "raw_orders"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and carts per product category, by month and across all months.

    HyperLogLog sketches keep the error near 1% and avoid the full shuffle that exact counts would require.
    """
    return estimates.distinct_buyers(read_table(spark, data_dir, "raw_orders"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five spend percentiles per segment, for tuning tier and alert thresholds."""
    return estimates.spend_quantiles(Shop(spark, data_dir).metrics)


def approx_value_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer an approximate spend quintile. Unlike exact quintiles, these never split ties."""
    return estimates.spend_quintiles(Shop(spark, data_dir).metrics)

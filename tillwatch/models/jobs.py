"""Staging and mart jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import listings, marts, staging
from tillwatch.plans.shop import Shop
from tillwatch.settings import Settings
from tillwatch.sources.descriptions import Descriptions
from tillwatch.sources.store import TableStore


def stg_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer names, locations, phone numbers and birth dates for downstream models.

    Returns one row per customer whose email contains '@', and registers a view of the same name.
    """
    return _register_view(Shop(spark, data_dir).profiles, "stg_customer_profiles")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to valid order lines and normalize product categories for downstream models.

    Returns each line with a customer and a positive quantity and price, and registers a view of the same name.
    Each line has both its stored total and a recalculated total.
    """
    return _register_view(Shop(spark, data_dir).orders, "stg_orders")


def stg_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profiles and orders into the customer metrics used by scoring, marts and reports.

    Returns one row per profile, with zeros for customers without orders, and registers a view of the same name.
    """
    return _register_view(Shop(spark, data_dir).metrics, "stg_customer_metrics")


def order_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders per customer, including revenue that the metrics omit because the profile is missing.

    Returns one row per customer ID with at least one sale.
    """
    return staging.order_totals(Shop(spark, data_dir).orders)


def customer_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the segmentation mart that marketing uses to select audiences.

    Returns the persisted mart: every customer with their metrics, fraud risk, value tier, and quintiles by order
    count and by spend (1 is best).
    """
    return _overwrite_mart(
        Shop(spark, data_dir, settings).customer_segmentation,
        "customer_segmentation",
        output_dir,
    )


def fraud_analytics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the mart that the fraud team uses to triage cases.

    Returns the persisted mart: every scored customer with the action required for their risk level, an
    investigation priority that ranks high spenders first, and the primary risk factor, if any.
    """
    return _overwrite_mart(
        Shop(spark, data_dir, settings).fraud_analytics, "fraud_analytics", output_dir
    )


def high_value_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the mart that account managers use to identify high-value customers at risk of churn.

    Returns the persisted mart: every customer who spent 2000 dollars or more, with a tier and a retention status.
    """
    return _overwrite_mart(
        Shop(spark, data_dir, settings).high_value_customers,
        "high_value_customers",
        output_dir,
    )


def mart_listings(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """List mart rows in display order, with the most urgent fraud cases and the highest spenders first.

    Returns every row of the three marts with its rank in `place`. The `mart` command shows a single persisted
    mart, with all its columns, in the same order.
    """
    return listings.build_listings(
        Shop(spark, data_dir, settings).scored_once().models(marts.MARTS)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 (best) to 5 on recency, frequency and monetary value for campaign targeting.

    Returns one row per customer. Quintiles are exact and equal in size; ties are broken by customer ID.
    """
    shop = Shop(spark, data_dir)
    return marts.rfm_scores(shop.metrics, shop.table("checkouts"))


def _register_view(model: DataFrame, name: str) -> DataFrame:
    Descriptions().expose(name, model)
    return model


def _overwrite_mart(mart: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return TableStore.for_job(mart.sparkSession, name, output_dir).replace(name, mart)

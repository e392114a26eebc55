"""The model DAG for a directory of input tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import utc_now
from tillwatch.models import marts, staging
from tillwatch.risk.scoring import assess_risk, build_score_table
from tillwatch.risk.signals import checkout_signals, with_signals
from tillwatch.settings import Settings
from tillwatch.sources.folders import materialize
from tillwatch.sources.tables import read_table

_MODEL_ATTRIBUTES = {
    "stg_customer_profiles": "profiles",
    "stg_orders": "orders",
    "stg_customer_metrics": "metrics",
    "fraud_scores": "fraud_scores",
    "customer_segmentation": "customer_segmentation",
    "fraud_analytics": "fraud_analytics",
    "high_value_customers": "high_value_customers",
}


@dataclass
class Shop:
    """Exposes each model as a DataFrame, built lazily from the raw tables.

    Models aren't materialized, so Spark can prune unused columns: a count by segment scans two customer
    columns and skips name cleaning. Use `TableStore` to read the tables written by a refresh.
    """

    spark: SparkSession
    data_dir: str
    settings: Settings = Settings()
    run_time: datetime = field(default_factory=utc_now)

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def models(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested input tables and models, keyed by table name."""
        return {
            name: (
                getattr(self, _MODEL_ATTRIBUTES[name])
                if name in _MODEL_ATTRIBUTES
                else self.table(name)
            )
            for name in names
        }

    def scored_once(self) -> Shop:
        """Return a copy with metrics and scores eagerly materialized, for callers that read several marts."""
        shop = replace(self)
        shop.metrics = staging.full_customer_metrics(self.profiles, self.orders)
        shop.assessed = materialize(shop.assessed)
        shop.metrics = shop.assessed.select(shop.metrics.columns)
        return shop

    @cached_property
    def profiles(self) -> DataFrame:
        """The cleaned customer profiles."""
        return staging.customer_profiles(self.table("raw_customers"))

    @cached_property
    def orders(self) -> DataFrame:
        """The valid order lines."""
        return staging.orders(self.table("raw_orders"))

    @cached_property
    def metrics(self) -> DataFrame:
        """Each customer's order totals, segment and activity."""
        return staging.customer_metrics(self.profiles, self.orders)

    @cached_property
    def tiered_metrics(self) -> DataFrame:
        """Customer metrics with the value tier: the part of the segmentation mart that doesn't depend on scoring."""
        return marts.with_value_tier(self.metrics)

    @cached_property
    def signals(self) -> DataFrame:
        """Each customer's risk signals, derived from checkout events."""
        return checkout_signals(self.table("checkouts"), self.settings.patterns)

    @cached_property
    def assessed(self) -> DataFrame:
        """Each customer's metrics, signals, flags and scores."""
        return assess_risk(
            with_signals(self.metrics, self.signals), self.settings, self.run_time
        )

    @cached_property
    def fraud_scores(self) -> DataFrame:
        """The fraud score table."""
        return build_score_table(self.assessed)

    @cached_property
    def customer_segmentation(self) -> DataFrame:
        """The customer segmentation mart."""
        return marts.customer_segmentation(self.assessed)

    @cached_property
    def fraud_analytics(self) -> DataFrame:
        """The fraud analytics mart."""
        return marts.fraud_analytics(self.assessed)

    @cached_property
    def high_value_customers(self) -> DataFrame:
        """The high-value customers mart."""
        return marts.high_value_customers(self.assessed)

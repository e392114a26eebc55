"""Customer features and scaling shared by clustering and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, log1p

PURCHASE_FEATURES = (
    "total_orders",
    "total_spent",
    "avg_order_value",
    "product_diversity_score",
)


def log_scale(columns: Sequence[str]) -> list[Column]:
    """Apply ln(1 + x) to each column, clipping negatives to 0, so a few very large accounts don't dominate."""
    return [
        log1p(greatest(col(name).cast("double"), lit(0.0))).alias(name)
        for name in columns
    ]

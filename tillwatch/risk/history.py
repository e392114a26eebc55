"""End-of-day fraud score history for each customer.

Scoring each day separately would scan the tables once per day. Instead, orders and checkouts are aggregated into
daily increments per customer, and running totals over that smaller dataset give the metrics for every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.clock import utc_now
from tillwatch.functions.money import cents, cents_to_dollars
from tillwatch.models.staging import metrics_from_totals
from tillwatch.operators.skew import repartition_by_key, split_hot_keys
from tillwatch.operators.slices import RUNNING_FRAME
from tillwatch.operators.totals import merge_summaries, union_by_name
from tillwatch.risk.rules import COMPONENTS
from tillwatch.risk.scoring import SCORE_COLUMNS, assess_risk
from tillwatch.risk.signals import daily_signals
from tillwatch.settings import Settings

# Maps each distinct-count metric to the column it counts.
_DISTINCT_COUNT_COLUMNS = {
    "total_orders": "cart_id",
    "total_products": "product_id",
    "unique_categories": "product_category",
}


def score_history(
    profiles: DataFrame,
    order_lines: DataFrame,
    checkouts: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return SCD Type 2 score rows for each customer's first active day and each day a component changed."""
    metrics = metrics_from_totals(
        profiles, _cumulative_daily_metrics(order_lines, checkouts, settings), "inner"
    )
    scored = assess_risk(metrics, settings, utc_now())
    window = Window.partitionBy("customer_id").orderBy("day")
    components = struct(*COMPONENTS)
    changes = scored.withColumn(
        "is_change", ~components.eqNullSafe(lag(components).over(window))
    ).filter("is_change")
    validity_columns = col("day").alias("valid_from"), lead("day").over(window).alias(
        "valid_to"
    )
    return changes.select("customer_id", *validity_columns, *SCORE_COLUMNS[1:])


def _cumulative_daily_metrics(
    order_lines: DataFrame, checkouts: DataFrame, settings: Settings
) -> DataFrame:
    """Return each customer's cumulative order totals and checkout signals as of each active `day`."""
    dated_lines = order_lines.filter(col("created_at").isNotNull()).withColumn(
        "day", col("created_at").cast("date")
    )
    regular_lines, hot_key_lines = split_hot_keys(dated_lines, "customer_id")
    summaries = [
        _aggregate_daily_orders(repartition_by_key(regular_lines, "customer_id")),
        _aggregate_daily_orders(repartition_by_key(hot_key_lines, "order_id")),
        daily_signals(checkouts, settings.patterns),
    ]
    daily_metrics = merge_summaries(
        repartition_by_key(union_by_name(summaries), "customer_id"),
        by=["customer_id", "day"],
    )
    running_window = (
        Window.partitionBy("customer_id").orderBy("day").rowsBetween(*RUNNING_FRAME)
    )
    aggregations = {
        **{name: F.sum(name) for name in (*_DISTINCT_COUNT_COLUMNS, "lines")},
        "total_spent": F.sum("spent"),
        "total_checkouts": F.sum("checkouts"),
        "off_hours_checkouts": F.sum("at_night"),
        "active_days": count("checkouts"),
        "max_daily": F.max("checkouts"),
        "impossible_trips": F.sum("trips"),
    }
    cumulative = daily_metrics.select(
        "customer_id",
        "day",
        *(
            zeroifnull(agg.over(running_window)).alias(name)
            for name, agg in aggregations.items()
        ),
        (count_if("burst").over(running_window) > 0).alias("has_burst"),
    )
    return cumulative.withColumn(
        "avg_order_value", col("total_spent").cast("double") / greatest("lines", lit(1))
    )


def _aggregate_daily_orders(dated_lines: DataFrame) -> DataFrame:
    """Aggregate `spent`, `lines` and counts of first-seen carts, products and categories per customer and day.

    Each line is exploded into one row per distinct-count column and one for its day. Unlike grouping sets,
    `explode` preserves partitioning, so input already partitioned by customer is not shuffled again.
    """
    grouping_keys = {
        **{column: column for column in _DISTINCT_COUNT_COLUMNS.values()},
        "spent_on": "day",
    }
    grouping_columns = {
        name: when(col("listing") == i, col(column))
        for i, (name, column) in enumerate(grouping_keys.items())
    }
    counts = (
        count(column).alias(name) for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return (
        dated_lines.withColumn("listing", explode(lit(list(range(len(grouping_keys))))))
        .withColumns(grouping_columns)
        .withColumn("amount", when(col("spent_on").isNotNull(), col("line_total")))
        .groupBy("customer_id", *grouping_keys)
        .agg(
            F.min("day").alias("day"),
            F.sum(cents("amount")).alias("cents"),
            count("amount").alias("lines"),
        )
        .groupBy("customer_id", "day")
        .agg(
            *counts,
            cents_to_dollars(F.sum("cents")).alias("spent"),
            F.sum("lines").alias("lines"),
        )
    )

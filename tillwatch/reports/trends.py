"""Monthly sales and customer segment trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    months_between,
    trunc,
)

from tillwatch.functions.money import sum_in_cents, sum_or_zero
from tillwatch.models.staging import (
    DEFAULT_SEGMENT,
    SEGMENTS,
    clean_order_lines,
    segment,
)
from tillwatch.operators.slices import PRECEDING_FRAME, RUNNING_FRAME
from tillwatch.operators.totals import union_by_name
from tillwatch.sources.folders import materialize


def load_month() -> Column:
    """Truncate an order line's load timestamp to the first day of the month."""
    return trunc(col("created_at").cast("date"), "month").alias("load_month")


def dated_sales(raw_orders: DataFrame) -> DataFrame:
    """Return valid order lines with a non-null load timestamp, adding `load_month`."""
    return (
        clean_order_lines(raw_orders)
        .filter(col("created_at").isNotNull())
        .withColumn("load_month", load_month())
    )


def regional_revenue(raw_orders: DataFrame) -> DataFrame:
    """Return revenue and line, cart and buyer counts per region, product category and month."""
    return (
        clean_order_lines(raw_orders)
        .groupBy("region", "product_category", load_month())
        .agg(
            count("*").alias("line_count"),
            count_distinct("cart_id").alias("carts"),
            count_distinct("customer_id").alias("customers"),
            sum_in_cents("line_total").alias("revenue"),
        )
    )


def cohort_retention(raw_orders: DataFrame) -> DataFrame:
    """Return monthly buyer count, revenue and retention rate for cohorts defined by first purchase month.

    The windows run over monthly aggregates, so even a high-volume buyer contributes only one row per month.
    """
    monthly_spend = (
        dated_sales(raw_orders)
        .groupBy("customer_id", "load_month")
        .agg(sum_in_cents("line_total").alias("spent"))
        .withColumn(
            "cohort_month", F.min("load_month").over(Window.partitionBy("customer_id"))
        )
    )
    months_later = (
        months_between("load_month", "cohort_month").cast("int").alias("months_later")
    )
    # Every cohort member buys in the first month, so the maximum buyer count equals the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_spend.groupBy("cohort_month", months_later)
        .agg(count("*").alias("buyers"), F.sum("spent").alias("revenue"))
        .withColumn("retained_share", col("buyers") / cohort_size)
        .orderBy("cohort_month", "months_later")
    )


def segment_migration(profiles: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Count customers per load month and segment transition, including those whose segment is unchanged.

    To avoid cross joining customers with months, transitions are computed only for months in which a
    customer made a purchase. Unchanged counts are derived from a running balance per segment.
    """
    transitions = materialize(_count_segment_transitions(profiles, raw_orders))
    months = raw_orders.select(load_month()).dropna().distinct()
    segment_flows = union_by_name(
        [
            transitions.selectExpr(
                "load_month", "from_segment AS segment", "customers AS departed"
            ),
            transitions.selectExpr(
                "load_month", "to_segment AS segment", "customers AS arrived"
            ),
            months.withColumn("segment", explode(lit(list(SEGMENTS)))),
            # The opening balance has a null month, so it sorts first.
            profiles.agg(
                lit(DEFAULT_SEGMENT).alias("segment"), count("*").alias("arrived")
            ),
        ]
    )
    inflow = sum_or_zero("arrived")
    outflow = sum_or_zero("departed")
    preceding_window = (
        Window.partitionBy("segment")
        .orderBy("load_month")
        .rowsBetween(*PRECEDING_FRAME)
    )
    unchanged_counts = (
        segment_flows.groupBy("load_month", "segment")
        .agg(
            (F.sum(inflow - outflow).over(preceding_window) - outflow).alias(
                "customers"
            )
        )
        .filter(col("customers") > 0)
        .selectExpr(
            "load_month",
            "segment AS from_segment",
            "segment AS to_segment",
            "customers",
        )
    )
    return transitions.unionByName(unchanged_counts)


def _count_segment_transitions(profiles: DataFrame, raw_orders: DataFrame) -> DataFrame:
    order_lines = dated_sales(raw_orders)
    # Count each cart as one order in the earliest load month of its lines.
    carts = order_lines.groupBy("customer_id", "cart_id").agg(
        F.min("load_month").alias("load_month")
    )
    monthly_totals = (
        union_by_name(
            [order_lines.select("customer_id", "load_month", "line_total"), carts]
        )
        .groupBy("customer_id", "load_month")
        .agg(
            sum_in_cents("line_total").alias("spent"), count("cart_id").alias("orders")
        )
        .join(profiles.select("customer_id"), "customer_id")
    )
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("load_month")
        .rowsBetween(*RUNNING_FRAME)
    )
    running_totals = monthly_totals.withColumns(
        {
            f"all_{name}": F.sum(name).over(running_window)
            for name in ("spent", "orders")
        }
    )
    total_spent = col("all_spent")
    total_orders = col("all_orders")
    from_segment = segment(total_spent - col("spent"), total_orders - col("orders"))
    to_segment = segment(total_spent, total_orders)
    return (
        running_totals.filter(from_segment != to_segment)
        .groupBy(
            "load_month",
            from_segment.alias("from_segment"),
            to_segment.alias("to_segment"),
        )
        .agg(count("*").alias("customers"))
    )

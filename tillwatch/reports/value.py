"""Customer value reports. The `customers` input is the segmentation mart or customer metrics with a value tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillwatch.functions.labels import band, first_match, recode
from tillwatch.functions.money import rounded_ratio
from tillwatch.operators.ranking import top_n
from tillwatch.reports.figures import count_customers, mean_spend, revenue

# Minimum activity score for each band above the lowest.
ACTIVITY_BANDS = {"Very Active": 75, "Active": 50, "Moderate": 25}
# Inclusive order count range for each lifecycle stage except the final one.
EARLY_LIFECYCLE_STAGES = {
    "1 - New": (1, 1),
    "2-3 - Growing": (2, 3),
    "4-9 - Active": (4, 9),
}
FINAL_LIFECYCLE_STAGE = "10+ - Loyal"
NO_ORDERS_STAGE = "0 - None"


def customers_by_segment(customers: DataFrame) -> DataFrame:
    """Count customers per segment, largest first."""
    return (
        customers.groupBy("customer_segment")
        .agg(count_customers())
        .orderBy(desc("customers"), "customer_segment")
    )


def revenue_by_tier(customers: DataFrame) -> DataFrame:
    """Return revenue and customer count per value tier, highest revenue first."""
    tier_totals = customers.groupBy("value_tier").agg(
        revenue("total_revenue"), count_customers()
    )
    return tier_totals.orderBy(desc("total_revenue"), "value_tier")


def top_spenders(customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` customers by total spend."""
    report_df = customers.select(
        "customer_id", "full_name", "customer_segment", "total_spent", "total_orders"
    )
    return top_n(report_df, count, desc("total_spent"), "customer_id")


def activity_bands(customers: DataFrame) -> DataFrame:
    """Count customers per activity band, largest first."""
    activity_level = band(
        col("customer_activity_score"), ACTIVITY_BANDS, "Low Activity"
    ).alias("activity_level")
    return (
        customers.groupBy(activity_level)
        .agg(count_customers())
        .orderBy(desc("customers"), "activity_level")
    )


def segment_matrix(customers: DataFrame) -> DataFrame:
    """Return customer count, revenue and mean activity score per segment and value tier, highest revenue first."""
    avg_activity = rounded_ratio(
        F.sum("customer_activity_score"), F.count("*"), 20, 1
    ).alias("avg_activity")
    summary_df = customers.groupBy("customer_segment", "value_tier").agg(
        count_customers(), revenue("revenue"), avg_activity
    )
    return summary_df.orderBy(desc("revenue"), "customer_segment", "value_tier")


def lifecycle(customers: DataFrame, separate_non_buyers: bool = False) -> DataFrame:
    """Return customer count and revenue per lifecycle stage, in stage order.

    Customers who match no other stage default to the final one, including those without orders. With
    `separate_non_buyers`, customers without orders get a separate stage with rank 0.
    """
    stages = (
        {NO_ORDERS_STAGE: (0, 0), **EARLY_LIFECYCLE_STAGES}
        if separate_non_buyers
        else EARLY_LIFECYCLE_STAGES
    )
    stage = first_match(
        (
            (col("total_orders").between(*bounds), name)
            for name, bounds in stages.items()
        ),
        FINAL_LIFECYCLE_STAGE,
    )
    ranks = {
        name: rank
        for rank, name in enumerate(
            (NO_ORDERS_STAGE, *EARLY_LIFECYCLE_STAGES, FINAL_LIFECYCLE_STAGE)
        )
    }
    return (
        customers.groupBy(stage.alias("lifecycle_stage"))
        .agg(count_customers(), revenue("revenue"))
        .withColumn("sort_rank", recode(col("lifecycle_stage"), ranks))
        .orderBy("sort_rank")
    )


def revenue_breakdown(customers: DataFrame) -> DataFrame:
    """Return total and per-customer revenue by segment and value tier, highest total first."""
    return (
        customers.groupBy("customer_segment", "value_tier")
        .agg(
            count_customers(),
            revenue("total_revenue"),
            mean_spend("avg_revenue_per_customer"),
        )
        .orderBy(desc("total_revenue"), "customer_segment", "value_tier")
    )


def segment_lifetime_value(customers: DataFrame) -> DataFrame:
    """Return the customer count and mean lifetime value (total spend) per segment."""
    return customers.groupBy("customer_segment").agg(
        count_customers(), mean_spend("avg_ltv")
    )

"""Approximate aggregations using mergeable sketches, for when exact results don't justify a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring_index,
)

from tillwatch.reports.figures import count_customers
from tillwatch.reports.trends import dated_sales
from tillwatch.sources.folders import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
SPEND_QUANTILES = (0.25, 0.50, 0.75, 0.90, 0.99)


def distinct_buyers(raw_orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers and carts per product category, by month and across all months.

    Order lines are scanned once: the monthly sketches are merged to produce the overall counts.
    """
    sketch_columns = {"buyers": "customer_id", "carts": "cart_id"}
    monthly_sketches = (
        dated_sales(raw_orders)
        .groupBy("product_category", "load_month")
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(column, HLL_PRECISION).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    periods = array(
        substring_index(col("load_month").cast("string"), "-", 2), lit("all")
    )
    return (
        monthly_sketches.withColumn("load_period", explode(periods))
        .groupBy("product_category", "load_period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def spend_quantiles(metrics: DataFrame) -> DataFrame:
    """Estimate total spend percentiles per segment. Each result is a value observed in that segment."""
    quantiles = lit(list(SPEND_QUANTILES))
    quantile_values = percentile_approx("total_spent", quantiles, QUANTILE_ACCURACY)
    return (
        metrics.groupBy("customer_segment")
        .agg(
            count_customers(),
            quantiles.alias("quantile"),
            quantile_values.alias("spend"),
        )
        .select(
            "customer_segment", "customers", inline(arrays_zip("quantile", "spend"))
        )
        .select(
            "customer_segment",
            col("quantile").cast("decimal(3,2)"),
            "customers",
            "spend",
        )
    )


def spend_quintiles(metrics: DataFrame) -> DataFrame:
    """Assign each customer an approximate spend quintile, where 1 is the highest. Ties get the same score."""
    customer_spend = materialize(metrics.select("customer_id", "total_spent"))
    (boundaries,) = customer_spend.agg(
        percentile_approx("total_spent", [0.2, 0.4, 0.6, 0.8], QUANTILE_ACCURACY)
    ).first()
    score = sum(
        ((col("total_spent") <= boundary).cast("int") for boundary in boundaries or ()),
        lit(1),
    )
    return customer_spend.withColumn("monetary_score", score)

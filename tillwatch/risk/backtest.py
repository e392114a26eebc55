"""Backtesting of rule-based risk scores against labeled fraud cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.money import decimal_literal, sum_or_zero
from tillwatch.operators.totals import union_by_name
from tillwatch.risk.levels import SCORE_TYPE
from tillwatch.risk.rules import RULES, Rule


def get_fraud_labels(fraud_cases: DataFrame) -> DataFrame:
    """Return one label per customer with a resolved case; `is_fraud` is true if any case confirmed fraud."""
    resolved_cases = fraud_cases.filter(col("is_fraud").isNotNull())
    return resolved_cases.groupBy("customer_id").agg(
        bool_or("is_fraud").alias("is_fraud")
    )


def precision_and_recall(
    scores: DataFrame, fraud_cases: DataFrame, step_percent: int = 5
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each cutoff, flagging scores at or above it.

    Customers are pre-aggregated by score (at most 101 distinct values), so only those counts are
    replicated for each cutoff.
    """
    histogram = (
        scores.join(get_fraud_labels(fraud_cases), "customer_id")
        .groupBy("composite_risk_score", "is_fraud")
        .count()
    )
    # Add an all-null row so every cutoff appears in the result even when no customers are labeled.
    padded_histogram = union_by_name([histogram, scores.sparkSession.range(1).select()])
    cutoff_grid = padded_histogram.withColumn(
        "percent", explode(sequence(lit(0), lit(100), lit(step_percent)))
    )
    cutoff = (col("percent") * decimal_literal("0.01")).cast(SCORE_TYPE)
    is_flagged = col("composite_risk_score") >= cutoff
    is_fraud = col("is_fraud")

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return (
        cutoff_grid.groupBy(cutoff.alias("cutoff"))
        .agg(
            count_where(is_flagged & is_fraud).alias("true_positives"),
            count_where(is_flagged & ~is_fraud).alias("false_positives"),
            count_where(~is_flagged & is_fraud).alias("false_negatives"),
            count_where(~is_flagged & ~is_fraud).alias("true_negatives"),
            try_divide(
                count_where(is_flagged & is_fraud), count_where(is_flagged)
            ).alias("precision_rate"),
            try_divide(count_where(is_flagged & is_fraud), count_where(is_fraud)).alias(
                "recall_rate"
            ),
        )
        .orderBy("cutoff")
    )


def rule_precision(scored_customers: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """Compute each rule's trigger count and its precision on labeled customers.

    `lift` is precision divided by the base fraud rate among labeled customers; a lift near 1 means no predictive value.
    """
    is_fraud = col("is_fraud")
    base_rate = try_divide(count_if(is_fraud), count(is_fraud))

    def build_rule_metrics(rule: Rule) -> Column:
        is_triggered = col(rule.flag)
        labeled_count = count_if(is_triggered & is_fraud.isNotNull())
        fraud_count = count_if(is_triggered & is_fraud)
        return struct(
            lit(rule.indicator_type).alias("indicator_type"),
            count_if(is_triggered).alias("customers"),
            labeled_count.alias("decided"),
            fraud_count.alias("fraudulent"),
        )

    precision = try_divide("fraudulent", "decided")
    return (
        scored_customers.join(get_fraud_labels(fraud_cases), "customer_id", "left")
        .agg(
            array(*map(build_rule_metrics, RULES)).alias("rules"),
            base_rate.alias("base_rate"),
        )
        .select(inline("rules"), "base_rate")
        .withColumns(
            {"precision_rate": precision, "lift": try_divide(precision, "base_rate")}
        )
        .drop("base_rate")
    )

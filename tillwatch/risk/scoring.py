"""Rule-based customer risk scoring. Scoring is a single projection, with no shuffles or Python UDFs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    least,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from tillwatch.errors import EmptyInput
from tillwatch.functions.clock import timestamp_ntz_literal
from tillwatch.functions.money import decimal_literal
from tillwatch.risk.features import feature_columns
from tillwatch.risk.levels import SCORE_TYPE, risk_level
from tillwatch.risk.rules import (
    COMPONENTS,
    DIMENSIONS,
    RULES,
    Rule,
    get_rules_for_dimensions,
)
from tillwatch.risk.signals import with_ratios
from tillwatch.settings import Settings
from tillwatch.sources.store import TableStore

SCORE_COLUMNS = ("customer_id", *COMPONENTS, "composite_risk_score", "risk_level")


def with_components(metrics: DataFrame, *dimensions: str) -> DataFrame:
    """Add a flag per rule and a `<dimension>_risk` score, capped at 1, for each given dimension.

    `metrics` only needs the columns referenced by those dimensions' rules.
    """
    flags = {
        rule.flag: expr(f"({rule.condition}) IS TRUE")
        for rule in get_rules_for_dimensions(*dimensions)
    }
    components = {}
    for dimension in dimensions:
        points = sum(
            when(col(rule.flag), decimal_literal(rule.points)).otherwise(0)
            for rule in get_rules_for_dimensions(dimension)
        )
        components[f"{dimension}_risk"] = least(points, lit(1)).cast(SCORE_TYPE)
    return metrics.withColumns(flags).withColumns(components)


def dimension_scores(metrics: DataFrame, dimension: str) -> DataFrame:
    """Return each customer's flags and score for one dimension."""
    flags = (rule.flag for rule in get_rules_for_dimensions(dimension))
    return with_components(metrics, dimension).select(
        "customer_id", *flags, f"{dimension}_risk"
    )


def assess_risk(
    metrics: DataFrame, settings: Settings, run_time: datetime
) -> DataFrame:
    """Add all flags and component scores, the composite score, risk level, confidence and `analyzed_at`.

    `metrics` holds each customer's metrics and signals. The weighted sum is exact, so a score equal to a cutoff
    meets it. If custom weights produce more than two decimal places, the risk level uses the unrounded sum.
    """
    weighted_sum = sum(
        col(f"{name}_risk") * decimal_literal(getattr(settings.weights, name))
        for name in DIMENSIONS
    )
    score = col("composite_risk_score")
    return (
        with_components(with_ratios(metrics, settings.patterns), *DIMENSIONS)
        .withColumn("composite_risk_score", least(weighted_sum, lit(1)))
        .withColumns(
            {
                "composite_risk_score": score.cast(SCORE_TYPE),
                "risk_level": risk_level(score, settings.cutoffs),
                "confidence": (
                    decimal_literal("0.5") + decimal_literal("0.45") * score
                ).cast("double"),
                "analyzed_at": timestamp_ntz_literal(run_time),
            }
        )
    )


def indicator_types() -> Column:
    """Return an array of the rule names triggered for a scored customer."""
    return array_compact(
        array(*(when(col(rule.flag), rule.indicator_type) for rule in RULES))
    )


def triggered_indicators() -> Column:
    """Return a scored customer's triggered rules as an array of structs, including severity and description."""

    def build_indicator_struct(rule: Rule) -> Column:
        return struct(
            lit(rule.indicator_type).alias("indicator_type"),
            lit(rule.severity).alias("severity"),
            lit(rule.confidence).alias("confidence"),
            lit(list(rule.factors)).alias("contributing_factors"),
            expr(rule.description).alias("description"),
        )

    return array_compact(
        array(*(when(col(rule.flag), build_indicator_struct(rule)) for rule in RULES))
    )


def explode_indicators(scored_customers: DataFrame) -> DataFrame:
    """Return one row per customer and triggered rule, numbered from 1 in rule order."""
    return scored_customers.select(
        "customer_id", posexplode(triggered_indicators()).alias("position", "fired")
    ).select(
        "customer_id",
        "fired.indicator_type",
        (col("position") + 1).alias("indicator_no"),
        *(
            f"fired.{name}"
            for name in (
                "severity",
                "confidence",
                "contributing_factors",
                "description",
            )
        ),
    )


def build_score_table(scored_customers: DataFrame) -> DataFrame:
    """Build the score table, with indicators and features serialized as JSON for downstream tools.

    The table holds one score per customer, so the customer ID serves as a stable primary key.
    """
    return scored_customers.select(
        col("customer_id").alias("fraud_score_id"),
        *SCORE_COLUMNS,
        "confidence",
        indicator_types().alias("indicator_types"),
        to_json(triggered_indicators()).alias("fraud_indicators_json"),
        to_json(struct(*feature_columns())).alias("ml_features_json"),
        "analyzed_at",
    )


def replace_scores(
    store: TableStore, profiles: DataFrame, scores: DataFrame
) -> DataFrame:
    """Overwrite the `fraud_scores` table. If `profiles` is empty, raise EmptyInput and keep the existing scores."""
    if profiles.isEmpty():
        raise EmptyInput("there are no staged customers to score")
    return store.replace("fraud_scores", scores)

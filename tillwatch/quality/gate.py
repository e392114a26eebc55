"""Quality gate: compute metrics on the raw tables, check them against thresholds, and decide whether to continue.

Each table is scanned once and aggregated to one row (or one per load date); all checks are derived from that row.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tillwatch.errors import QualityGateFailed
from tillwatch.functions.labels import band
from tillwatch.functions.money import decimal_literal, rounded_ratio
from tillwatch.functions.text import is_non_empty
from tillwatch.operators.totals import merge_summaries
from tillwatch.quality.gate_journal import GateRunLog
from tillwatch.settings import GateThresholds
from tillwatch.sources.store import TableStore

PASS = "PASS"
INFO = "INFO"
WARNING = "WARNING"
CRITICAL = "CRITICAL"

# Minimum check pass rate for each quality level above POOR.
QUALITY_LEVELS = {"EXCELLENT": 0.9, "GOOD": 0.7, "FAIR": 0.5}

VERDICT_COLUMNS = (
    "total_checks",
    "checks_passed",
    "quality_score",
    "quality_level",
    "critical_issues",
    "total_issues",
    "should_continue",
)


@dataclass(frozen=True)
class QualityCheck:
    """A check that reports `severity` when the `offenders` metric exceeds `tolerated_percent` of `population`."""

    name: str
    offenders: str
    population: str
    severity: str
    tolerated_percent: float = 0.0

    def outcome(self) -> Column:
        """Build the check's result struct from a row of metrics. INFO checks never pass."""
        issues = col(self.offenders)
        row_count = col(self.population)
        passed = (
            100 * issues <= decimal_literal(self.tolerated_percent) * row_count
        ) & (self.severity != INFO)
        percentage = coalesce(
            rounded_ratio(100 * issues, row_count, 5, 2), decimal_literal(0)
        )
        return _check_result_struct(
            self.name, when(passed, PASS).otherwise(self.severity), issues, percentage
        )


def _check_result_struct(
    name: str, status: Column, issues: Column, percentage: Column
) -> Column:
    return struct(lit(name), status, issues, percentage).cast(
        "struct<check_name: string, status: string, issues_found: bigint, percentage: decimal(5,2)>"
    )


def compute_quality_metrics(
    customers: DataFrame,
    orders: DataFrame,
    thresholds: GateThresholds = GateThresholds(),
    daily: bool = False,
) -> DataFrame:
    """Aggregate the unfiltered raw tables into one row of metrics or, if `daily`, one row per `load_date`."""

    def count_missing(name: str) -> Column:
        return count_if(~is_non_empty(col(name)))

    group_columns = [col("created_at").cast("date").alias("load_date")] if daily else []
    price = col("price")
    metrics = merge_summaries(
        customers.groupBy(*group_columns).agg(
            count("*").alias("total_customers"),
            count_if(isnull("customer_id")).alias("missing_customer_id"),
            *(
                count_missing(name).alias(f"missing_{name}")
                for name in ("email", "phone", "country")
            ),
        ),
        orders.groupBy(*group_columns).agg(
            count("*").alias("total_transactions"),
            count_if(price <= 0).alias("invalid_amounts"),
            count_if(col("quantity") <= 0).alias("invalid_quantities"),
            count_if(isnull("created_at")).alias("missing_dates"),
            count_missing("product_category").alias("missing_categories"),
            count_if(price > decimal_literal(thresholds.high_price)).alias(
                "unusually_high_amounts"
            ),
            try_divide(F.sum(price).cast("double"), count(price)).alias(
                "avg_transaction_amount"
            ),
            F.max(price).alias("max_transaction_amount"),
        ),
        by=["load_date"] if daily else [],
    )
    return metrics.fillna(
        0, [name for name, data_type in metrics.dtypes if data_type == "bigint"]
    )


def _build_check_results(thresholds: GateThresholds) -> Column:
    customer_count = "total_customers"
    line_count = "total_transactions"
    customer_checks = (
        QualityCheck(
            "customer_id_integrity", "missing_customer_id", customer_count, CRITICAL
        ),
        QualityCheck(
            "email_completeness",
            "missing_email",
            customer_count,
            WARNING,
            thresholds.missing_email_percent,
        ),
        QualityCheck(
            "geographic_completeness", "missing_country", customer_count, INFO
        ),
    )
    order_checks = (
        QualityCheck("transaction_amounts", "invalid_amounts", line_count, CRITICAL),
        QualityCheck(
            "transaction_quantities", "invalid_quantities", line_count, CRITICAL
        ),
        QualityCheck("transaction_dates", "missing_dates", line_count, WARNING),
        QualityCheck(
            "high_amount_anomaly",
            "unusually_high_amounts",
            line_count,
            WARNING,
            thresholds.high_price_percent,
        ),
    )
    no_data = array(
        _check_result_struct("no_data_found", lit(CRITICAL), lit(1), lit(None))
    )
    customer_results = when(
        col(customer_count) > 0, array(*map(QualityCheck.outcome, customer_checks))
    ).otherwise(no_data)
    return concat(customer_results, array(*map(QualityCheck.outcome, order_checks)))


def evaluate_quality_gate(
    customers: DataFrame,
    orders: DataFrame,
    thresholds: GateThresholds = GateThresholds(),
    daily: bool = False,
) -> DataFrame:
    """Return the quality metrics, each check's result in the `checks` array, and the overall gate result."""

    def filter_checks(status: str) -> Column:
        return F.filter("checks", lambda check: check["status"] == status)

    def count_issues(status: str) -> Column:
        return aggregate(
            filter_checks(status)["issues_found"],
            lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )

    score = col("quality_score")
    critical_issues = col("critical_issues")
    return (
        compute_quality_metrics(customers, orders, thresholds, daily)
        .withColumn("checks", explode(array(_build_check_results(thresholds))))
        .withColumns(
            {
                "total_checks": size("checks"),
                "checks_passed": size(filter_checks(PASS)),
                "quality_score": size(filter_checks(PASS)) / size("checks"),
                "critical_issues": count_issues(CRITICAL),
                "total_issues": count_issues(WARNING)
                + (col("total_customers") == 0).cast("int"),
            }
        )
        .withColumns(
            {
                "quality_level": band(score, QUALITY_LEVELS, "POOR"),
                "should_continue": (critical_issues == 0)
                & (score >= thresholds.minimum_score),
                "profile_readiness": when(score > 0.8, "HIGH").otherwise("MEDIUM"),
                "fraud_detection_readiness": when(
                    critical_issues == 0, "READY"
                ).otherwise("BLOCKED"),
                "rows_validated": col("total_customers") + col("total_transactions"),
            }
        )
    )


def record_verdict(
    store: TableStore,
    customers: DataFrame,
    orders: DataFrame,
    thresholds: GateThresholds,
    load_source: str = "stored",
) -> Row:
    """Evaluate the gate on the full tables, write the result to `quality_gate` and the run log, and return it."""
    start_time = time.monotonic()
    result_df = evaluate_quality_gate(customers, orders, thresholds).withColumn(
        "recommendations", recommendations()
    )
    result = store.replace("quality_gate", result_df).first()
    GateRunLog(store).append(load_source, result, time.monotonic() - start_time)
    return result


def require_gate_passed(result: Row) -> None:
    """Raise QualityGateFailed unless the gate result allows the run to continue."""
    if not result.should_continue:
        failed_checks = [
            check.check_name
            for check in result.checks
            if check.status in (WARNING, CRITICAL)
        ]
        raise QualityGateFailed(
            f"the quality gate is closed by {', '.join(failed_checks)}",
            result.critical_issues,
        )


def recommendations() -> Column:
    """Build the array of recommendations for a gate result, warnings first, or null if the gate failed."""

    def build_struct(code: str, percentage: Column, message: Column) -> Column:
        return struct(
            lit(code).alias("recommendation"),
            percentage.alias("percentage"),
            message.alias("message"),
        )

    def build_warning(check_name: str, code: str, message: str) -> Column:
        check = get(F.filter("checks", lambda c: c["check_name"] == check_name), 0)
        percentage = check["percentage"]
        return when(
            check["status"] == WARNING,
            build_struct(code, percentage, concat(percentage, lit(message))),
        )

    def build_summary(code: str, message: str) -> Column:
        return build_struct(code, lit(None).cast("decimal(5,2)"), lit(message))

    candidates = array(
        build_warning(
            "email_completeness",
            "CAPTURE_EMAILS",
            "% of customers have no email; ask for it at checkout.",
        ),
        build_warning(
            "high_amount_anomaly",
            "REVIEW_HIGH_AMOUNTS",
            "% of lines are very dear; rule out a broken feed.",
        ),
        when(
            col("quality_level") == "EXCELLENT",
            build_summary("PROCEED", "The load is sound."),
        ).otherwise(
            build_summary(
                "MONITOR_TRENDS",
                "The load is usable; keep comparing it with other days.",
            )
        ),
    )
    return when(col("should_continue"), array_compact(candidates))

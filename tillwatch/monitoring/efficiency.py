"""Efficiency scores and SLA metrics for task runs, and cost per record for job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, lag, trunc, when

from tillwatch.functions.money import rounded_ratio, sum_or_zero
from tillwatch.settings import RunTargets

MAX_RATE_SCORE = 2.0


def score_task_runs(
    task_runs: DataFrame, targets: RunTargets = RunTargets()
) -> DataFrame:
    """Score each logged run; 1 is on target and higher is better. Missing inputs produce null scores."""
    minutes = col("execution_time_minutes")
    records = col("records_processed")
    throughput = when(minutes > 0, records / minutes).when(
        (minutes <= 0) & records.isNotNull(), 0.0
    )
    throughput_ratio = throughput / targets.records_per_minute
    # `least` and `greatest` skip nulls, so clamping with them would replace a null with the bound.
    rate_score = when(throughput_ratio > MAX_RATE_SCORE, MAX_RATE_SCORE).otherwise(
        throughput_ratio
    )
    time_score = targets.max_minutes / when(minutes < 1, 1.0).otherwise(minutes)
    return (
        task_runs.select("log_id", "task_id", minutes, records)
        .distinct()
        .select(
            "log_id",
            "task_id",
            F.round(minutes, 2).alias("execution_time_minutes"),
            records,
            F.round(throughput, 2).alias("processing_rate_per_minute"),
            F.round(rate_score, 2).alias("rate_efficiency_score"),
            F.round(time_score, 2).alias("time_efficiency_score"),
            F.round((rate_score + time_score) / 2, 2).alias("overall_efficiency_score"),
            (minutes <= targets.max_minutes).alias("sla_compliance"),
        )
    )


def cost_per_record(job_costs: DataFrame) -> DataFrame:
    """Add the exact cost per record to each job run, or null where it cannot be computed."""
    unit_cost = rounded_ratio(col("cost_usd"), col("records_processed"), 10, 6)
    return job_costs.drop("created_at").withColumn("cost_per_record", unit_cost)


def monthly_costs(job_costs: DataFrame) -> DataFrame:
    """Return the run count, total cost, month-over-month change and cost per record for each job and month.

    Cost per record only includes runs with both a cost and a positive record count. The
    change is null if the job didn't run in the previous month.
    """
    cost = col("cost_usd")
    records = col("records_processed")
    month = col("month")
    has_cost_and_records = cost.isNotNull() & (records > 0)
    unit_cost = rounded_ratio(
        F.sum(when(has_cost_and_records, cost)),
        F.sum(when(has_cost_and_records, records)),
        10,
        6,
    )
    job_window = Window.partitionBy("job_name").orderBy(month)
    has_previous_month = lag(month).over(job_window) == add_months(month, -1)
    return (
        job_costs.groupBy(
            "job_name",
            trunc(col("execution_date").cast("date"), "month").alias("month"),
        )
        .agg(
            count("*").alias("runs"),
            sum_or_zero(cost).alias("cost_usd"),
            unit_cost.alias("cost_per_record"),
        )
        .withColumn(
            "cost_change_usd",
            when(has_previous_month, cost - lag(cost).over(job_window)),
        )
    )


def daily_service_levels(
    task_runs: DataFrame, targets: RunTargets = RunTargets()
) -> DataFrame:
    """Return the run count, SLA breach count, maximum duration and overall throughput for each task and day.

    Throughput only includes runs with both a positive duration and a record count.
    """
    minutes = col("execution_time_minutes")
    records = col("records_processed").cast("double")
    has_duration_and_records = (minutes > 0) & records.isNotNull()
    return (
        task_runs.distinct()
        .groupBy("task_id", col("logged_at").cast("date").alias("run_date"))
        .agg(
            count("*").alias("runs"),
            count_if(minutes > targets.max_minutes).alias("late_runs"),
            F.max(minutes).alias("longest_minutes"),
            (
                F.sum(when(has_duration_and_records, records))
                / F.sum(when(has_duration_and_records, minutes))
            ).alias("records_per_minute"),
        )
    )

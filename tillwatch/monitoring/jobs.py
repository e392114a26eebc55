"""Monitoring jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.monitoring import efficiency
from tillwatch.settings import Settings
from tillwatch.sources.tables import read_table


def run_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score task runs on throughput and duration to identify slow runs. A score of 1 is on target.

    Returns one row per logged run; `sla_compliance` indicates whether it finished within the time limit.
    """
    return efficiency.score_task_runs(
        read_table(spark, data_dir, "task_runs"), settings.targets
    )


def run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per record processed so that runs of different sizes can be compared.

    Returns one row per billed run; the unit cost is null where it cannot be computed.
    """
    return efficiency.cost_per_record(read_table(spark, data_dir, "job_costs"))


def monthly_job_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cost per job, showing whether an increase comes from data volume or cost per record.

    Returns one row per job and month.
    """
    return efficiency.monthly_costs(read_table(spark, data_dir, "job_costs"))


def task_service_levels(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report daily SLA metrics to show whether a task is slowing down.

    Returns one row per task and day, with the number of SLA breaches and the overall throughput.
    """
    return efficiency.daily_service_levels(
        read_table(spark, data_dir, "task_runs"), settings.targets
    )

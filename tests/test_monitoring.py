"""Tests for task efficiency scores, service levels and costs, using values that can be checked by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tillwatch.monitoring import efficiency
from tillwatch.settings import RunTargets


def runs(*metrics: tuple[float | None, int | None]) -> list[dict]:
    return [
        {
            "log_id": log_id,
            "task_id": "load",
            "execution_time_minutes": minutes,
            "records_processed": records,
        }
        for log_id, (minutes, records) in enumerate(metrics)
    ]


def test_task_runs_are_scored_against_configured_targets(table):
    runs_df = table(
        "task_runs", runs((10.0, 1000), (0.5, 1000), (10.5, None), (0.0, 7), (None, 7))
    )
    scored_df = efficiency.score_task_runs(
        runs_df, RunTargets(records_per_minute=100, max_minutes=10)
    ).orderBy("log_id")
    assert scored_df.select(
        "rate_efficiency_score", "time_efficiency_score", "sla_compliance"
    ).collect() == [
        (1.0, 1.0, True),
        (2.0, 10.0, True),
        (None, 0.95, False),
        (0.0, 10.0, True),
        (None, None, None),
    ]


def test_large_record_counts_do_not_overflow_daily_throughput(table):
    runs_df = table("task_runs", runs((1.0, 2**63 - 1), (1.0, 2**63 - 1)))
    assert (
        efficiency.daily_service_levels(runs_df).first().records_per_minute == 2.0**63
    )


def test_monthly_costs_are_compared_only_with_previous_calendar_month(table):
    cost_entries = [(1, "3", 2), (2, "4", 0), (2, "1", 4), (4, "9", None)]
    cost_rows = [
        {
            "execution_date": datetime(2025, month, 28),
            "cost_usd": Decimal(cost),
            "records_processed": records,
        }
        for month, cost, records in cost_entries
    ]
    monthly_df = efficiency.monthly_costs(table("job_costs", cost_rows)).orderBy(
        "month"
    )
    assert monthly_df.select(
        "month", "cost_usd", "cost_per_record", "cost_change_usd"
    ).collect() == [
        (date(2025, 1, 1), 3, Decimal("1.5"), None),
        (date(2025, 2, 1), 5, Decimal("0.25"), 2),
        (date(2025, 4, 1), 9, None, None),
    ]

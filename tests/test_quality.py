"""Tests for the quality gate and declarative constraints on invalid data. All emails are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tillwatch.errors import ConstraintsViolated, QualityGateFailed
from tillwatch.models import marts, staging
from tillwatch.monitoring.journal import TaskRunLog
from tillwatch.quality import constraints, gate, jobs
from tillwatch.risk.levels import RISK_LEVELS

CONSTRAINTS_TOML = """
[mart.pets]
tag = { unique = true, not_null = true }
owner = { relationships = "owners.id", not_null = false }
kind = { accepted_values = ["cat"] }
age = { accepted_range = { min = 0, max = 20 }, not_a_guess = { fails_when = "age = 20" } }
"""


@pytest.fixture
def pets(spark):
    pets_sql = """VALUES
        (1, 'a', 1, 'cat', 0), (2, 'a', 9, 'eel', 20), (3, 'a', 9, 'eel', 21),
        (4, NULL, NULL, NULL, NULL), (5, NULL, 1, 'cat', -1), (6, 'b', 2, 'cat', 5)
        AS pets(row, tag, owner, kind, age)"""
    return {
        "pets": spark.sql(pets_sql),
        "owners": spark.sql("VALUES (1L), (1L), (2L), (3L), (NULL) AS owners(id)"),
    }


def test_counts_failures_per_constraint_type(pets):
    results_df = constraints.evaluate(
        constraints.parse_constraints(CONSTRAINTS_TOML), pets
    )
    assert {
        row.test_name: (row.failures, row.rows_tested) for row in results_df.collect()
    } == {
        "unique": (1, 6),
        "not_null": (2, 6),
        "relationships": (2, 6),
        "accepted_values": (1, 6),
        "accepted_range": (2, 6),
        "not_a_guess": (1, 6),
    }
    with pytest.raises(ConstraintsViolated, match=r"unique\(pets.tag\)") as exc_info:
        constraints.require_passed(results_df)
    assert exc_info.value.problems == 6


def test_find_violations_returns_failing_row_ids(pets):
    violations_df = constraints.find_violations(
        constraints.parse_constraints(CONSTRAINTS_TOML), pets, {"pets": "row"}
    )
    expected = {
        "unique": [1, 2, 3],
        "not_null": [4, 5],
        "relationships": [2, 3],
        "accepted_values": [2, 3],
        "accepted_range": [3, 5],
        "not_a_guess": [2],
    }
    assert sorted(violations_df.select("test_name", "row_id").collect()) == sorted(
        (test_name, row_id)
        for test_name, row_ids in expected.items()
        for row_id in row_ids
    )


def test_rejects_unknown_constraint_type():
    with pytest.raises(ValueError, match="uniqe"):
        constraints.parse_constraints("[mart.pets]\ntag = { uniqe = true }")


def test_constraints_cover_all_layers_and_accepted_values():
    checks = constraints.load_constraints("source", "staging", "mart")
    assert Counter(check.layer for check in checks) == {
        "source": 15,
        "staging": 20,
        "mart": 36,
    }
    assert {
        check.column_name: set(check.argument)
        for check in checks
        if check.test_name == "accepted_values"
    } == {
        "risk_level": set(RISK_LEVELS),
        "customer_segment": set(staging.SEGMENTS),
        "value_tier": {*marts.VALUE_TIERS, marts.BASE_VALUE_TIER},
        "action_required": set(marts.ACTIONS_BY_RISK_LEVEL.values()),
        "customer_tier": set(marts.HIGH_VALUE_TIERS),
        "retention_status": set(marts.RETENTION_STATUSES),
    }


def test_quality_suite_runs_extra_tests_and_writes_report_before_raising(
    spark, store, awkward_dir
):
    extra_tests = constraints.parse_constraints(
        "[source.checkouts]\ncheckout_id = { unique = true }"
    )
    with pytest.raises(ConstraintsViolated, match="checkouts.checkout_id"):
        jobs.quality_suite(
            spark, awkward_dir, store.folder.path, extra_tests=extra_tests, strict=True
        )
    assert store.row_count("quality_suite") == 72


def test_quality_gate_threshold_boundaries(table):
    customers, orders = [], []

    def add_daily_load(
        day: int, missing_emails: int = 0, high_prices: int = 0, zero_prices: int = 0
    ) -> None:
        created_at = datetime(2025, 1, day)
        emails = [""] * missing_emails + ["a@shop.example"] * (5 - missing_emails)
        prices = (
            ["10000.01"] * high_prices
            + ["0"] * zero_prices
            + ["10000"] * (20 - high_prices - zero_prices)
        )
        customers.extend(
            {"customer_id": 1, "email": email, "created_at": created_at}
            for email in emails
        )
        orders.extend(
            {"price": Decimal(price), "created_at": created_at} for price in prices
        )

    add_daily_load(1, missing_emails=1, high_prices=1)
    add_daily_load(2, missing_emails=2)
    add_daily_load(3, missing_emails=2, high_prices=2)
    add_daily_load(4, zero_prices=1)
    daily_df = gate.evaluate_quality_gate(
        table("raw_customers", customers), table("raw_orders", orders), daily=True
    )
    actual_df = daily_df.orderBy("load_date").select(
        "checks_passed",
        "quality_level",
        "critical_issues",
        "total_issues",
        gate.recommendations()["recommendation"],
    )
    assert actual_df.collect() == [
        (6, "GOOD", 0, 0, ["MONITOR_TRENDS"]),
        (5, "GOOD", 0, 2, ["CAPTURE_EMAILS", "MONITOR_TRENDS"]),
        (4, "FAIR", 0, 4, None),
        (5, "GOOD", 1, 0, None),
    ]


def test_null_customer_id_fails_quality_gate(table):
    result = gate.evaluate_quality_gate(
        table("raw_customers", [{"email": "a@shop.example"}]), table("raw_orders", [])
    ).first()
    with pytest.raises(QualityGateFailed, match="customer_id_integrity"):
        gate.require_gate_passed(result)


def test_quality_gate_records_failure_before_raising(spark, store, awkward_dir):
    with pytest.raises(QualityGateFailed):
        jobs.quality_gate(spark, awkward_dir, store.folder.path, strict=True)
    result, (entry,) = (
        store.read("quality_gate").first(),
        TaskRunLog.of(store).entries(),
    )
    assert len(result.checks) == 7
    assert (entry.status, entry.problems, entry.records) == (
        "failed",
        result.critical_issues,
        result.rows_validated,
    )
    assert entry.seconds > 0

"""Boundary tests for reports, patterns and audits, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import write_tables
from tillwatch.models import marts, staging
from tillwatch.quality import audits
from tillwatch.reports import fraud, retention, trends, value
from tillwatch.risk import alerts, backtest, patterns
from tillwatch.risk.jobs import customer_dossiers
from tillwatch.risk.levels import risk_level
from tillwatch.risk.rules import COMPONENTS, RULES
from tillwatch.settings import ALERTING_SETTINGS

START = datetime(2025, 3, 1)
D = Decimal


@pytest.fixture(scope="module")
def customers(spark):
    """Return six customers with scores at and just below the alerting cutoffs. The first two tie on spend."""
    df = spark.sql("""
        SELECT *, 'name' AS full_name, '@' AS email, 'PERU' AS country, 0D AS avg_order_value, NULL AS analyzed_at
        FROM VALUES
            (2, 'premium', 10000.00, 5, 75.00, 0.50),
            (1, 'premium', 10000.00, 9, 74.90, 0.40),
            (3, 'regular', 5000.00, 2, 50.00, 0.50),
            (4, 'new', 2000.00, 1, 25.00, 0.39),
            (5, 'regular', 1999.99, 3, 24.99, 0.30),
            (6, 'regular', 2000.00, 3, 49.99, 0.29)
        AS t(customer_id, customer_segment, total_spent, total_orders, customer_activity_score, composite_risk_score)
        """)
    score = df.composite_risk_score
    components = {
        name: (score * 0 + D(index) / 10).cast("decimal(3,2)")
        for index, name in enumerate(COMPONENTS)
    }
    return marts.with_value_tier(
        df.withColumns(
            {"risk_level": risk_level(score, ALERTING_SETTINGS.cutoffs), **components}
        )
    )


def test_value_reports(customers):
    assert value.customers_by_segment(customers).collect() == [
        ("regular", 3),
        ("premium", 2),
        ("new", 1),
    ]
    assert value.revenue_by_tier(customers).collect() == [
        ("VIP", 20000, 2),
        ("Medium Value", D("5999.99"), 3),
        ("High Value", 5000, 1),
    ]
    assert value.top_spenders(customers, 4)["place", "customer_id"].collect() == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert value.activity_bands(customers).collect() == [
        ("Active", 2),
        ("Moderate", 2),
        ("Low Activity", 1),
        ("Very Active", 1),
    ]
    # The mean of 75 and 74.9 is 74.95, which rounds half up to 75.0.
    assert value.segment_matrix(customers).first() == (
        "premium",
        "VIP",
        2,
        20000,
        D("75.0"),
    )
    assert value.revenue_breakdown(customers).collect()[2] == (
        "regular",
        "Medium Value",
        2,
        D("3999.99"),
        1999.995,
    )
    assert sorted(value.segment_lifetime_value(customers).collect())[:2] == [
        ("new", 1, 2000),
        ("premium", 2, 10000),
    ]


def test_fraud_reports(customers):
    mart = marts.fraud_analytics(customers)
    assert fraud.risk_distribution(mart).collect() == [
        ("critical", 2, D("0.5"), 1),
        ("high", 1, D("0.4"), 2),
        ("medium", 2, D("0.345"), 3),
        ("low", 1, D("0.29"), 4),
    ]
    assert [
        row.customer_id for row in fraud.riskiest_customers(mart, count=1).collect()
    ] == [2]
    assert fraud.risk_factors(mart).take(2) == [
        ("Temporal", D("0.5")),
        ("Amount", D("0.4")),
    ]
    assert fraud.headline(mart).collect() == [(6, 3, 50, D("0.397"))]
    # Priority 1 requires spend strictly greater than 5000 dollars.
    assert [
        row.investigation_priority for row in mart.orderBy("customer_id").take(3)
    ] == [3, 1, 2]
    assert [row.customer_id for row in fraud.most_urgent(mart, 2).collect()] == [2, 3]
    assert [row.customer_id for row in fraud.alarming_customers(mart).collect()] == [
        2,
        3,
        1,
    ]


def test_retention_reports(customers):
    mart = marts.high_value_customers(customers)
    assert retention.revenue_at_risk(mart).collect() == [
        (marts.FRAUD_RISK, 3, 25000),
        (marts.SINGLE_ORDER, 1, 2000),
    ]
    assert retention.tiers_by_status(mart).collect() == [
        ("Tier 1 - VIP", marts.FRAUD_RISK, 2, 20000),
        ("Tier 2 - Premium", marts.FRAUD_RISK, 1, 5000),
        ("Tier 3 - Gold", marts.SINGLE_ORDER, 1, 2000),
        ("Tier 3 - Gold", marts.STABLE, 1, 2000),
    ]
    assert retention.statuses_by_tier(mart).first() == (
        marts.FRAUD_RISK,
        "Tier 1 - VIP",
        2,
        20000,
    )
    assert sorted(
        row.customer_id for row in retention.suspected_of_fraud(mart).collect()
    ) == [1, 2, 3]


def payments(
    customer_id: int, *amounts: int | str, last_after: timedelta = timedelta(days=1)
) -> list[dict]:
    timestamps = [START] * (len(amounts) - 1) + [START + last_after]
    return [
        {
            "checkout_id": 100 * customer_id + i,
            "customer_id": customer_id,
            "event_at": event_at,
            "amount": D(amount),
        }
        for i, (amount, event_at) in enumerate(zip(amounts, timestamps))
    ]


def test_amount_spike_must_exceed_three_times_mean_of_three_prior_payments(table):
    rows = (
        payments(1, 10, 20, 30, 60)
        + payments(2, 10, 20, 30, "60.01")
        + payments(3, 10, 0, 10, 900)
    )
    checkouts = table("checkouts", rows * 2)
    assert patterns.amount_spikes(checkouts)[
        "checkout_id", "prior_count", "prior_mean"
    ].collect() == [(203, 3, 20)]
    assert patterns.advisory_indicators(checkouts)[
        "customer_id", "indicator_type"
    ].collect() == [(2, "AMOUNT_SPIKE")]


def test_early_activity_window_excludes_720_hour_boundary(table):
    just_under_limit = timedelta(hours=720, microseconds=-1)
    rows = payments(1, *[200] * 10, last_after=just_under_limit) + payments(
        2, *[200] * 10, last_after=timedelta(hours=720)
    )
    checkouts = table(
        "checkouts",
        (rows + payments(3, *[200] * 9, "199.99") + payments(4, *[900] * 9)) * 2,
    )
    assert patterns.early_activity(checkouts).collect() == [(1, START, 10, 2000)]
    assert patterns.advisory_indicators(checkouts)[
        "customer_id", "checkouts", "amount"
    ].collect() == [(1, 10, 2000)]


def test_velocity_window_includes_24_hour_boundary(table):
    rows = payments(1, *[1] * 5) + payments(
        2, *[1] * 5, last_after=timedelta(hours=24, microseconds=1)
    )
    assert patterns.high_velocity(table("checkouts", rows * 2))[
        "checkout_id", "checkouts_24h"
    ].collect() == [(104, 5)]


def test_duplicate_id_audit_distinguishes_exact_duplicates_from_conflicts(table):
    users = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, None),
        (2, "a"),
        (3, "a"),
        (None, "a"),
        (None, "a"),
    ]
    users_df = table(
        "api_users",
        [
            {"doc_seq": n, "id": user_id, "email": email}
            for n, (user_id, email) in enumerate(users)
        ],
    )
    assert sorted(audits.find_duplicate_ids(users_df).collect()) == [
        (1, 2, 1),
        (2, 3, 2),
    ]


def test_length_check_counts_characters_not_bytes(table):
    rows = [
        {"customer_id": length, "gender": "\U0001f600" * length} for length in (20, 21)
    ]
    assert audits.find_length_violations(table("raw_customers", rows)).collect() == [
        (21, "gender", 21, 20)
    ]


def test_line_totals_are_reconciled_to_the_cent(table):
    # A 50% discount on 0.05 gives 0.025, which rounds half up to 0.03.
    line = {
        "customer_id": 1,
        "quantity": 1,
        "price": D("0.05"),
        "discount_percentage": D(50),
    }
    missing_discount = {"line_total": D(1), "discount_percentage": None}
    overrides = [
        {"line_total": D("0.03")},
        {"line_total": D("0.02")},
        {},
        missing_discount,
    ]
    lines = staging.orders(
        table(
            "raw_orders",
            [
                {**line, "order_id": n, **override}
                for n, override in enumerate(overrides)
            ],
        )
    )
    assert sorted(
        audits.find_unreconciled_totals(lines)[
            "order_id", "difference", "finding"
        ].collect()
    ) == [
        (1, D("-0.01"), "mismatch"),
        (2, None, "missing_total"),
        (3, None, "missing_discount"),
    ]


def test_score_equal_to_cutoff_is_flagged(customers, table):
    labels = [
        (1, True),
        (1, False),
        (2, False),
        (3, None),
        (4, True),
        (5, False),
        (99, True),
    ]
    cases = table(
        "fraud_cases",
        [
            {"customer_id": customer_id, "is_fraud": is_fraud}
            for customer_id, is_fraud in labels
        ],
    )
    metrics_by_cutoff = {
        row.cutoff: row[1:]
        for row in backtest.precision_and_recall(customers, cases).collect()
    }
    assert metrics_by_cutoff[D("0.4")] == (1, 1, 1, 1, 0.5, 0.5) and metrics_by_cutoff[
        D("0.45")
    ] == (0, 1, 2, 1, 0, 0)
    assert (
        metrics_by_cutoff[D("0.55")] == (0, 0, 2, 2, None, 0)
        and len(metrics_by_cutoff) == 21
    )

    flagged_df = customers.withColumns(
        {rule.flag: customers.customer_id.isin(1, 3, 4, 5) for rule in RULES}
    )
    assert backtest.rule_precision(flagged_df, cases).first()[1:] == pytest.approx(
        (4, 3, 2, 2 / 3, 4 / 3)
    )
    assert alerts.summarize_scoring_run(customers).first()[1:] == pytest.approx(
        (2, 100 / 3, 6, 2.38 / 6, 3, 50)
    )


def test_customer_dossier_covers_full_checkout_history(spark, tmp_path):
    customer = {"customer_id": 1, "email": "a@temp.example", "country": "Peru"}
    data_dir = write_tables(
        tmp_path, raw_customers=[customer], checkouts=payments(1, *[5] * 6) * 2
    )
    (dossier,) = customer_dossiers(spark, data_dir).collect()
    assert (dossier.first_transaction, dossier.last_transaction) == (
        START,
        START + timedelta(days=1),
    )
    # Velocity 0.6 * 0.25 + geographic 0.3 * 0.2 + profile 1 * 0.15 + temporal 0.3 * 0.1 is 0.01 below the 'high' cutoff.
    assert (dossier.max_daily, dossier.avg_daily) == (5, 3)
    assert (dossier.composite_risk_score, dossier.risk_level) == (D("0.39"), "medium")


def test_revenue_month_boundary_is_midnight(table):
    line = {
        "customer_id": 1,
        "cart_id": 1,
        "quantity": 1,
        "price": D(1),
        "line_total": D(2),
        "region": "ASIA",
    }
    lines = [
        {**line, "product_category": " Tea", "created_at": START},
        {
            **line,
            "product_category": "tea",
            "created_at": START,
            "cart_id": None,
            "line_total": None,
        },
        {**line, "product_category": "tea", "created_at": START, "quantity": 0},
        {
            **line,
            "product_category": "tea",
            "created_at": START - timedelta(microseconds=1),
        },
    ]
    assert sorted(trends.regional_revenue(table("raw_orders", lines)).collect()) == [
        ("ASIA", "tea", date(2025, 2, 1), 1, 1, 1, 2),
        ("ASIA", "tea", date(2025, 3, 1), 2, 1, 1, 2),
    ]

"""Boundary tests for risk signals, rules, levels and marts. All customer data is synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from tillwatch.errors import EmptyInput
from tillwatch.models import jobs as model_jobs
from tillwatch.models import marts
from tillwatch.operators import slices
from tillwatch.plain_sql import load_statement
from tillwatch.reports import value
from tillwatch.risk import features, jobs, patterns
from tillwatch.risk.rules import RULES
from tillwatch.risk.scoring import assess_risk, indicator_types
from tillwatch.risk.signals import SIGNAL_DEFAULTS, checkout_signals
from tillwatch.settings import PatternLimits, RiskCutoffs, RiskWeights, Settings
from tillwatch.sources.tables import read_table

NOON = datetime(2025, 3, 8, 12)
LOW_RISK_CUSTOMER = {
    "full_name": "Ana Lind",
    "email": "ana@shop.example",
    "age": 30,
    "country": "CANADA",
    "customer_segment": "regular",
    "total_orders": 3,
    "total_spent": Decimal("650.50"),
    "avg_order_value": 50.0,
    "product_diversity_score": 0.5,
    "profile_completeness": 1.0,
    "customer_activity_score": Decimal(18),
    **SIGNAL_DEFAULTS,
}


@pytest.fixture
def assessed(spark):
    """Return a function that scores one customer per dict of overrides to `LOW_RISK_CUSTOMER`."""

    def score_customers(*overrides: dict, settings: Settings = Settings()):
        rows = [
            {"customer_id": i, **LOW_RISK_CUSTOMER, **override}
            for i, override in enumerate(overrides)
        ]
        return assess_risk(spark.createDataFrame(rows), settings, NOON).orderBy(
            "customer_id"
        )

    return score_customers


def test_each_rule_triggers_exactly_at_its_threshold(assessed):
    cases = [
        ("HIGH_VELOCITY", {"max_daily": 5}, {"max_daily": 4}),
        ("BURST_PATTERN", {"has_burst": True, "total_orders": 10}, {"total_orders": 9}),
        ("INTERNATIONAL_PROFILE", {"country": None}, {"country": "UNITED KINGDOM"}),
        ("IMPOSSIBLE_TRAVEL", {"impossible_trips": 1}, {"impossible_trips": 0}),
        (
            "NEW_CUSTOMER_HIGH_SPENDING",
            {"customer_segment": "new", "total_spent": Decimal("2000.01")},
            {"total_spent": Decimal("1999.99")},
        ),
        (
            "UNUSUAL_PRODUCT_DIVERSITY",
            {"product_diversity_score": 0.91, "total_orders": 5},
            {"product_diversity_score": 9 / 10},
        ),
        (
            "INCOMPLETE_PROFILE",
            {"profile_completeness": 0.4},
            {"profile_completeness": 0.6},
        ),
        (
            "SUSPICIOUS_EMAIL",
            {"email": "contemporary@shop.example"},
            {"email": "t.emp@shop.example"},
        ),
        (
            "HIGH_AVERAGE_ORDER",
            {"avg_order_value": 1000.001},
            {"avg_order_value": 1000.0},
        ),
        (
            "ROUND_NUMBER_BIAS",
            {"total_spent": Decimal(300)},
            {"total_spent": Decimal(0)},
        ),
        (
            "OFF_HOURS_ACTIVITY",
            {"total_checkouts": 4, "off_hours_checkouts": 2},
            {"total_checkouts": 5},
        ),
    ]
    customers_df = assessed(
        *(
            override
            for _, trigger, near_miss in cases
            for override in (trigger, trigger | near_miss)
        )
    )
    assert [name for name, *_ in cases] == [rule.indicator_type for rule in RULES]
    assert [row[0] for row in customers_df.select(indicator_types()).collect()] == [
        indicators for name, *_ in cases for indicators in ([name], [])
    ]


def test_risk_levels_map_to_action_priority_and_status(assessed):
    weights = RiskWeights(
        velocity=1, geographic=1, behavioral=0, profile=0.5, amount=0, temporal=0
    )
    medium = {"max_daily": 5}
    high = medium | {"profile_completeness": 0.2}
    critical = medium | {"country": "PERU"}
    customers_df = assessed(
        critical | {"impossible_trips": 1, "total_spent": Decimal("5000.01")},
        critical | {"total_spent": Decimal(5000)},
        high | {"total_spent": Decimal("2000.01")},
        high | {"total_spent": Decimal(2000)},
        medium | {"total_spent": Decimal(10000), "total_orders": 1},
        {"total_spent": Decimal("1999.99")},
        settings=Settings(weights=weights),
    )
    columns = (
        "composite_risk_score",
        "risk_level",
        "action_required",
        "investigation_priority",
        "primary_risk_factor",
    )
    assert marts.fraud_analytics(customers_df).select(*columns).collect() == [
        (Decimal("1.00"), "critical", "BLOCK_IMMEDIATELY", 1, "Geographic"),
        (Decimal("0.90"), "critical", "BLOCK_IMMEDIATELY", 2, "Multiple Factors"),
        (Decimal("0.80"), "high", "MANUAL_REVIEW", 3, "Multiple Factors"),
        (Decimal("0.80"), "high", "MANUAL_REVIEW", 4, "Multiple Factors"),
        (Decimal("0.60"), "medium", "ENHANCED_MONITORING", 5, "Multiple Factors"),
        (Decimal("0.00"), "low", "STANDARD", 5, "Multiple Factors"),
    ]
    assert marts.high_value_customers(customers_df).select(
        "customer_tier", "retention_status"
    ).collect() == [
        *[("Tier 2 - Premium", "High Fraud Risk")] * 2,
        *[("Tier 3 - Gold", "High Fraud Risk")] * 2,
        ("Tier 1 - VIP", "New Customer - Retention Risk"),
    ]


def test_risk_level_uses_unrounded_score(assessed):
    customer = assessed(
        {"max_daily": 5}, settings=Settings(weights=RiskWeights(velocity=0.999))
    ).first()
    assert (customer.composite_risk_score, customer.risk_level) == (
        Decimal("0.60"),
        "low",
    )


def test_unscored_customer_is_low_risk_and_excluded_from_fraud_mart(assessed):
    scored_df = assessed({"total_spent": Decimal(2500)})
    customers_df = marts.with_scores(
        scored_df.select("customer_id", *LOW_RISK_CUSTOMER), scored_df.limit(0)
    )
    segmentation_df = marts.customer_segmentation(customers_df)
    high_value_df = marts.high_value_customers(customers_df)
    assert segmentation_df.select(
        "risk_level", "fraud_risk_score", "is_high_risk"
    ).collect() == [("low", 0, 0)]
    assert high_value_df.select("risk_level", "retention_status").collect() == [
        ("low", "Stable")
    ]
    assert marts.fraud_analytics(customers_df).isEmpty()


def test_optional_risk_indicator_flag_and_non_buyer_stage(assessed):
    customers_df = assessed({"total_orders": 0}, {"max_daily": 9})
    for enabled, expected in ((False, [0, 0]), (True, [0, 1])):
        assert [
            row.has_risk_indicators
            for row in features.build_features(customers_df, enabled).collect()
        ] == expected
    stages_df = value.lifecycle(customers_df, separate_non_buyers=True).select(
        "lifecycle_stage", "sort_rank"
    )
    assert stages_df.collect() == [("0 - None", 0), ("2-3 - Growing", 2)]


def test_burst_window_boundary_is_inclusive(table):
    def make_burst(customer_id: int, duration: timedelta) -> list[dict]:
        events = enumerate([NOON] * 4 + [NOON + duration], start=10 * customer_id)
        return [
            {"checkout_id": i, "customer_id": customer_id, "event_at": event_at}
            for i, event_at in events
        ]

    checkouts_df = table(
        "checkouts",
        make_burst(1, timedelta(hours=24))
        + make_burst(2, timedelta(hours=24, microseconds=1)) * 2,
    )
    assert patterns.high_velocity(checkouts_df).select(
        "checkout_id", "checkouts_24h"
    ).collect() == [(14, 5)]
    assert dict(
        checkout_signals(checkouts_df).select("customer_id", "has_burst").collect()
    ) == {1: True, 2: False}
    assert (
        patterns.high_velocity(
            checkouts_df, PatternLimits(burst_checkouts=4, burst_hours=1)
        ).count()
        == 8
    )


@pytest.mark.parametrize("rows_per_slice", [1, 3, 12])
def test_signals_match_sql_for_any_slice_size(
    spark, awkward_dir, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(slices, "SAMPLES_PER_PORTION", rows_per_slice)
    signals_df = checkout_signals(read_table(spark, awkward_dir, "checkouts"))
    query = f"""
        SELECT customer_id, count(*) AS total_checkouts, count(DISTINCT event_at::date) AS active_days,
            count(distance_km) AS impossible_trips, count(checkouts_24h) > 0 AS has_burst
        FROM ({load_statement("checkout_events")})
        NATURAL LEFT JOIN ({load_statement("pattern_impossible_travel")})
        NATURAL LEFT JOIN ({load_statement("pattern_high_velocity")})
        GROUP BY customer_id
    """
    assert_same_rows(
        collect_rows(signals_df.drop("off_hours_checkouts", "max_daily")),
        run_sql(awkward_dir, query),
    )


def test_fraud_scores_stores_indicators_and_features_as_json(
    spark, store, awkward_dir, empty_dir
):
    jobs.fraud_scores(spark, awkward_dir, store.folder.path)
    with pytest.raises(EmptyInput):
        jobs.fraud_scores(spark, empty_dir, store.folder.path, strict=True)

    scores = store.read("fraud_scores").collect()
    assert len({score.fraud_score_id for score in scores}) == len(scores)
    assert len({score.analyzed_at for score in scores}) == 1
    for score in scores:
        assert [
            item["indicator_type"] for item in json.loads(score.fraud_indicators_json)
        ] == score.indicator_types
    assert_same_rows(
        [
            {"customer_id": score.customer_id, **json.loads(score.ml_features_json)}
            for score in scores
        ],
        run_sql(awkward_dir, load_statement("ml_features")),
    )


def test_staging_models_are_exposed_as_views(spark, awkward_dir):
    for job in (
        model_jobs.stg_customer_profiles,
        model_jobs.stg_orders,
        model_jobs.stg_customer_metrics,
    ):
        assert job(spark, awkward_dir).count() == spark.table(job.__name__).count()


def test_settings_are_loaded_from_toml_and_validated():
    settings = Settings().with_toml(
        "[cutoffs]\nmedium = 0.3\n[masking]\nsalt = 'pepper'"
    )
    assert settings.cutoffs == replace(RiskCutoffs(), medium=0.3)
    assert settings.masking.salt == "pepper" and "pepper" not in repr(settings)
    for invalid_toml in (
        "[cutofs]\nmedium = 0.3",
        "[cutoffs]\nmedium = 0.95",
        "[weights]\namount = -1",
    ):
        with pytest.raises(ValueError):
            Settings().with_toml(invalid_toml)

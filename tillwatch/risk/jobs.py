"""Fraud-detection jobs over a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import reported
from tillwatch.models.staging import with_completeness
from tillwatch.plans.shop import Shop
from tillwatch.risk import alerts, backtest, features, links, patterns, scoring
from tillwatch.risk.signals import with_off_hours_flag, with_signals
from tillwatch.risk.history import score_history
from tillwatch.settings import ALERTING_SETTINGS, BUSINESS_DATE, Settings
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import read_table


def fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    strict: bool = False,
) -> DataFrame:
    """Rebuild `fraud_scores`, the source of customer risk for the data marts.

    Returns the six dimension scores, their weighted sum, the risk level and the triggered rules. The stored table
    also holds explanations and model features as JSON. If there are no customers, nothing is written and the
    failure is logged, or raised as EmptyInput if `strict`.
    """
    shop = Shop(spark, data_dir, settings)
    store = TableStore.for_job(spark, "fraud_scores", output_dir)
    scores = scoring.build_score_table(shop.assessed)
    with reported(strict):
        scores = scoring.replace_scores(store, shop.profiles, scores)
    return scores.select(*scoring.SCORE_COLUMNS, "confidence", "indicator_types")


def risk_score_history(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute daily historical scores to show when and why each customer's risk changed.

    Returns one row per customer and period in which the six scores are unchanged; the latest has a null `valid_to`.
    The current profile is used for all days, while orders and checkouts count from their own date onward.
    """
    shop = Shop(spark, data_dir)
    return score_history(shop.profiles, shop.orders, shop.table("checkouts"), settings)


def risk_velocity(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Flag customers who pay in quick succession, a common sign of card testing.

    Returns each customer's high-velocity and burst flags and their velocity score.
    """
    shop = Shop(spark, data_dir, settings)
    return scoring.dimension_scores(
        with_signals(shop.metrics, shop.signals), "velocity"
    )


def risk_geographic(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Flag customers who live outside the home markets or show impossible travel.

    Returns each customer's two flags and their geographic score.
    """
    shop = Shop(spark, data_dir, settings)
    return scoring.dimension_scores(
        with_signals(shop.profiles, shop.signals), "geographic"
    )


def risk_behavioral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-spending new customers and customers with unusually high product diversity.

    Returns each customer's two flags and their behavioral score.
    """
    return scoring.dimension_scores(Shop(spark, data_dir).metrics, "behavioral")


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely throwaway accounts: those with an incomplete profile or a disposable email.

    Returns each customer's two flags and their profile score.
    """
    return scoring.dimension_scores(
        with_completeness(Shop(spark, data_dir).profiles), "profile"
    )


def risk_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with a high average order value or a total spend that is an exact multiple of $100.

    Returns each customer's two flags and their amount score.
    """
    return scoring.dimension_scores(Shop(spark, data_dir).metrics, "amount")


def risk_temporal(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Flag customers who check out mainly between 22:00 and 06:00 UTC.

    Returns each customer's flag and their temporal score.
    """
    shop = Shop(spark, data_dir, settings)
    off_hours_counts = patterns.count_off_hours_checkouts(
        shop.table("checkouts"), settings.patterns
    )
    metrics = with_off_hours_flag(
        shop.profiles.join(off_hours_counts, "customer_id", "left"), settings.patterns
    )
    return scoring.dimension_scores(metrics, "temporal")


def fraud_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """List human-readable explanations of each score for investigators.

    Returns one row per customer and triggered rule, with the rule's severity, confidence and factors.
    """
    return scoring.explode_indicators(Shop(spark, data_dir, settings).assessed)


def ml_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    flag_indicators: bool = False,
) -> DataFrame:
    """Export 18 unscaled numeric features per customer for internal or external model training.

    Returns one row per customer, without nulls. `has_risk_indicators` stays 0 unless `flag_indicators` is set.
    """
    return features.build_features(
        Shop(spark, data_dir, settings).assessed, flag_indicators
    )


def fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ALERTING_SETTINGS,
    run_time: datetime = BUSINESS_DATE,
) -> DataFrame:
    """Generate alerts for case management using the alerting cutoffs.

    Returns one row per high- or critical-risk customer, with the first three reasons and a recommended action.
    Alert IDs are derived from the customer and `run_time`, so reruns do not open duplicate cases.
    """
    return alerts.alerts(Shop(spark, data_dir, settings, run_time).assessed)


def customer_dossiers(
    spark: SparkSession, data_dir: str, settings: Settings = ALERTING_SETTINGS
) -> DataFrame:
    """Build a one-row risk profile of each customer for agents.

    Returns each customer's value, checkout time range, risk under the alerting cutoffs and recommended action.
    """
    shop = Shop(spark, data_dir, settings)
    return alerts.build_customer_risk_profiles(shop.assessed, shop.table("checkouts"))


def investigation_queue(
    spark: SparkSession, data_dir: str, settings: Settings = ALERTING_SETTINGS
) -> DataFrame:
    """Rank customers above low risk by investigation priority.

    Returns the full queue; `cumulative_spent` is the total spend covered by the first n cases.
    """
    return alerts.investigation_queue(Shop(spark, data_dir, settings).fraud_analytics)


def fraud_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Summarize a scoring run to monitor drift in rule trigger rates.

    Returns one row for each of the four risk levels, including levels with no customers.
    """
    return alerts.summarize_scoring_run(Shop(spark, data_dir, settings).assessed)


def threshold_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Backtest alert cutoffs against cases labeled by investigators.

    Returns confusion matrix counts, precision and recall for cutoffs from 0 to 1 in steps of 0.05.
    """
    shop = Shop(spark, data_dir, settings)
    return backtest.precision_and_recall(shop.assessed, shop.table("fraud_cases"))


def rule_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Backtest each rule against cases labeled by investigators.

    Returns one row per rule, with how often it triggers, its precision and its lift over the base rate.
    """
    shop = Shop(spark, data_dir, settings)
    return backtest.rule_precision(shop.assessed, shop.table("fraud_cases"))


def velocity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's baseline checkout velocity, for comparison with high-volume days.

    Returns one row per raw customer with the active day count and the maximum and mean checkouts per active day.
    """
    shop = Shop(spark, data_dir)
    return patterns.daily_velocity(shop.table("raw_customers"), shop.table("checkouts"))


def transaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's checkouts chronologically so investigators can review the account history.

    Returns one row per checkout, with the customer's first and last transaction timestamps.
    """
    return patterns.timeline(read_table(spark, data_dir, "checkouts"))


def pattern_high_velocity(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect bursts: checkouts that are at least the customer's fifth in 24 hours.

    Returns those checkouts with their trailing 24-hour checkout count.
    """
    return patterns.high_velocity(
        read_table(spark, data_dir, "checkouts"), settings.patterns
    )


def pattern_impossible_travel(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect consecutive checkouts at least 1000 km apart within six hours, which suggests a second user.

    Returns the later checkout of each pair, with the previous checkout's ID, the distance and the elapsed time.
    """
    return patterns.impossible_travel(
        read_table(spark, data_dir, "checkouts"), settings.patterns
    )


def pattern_amount_spike(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect payments of more than three times the customer's prior mean amount.

    Returns those checkouts with the count and mean of prior payments; the baseline requires at least three.
    """
    return patterns.amount_spikes(
        read_table(spark, data_dir, "checkouts"), settings.patterns
    )


def pattern_new_customer_activity(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect accounts with at least ten payments totaling $2000 or more within 30 days of their first.

    Returns one row per matching customer. Accounts opened for fraud tend to be used heavily and then abandoned.
    """
    return patterns.early_activity(
        read_table(spark, data_dir, "checkouts"), settings.patterns
    )


def pattern_off_hours(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect accounts with at least half of their checkouts in off-hours, a common sign of automation.

    Returns one row per matching customer, with the checkout counts and the off-hours share.
    """
    return patterns.find_off_hours_customers(
        read_table(spark, data_dir, "checkouts"), settings.patterns
    )


def advisory_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the two patterns that do not affect the score: amount spikes and high new-customer activity.

    Returns one row per customer and pattern, with the checkout count and total amount.
    """
    return patterns.advisory_indicators(
        read_table(spark, data_dir, "checkouts"), settings.patterns
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared emails, phones and devices, which fraud rings tend to reuse.

    Returns each raw customer with their group's minimum customer ID and size. Links are transitive, with no
    limit on the number of hops.
    """
    shop = Shop(spark, data_dir)
    return links.group_linked_accounts(
        shop.table("raw_customers"), shop.table("checkouts")
    )


def fraud_rings(
    spark: SparkSession, data_dir: str, settings: Settings = ALERTING_SETTINGS
) -> DataFrame:
    """Find suspected fraud rings so linked accounts can be investigated together.

    Returns each group with confirmed fraud or a high or critical risk level, and the total spend of its accounts
    not confirmed as fraudulent.
    """
    shop = Shop(spark, data_dir, settings)
    customers, checkouts, cases = map(
        shop.table, ("raw_customers", "checkouts", "fraud_cases")
    )
    return links.find_suspicious_groups(customers, checkouts, shop.assessed, cases)


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the shared-device graph from confirmed fraud accounts to find the accounts to review next.

    Returns each reachable account, with the hop count to the nearest fraudulent account and that account's ID.
    """
    shop = Shop(spark, data_dir)
    return links.distance_to_fraud(shop.table("checkouts"), shop.table("fraud_cases"))

"""Declarative fraud rule definitions.

A rule adds its points to one of six dimensions when its condition is true. Flags, component scores,
indicator lists and explanations all derive from RULES, so adding a rule only requires a new entry there.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from tillwatch.settings import RiskWeights

DIMENSIONS = tuple(field.name for field in fields(RiskWeights))
COMPONENTS = tuple(f"{dimension}_risk" for dimension in DIMENSIONS)


@dataclass(frozen=True)
class Rule:
    """A fraud rule. `condition` and `description` are SQL expressions over customer metrics and checkout signals."""

    flag: str
    dimension: str
    points: float
    condition: str
    severity: str
    confidence: float
    factors: tuple[str, ...]
    description: str

    @property
    def indicator_type(self) -> str:
        """The name under which the rule is reported."""
        return self.flag.upper()


# Thresholds, points and reporting labels for each rule. Indicators are listed in this order.
RULES = (
    Rule(
        flag="high_velocity",
        dimension="velocity",
        points=0.6,
        condition="max_daily >= 5",
        severity="high",
        confidence=0.8,
        factors=("unusual_transaction_frequency",),
        description="concat('Checked out ', max_daily, ' times on the busiest day.')",
    ),
    Rule(
        flag="burst_pattern",
        dimension="velocity",
        points=0.4,
        condition="has_burst AND total_orders >= 10",
        severity="medium",
        confidence=0.7,
        factors=("transaction_clustering",),
        description="concat('Has ', total_orders, ' orders and a run of checkouts close together.')",
    ),
    Rule(
        flag="international_profile",
        dimension="geographic",
        points=0.3,
        condition="country IS NULL OR country NOT IN ('UNITED STATES', 'CANADA', 'UNITED KINGDOM')",
        severity="low",
        confidence=0.6,
        factors=("geographic_location",),
        description="concat('Lives outside the home markets: ', coalesce(nullif(country, ''), 'unknown'), '.')",
    ),
    Rule(
        flag="impossible_travel",
        dimension="geographic",
        points=0.7,
        condition="impossible_trips > 0",
        severity="high",
        confidence=0.9,
        factors=("geographic_anomaly", "location_spoofing"),
        description="concat('Checkouts too far from the one before for the time between: ', impossible_trips, '.')",
    ),
    Rule(
        flag="new_customer_high_spending",
        dimension="behavioral",
        points=0.5,
        condition="customer_segment = 'new' AND total_spent > 2000",
        severity="medium",
        confidence=0.7,
        factors=("unusual_behavior_pattern",),
        description="concat('Spent ', total_spent, ' dollars without an order history.')",
    ),
    Rule(
        flag="unusual_product_diversity",
        dimension="behavioral",
        points=0.3,
        condition="product_diversity_score > 0.9 AND total_orders >= 5",
        severity="low",
        confidence=0.6,
        factors=("behavioral_anomaly",),
        description="concat('Bought ', total_products, ' products from ', unique_categories, ' categories.')",
    ),
    Rule(
        flag="incomplete_profile",
        dimension="profile",
        points=0.4,
        condition="profile_completeness < 0.5",
        severity="medium",
        confidence=0.8,
        factors=("missing_information",),
        description="format_string('Filled in %.0f%% of the contact fields.', profile_completeness * 100)",
    ),
    Rule(
        flag="suspicious_email",
        dimension="profile",
        points=0.6,
        condition="contains(email, 'temp') OR contains(email, 'disposable')",
        severity="high",
        confidence=0.9,
        factors=("email_risk",),
        description="'The email looks like a throwaway address.'",
    ),
    Rule(
        flag="high_average_order",
        dimension="amount",
        points=0.4,
        condition="avg_order_value > 1000",
        severity="medium",
        confidence=0.7,
        factors=("amount_anomaly",),
        description="format_string('The mean order line comes to %.2f dollars.', avg_order_value)",
    ),
    Rule(
        flag="round_number_bias",
        dimension="amount",
        points=0.2,
        condition="total_spent > 0 AND total_spent % 100 = 0",
        severity="low",
        confidence=0.5,
        factors=("amount_pattern",),
        description="concat('Total spend is an even ', total_spent, ' dollars.')",
    ),
    Rule(
        flag="off_hours_activity",
        dimension="temporal",
        points=0.3,
        condition="mostly_off_hours",
        severity="low",
        confidence=0.6,
        factors=("temporal_anomaly",),
        description="concat(off_hours_checkouts, ' of ', total_checkouts, ' checkouts happened at night.')",
    ),
)


def get_rules_for_dimensions(*dimensions: str) -> list[Rule]:
    """Return the rules that belong to the given dimensions."""
    return [rule for rule in RULES if rule.dimension in dimensions]

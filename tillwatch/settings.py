"""Library settings and their defaults."""

from __future__ import annotations

import tomllib
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime


@dataclass(frozen=True)
class MaskingConfig:
    """PII masking settings for names, emails and phone numbers, including the email hash salt."""

    enabled: bool = True
    salt: str = field(default="default_salt", repr=False)


@dataclass(frozen=True)
class RiskWeights:
    """The weight of each risk dimension in the composite score."""

    velocity: float = 0.25
    geographic: float = 0.20
    behavioral: float = 0.20
    profile: float = 0.15
    amount: float = 0.10
    temporal: float = 0.10

    def __post_init__(self) -> None:
        if min(asdict(self).values()) < 0:
            raise ValueError("risk weights must not be negative")


@dataclass(frozen=True)
class RiskCutoffs:
    """The minimum composite score for each risk level above 'low'."""

    medium: float = 0.6
    high: float = 0.8
    critical: float = 0.9

    def __post_init__(self) -> None:
        if not self.medium <= self.high <= self.critical:
            raise ValueError("risk cutoffs must rise from medium to critical")


@dataclass(frozen=True)
class PatternLimits:
    """Thresholds for detecting suspicious checkout patterns."""

    burst_checkouts: int = 5
    burst_hours: int = 24
    travel_km: float = 1000
    travel_hours: int = 6
    spike_multiplier: float = 3.0
    spike_baseline_checkouts: int = 3
    early_days: int = 30
    early_checkouts: int = 10
    early_spent: float = 2000
    opening_hour: int = 6
    closing_hour: int = 22
    off_hours_share: float = 0.5


@dataclass(frozen=True)
class GateThresholds:
    """Warning thresholds and the minimum passing score for the data quality gate."""

    missing_email_percent: float = 20.0
    high_price: float = 10000.0
    high_price_percent: float = 5.0
    minimum_score: float = 0.7


@dataclass(frozen=True)
class RunTargets:
    """Target throughput and maximum runtime for a task."""

    records_per_minute: float = 200
    max_minutes: float = 15


@dataclass(frozen=True)
class BackfillConfig:
    """The number of micro-batches for replaying a stored table, and of state partitions for a new stream.

    The partition count is fixed when a stream first starts, so allow for growth. 0 uses the session's setting.
    """

    batches: int = 3
    state_partitions: int = 0


@dataclass(frozen=True)
class PaymentTolerances:
    """Allowed underpayment of a cart's total, to account for vouchers not recorded in the order lines."""

    shortfall_percent: float = 10.0


@dataclass(frozen=True)
class Settings:
    """All settings groups. Each job reads only the groups it needs."""

    masking: MaskingConfig = MaskingConfig()
    weights: RiskWeights = RiskWeights()
    cutoffs: RiskCutoffs = RiskCutoffs()
    patterns: PatternLimits = PatternLimits()
    gate: GateThresholds = GateThresholds()
    targets: RunTargets = RunTargets()
    backfill: BackfillConfig = BackfillConfig()
    payments: PaymentTolerances = PaymentTolerances()

    def with_toml(self, text: str) -> Settings:
        """Return a copy with TOML overrides applied, using one table per group, such as `[cutoffs]`."""
        overrides = tomllib.loads(text)
        if unknown_groups := overrides.keys() - asdict(self).keys():
            raise ValueError(f"unknown settings groups: {sorted(unknown_groups)}")
        return replace(
            self,
            **{
                name: replace(getattr(self, name), **values)
                for name, values in overrides.items()
            },
        )


# With the default weights no score exceeds 0.75, so the default 'high' cutoff is unreachable.
# Alerts and work queues therefore use these lower cutoffs.
ALERTING_SETTINGS = Settings(cutoffs=RiskCutoffs(medium=0.3, high=0.4, critical=0.5))

# For jobs that work with raw tables loaded without PII masking.
UNMASKED_SETTINGS = Settings(masking=MaskingConfig(enabled=False))

# Default run timestamp for merges and alerts. These jobs embed it in rows and IDs,
# so using a fixed date rather than the current time keeps reruns deterministic.
BUSINESS_DATE = datetime(2025, 7, 8)

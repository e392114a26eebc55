"""Risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillwatch.functions.labels import band
from tillwatch.functions.money import decimal_literal
from tillwatch.settings import RiskCutoffs

SCORE_TYPE = "decimal(3,2)"
RISK_LEVELS = ("critical", "high", "medium", "low")


def risk_level(score: Column, cutoffs: RiskCutoffs) -> Column:
    """Return the highest risk level whose cutoff the score meets or exceeds."""
    return band(
        score,
        {level: decimal_literal(getattr(cutoffs, level)) for level in RISK_LEVELS[:-1]},
        RISK_LEVELS[-1],
    )


def requires_manual_review() -> Column:
    """Return whether `risk_level` is high or critical and therefore requires manual review."""
    return col("risk_level").isin("high", "critical")

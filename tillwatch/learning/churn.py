"""Predict customer churn with a model trained on outcomes observed after an earlier cutoff."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillwatch.functions.clock import timestamp_ntz_literal, seconds_between
from tillwatch.learning.classifier import area_under_roc
from tillwatch.risk.events import select_valid_checkouts, is_paid

logger = logging.getLogger(__name__)

TRAIN_CUTOFF = datetime(2025, 5, 1)
SCORE_CUTOFF = datetime(2025, 6, 1)
HORIZON_DAYS = 30

# Count purchases over fixed lookback windows, so the longer history at a later cutoff doesn't cause feature drift.
_LOOKBACK_DAYS = {
    "last_week": 7,
    "last_month": 30,
    "last_two_months": 60,
    "recent_purchases": 90,
}
_FEATURES = (*_LOOKBACK_DAYS, "active_weeks", "idle_days", "known_days")
# Strength of the L2 prior, expressed as an equivalent number of training buyers.
_PRIOR_BUYERS = 20


def build_churn_features(
    profiles: DataFrame,
    checkouts: DataFrame,
    cutoffs: dict[str, datetime],
    horizon_days: int,
) -> DataFrame:
    """Build features and the `churned` label for each named `cutoff` and each profile with a purchase before it."""
    cutoff_array = array(
        *(
            struct(lit(name).alias("cutoff"), timestamp_ntz_literal(ts).alias("at"))
            for name, ts in cutoffs.items()
        )
    )
    purchases = (
        select_valid_checkouts(checkouts.filter(is_paid()))
        .distinct()
        .select("*", inline(cutoff_array))
    )
    age_seconds = seconds_between(col("event_at"), col("at"))
    max_lookback_days = max(_LOOKBACK_DAYS.values())

    def is_in_lookback(days: int) -> Column:
        return (age_seconds > 0) & (age_seconds <= days * 86400)

    def to_capped_days(seconds: Column) -> Column:
        return least(seconds.cast("double") / 86400, lit(max_lookback_days))

    week_bit = call_function(
        "shiftleft", lit(1), floor(age_seconds / (7 * 86400)).cast("int")
    )
    features = purchases.groupBy("customer_id", "cutoff").agg(
        *(
            count_if(is_in_lookback(days)).alias(name)
            for name, days in _LOOKBACK_DAYS.items()
        ),
        bit_count(
            bit_or(when(is_in_lookback(max_lookback_days), week_bit).otherwise(0))
        ).alias("active_weeks"),
        to_capped_days(F.min(when(age_seconds > 0, age_seconds))).alias("idle_days"),
        to_capped_days(F.max(age_seconds)).alias("known_days"),
        (
            count_if((age_seconds <= 0) & (age_seconds > -horizon_days * 86400)) == 0
        ).alias("churned"),
    )
    return features.filter("known_days > 0").join(profiles, "customer_id", "left_semi")


def validate_no_leakage(
    train_cutoff: datetime, score_cutoff: datetime, horizon_days: int
) -> None:
    """Raise ValueError if the training label window extends past the scoring cutoff, which would leak labels."""
    if train_cutoff + timedelta(days=horizon_days) > score_cutoff:
        raise ValueError(
            "the training cutoff must lie at least horizon_days before the scoring cutoff"
        )


def train_and_score(
    train_df: DataFrame, scoring_df: DataFrame, model_path: str
) -> tuple[DataFrame, float]:
    """Fit and save a ridge logistic regression; return `scoring_df` with `churn_probability`, and the base rate.

    The base rate is the training churn rate. If a class is missing, no model is fitted and every row gets that rate.
    """
    train_count, churned_count = train_df.agg(count("*"), count_if("churned")).first()
    base_rate = churned_count / train_count if train_count else 0.5
    if churned_count in (0, train_count):
        logger.warning(
            "no model: %d of %d training buyers churned", churned_count, train_count
        )
        return scoring_df.withColumn("churn_probability", lit(base_rate)), base_rate
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(f'log1p({n}) AS log_{n}' for n in _FEATURES)} FROM __THIS__"
        ),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _FEATURES], outputCol="features"
        ),
        LogisticRegression(labelCol="target", regParam=_PRIOR_BUYERS / train_count),
    ]
    Pipeline(stages=stages).fit(
        train_df.withColumn("target", col("churned").cast("double"))
    ).save(model_path)
    scored = PipelineModel.load(model_path).transform(scoring_df)
    return (
        scored.select(
            *scoring_df.columns,
            vector_to_array(col("probability"))[1].alias("churn_probability"),
        ),
        base_rate,
    )


def quality(scored: DataFrame, base_rate: float) -> dict[str, float | None]:
    """Evaluate the model against two baselines: ranking by fewest recent purchases, and the training churn rate."""
    label = col("churned").cast("double")
    probability = col("churn_probability")
    brier_scores = scored.agg(
        avg((label - probability) ** 2), avg((label - base_rate) ** 2)
    ).first()
    return {
        "model_auc": area_under_roc(scored, probability, col("churned")),
        "fewest_purchases_auc": area_under_roc(
            scored, -col("recent_purchases"), col("churned")
        ),
        "model_squared_error": brier_scores[0],
        "constant_squared_error": brier_scores[1],
    }

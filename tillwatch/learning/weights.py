"""Estimate the weight of each risk dimension from fraud labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tillwatch.risk.backtest import get_fraud_labels
from tillwatch.risk.levels import SCORE_TYPE
from tillwatch.risk.rules import COMPONENTS, DIMENSIONS
from tillwatch.settings import RiskWeights
from tillwatch.sources.tables import literal_table

# L2 penalty: the loss is the mean log loss plus this times the sum of the squared coefficients.
PENALTY = 0.0005


def fit_weights(
    scores: DataFrame,
    fraud_cases: DataFrame,
    default_weights: RiskWeights = RiskWeights(),
) -> DataFrame:
    """Fit a logistic regression of fraud on the six component scores; return its coefficients and the default weights.

    The fit needs only the customer count per label and score combination. Spark computes these counts in one
    pass, and there are at most 2 ** (rules + 1) groups regardless of the number of customers, so the solver
    never rescans the data. The result is empty unless both classes are present.
    """
    counts = (
        scores.join(get_fraud_labels(fraud_cases), "customer_id")
        .groupBy(*COMPONENTS, "is_fraud")
        .count()
        .collect()
    )
    terms = []
    if len({row.is_fraud for row in counts}) == 2:
        groups = np.array(counts, dtype=float)
        coefficients = _fit_logistic_regression(
            groups[:, :-2], groups[:, -2], groups[:, -1] / groups[:, -1].sum()
        )
        defaults = [
            None,
            *(getattr(default_weights, dimension) for dimension in DIMENSIONS),
        ]
        terms = list(zip(["intercept", *COMPONENTS], coefficients.tolist(), defaults))
    return literal_table(
        scores.sparkSession,
        terms,
        f"term string, coefficient double, default_weight {SCORE_TYPE}",
    )


def _fit_logistic_regression(
    scores: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the intercept and coefficients with Newton's method; MLlib's L-BFGS stalls about 1e-7 from the optimum."""
    design_matrix = np.column_stack([np.ones(len(scores)), scores])
    ridge = np.diag([0.0] + [2 * PENALTY] * scores.shape[1])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (sample_weights * (probs - labels)) + ridge @ coefficients
        )
        step = np.linalg.solve(
            (design_matrix.T * sample_weights * probs * (1 - probs)) @ design_matrix
            + ridge,
            gradient,
        )
        # Damp the step so no log-odds changes by more than 1 per iteration, which prevents overshooting.
        max_logit_change = np.abs(design_matrix @ step).max()
        coefficients -= step / max(max_logit_change, 1)
        if max_logit_change < 1e-8:
            return coefficients
    raise ArithmeticError("the regression did not converge")

"""CASE WHEN helpers for mapping values to labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the label of the first `(condition, label)` pair whose condition is true."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def band(value: Column, lower_bounds: Mapping[Any, Any], otherwise: Any) -> Column:
    """Return the first label whose inclusive lower bound the value meets. Bounds must be in descending order."""
    return first_match(
        ((value >= lower_bound, label) for label, lower_bound in lower_bounds.items()),
        otherwise,
    )


def recode(value: Column, labels: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up the value in `labels`, falling back to `otherwise`."""
    return first_match(
        ((value == key, label) for key, label in labels.items()), otherwise
    )

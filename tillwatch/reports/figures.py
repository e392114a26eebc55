"""Customer aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwatch.functions.money import rounded_ratio


def count_customers() -> Column:
    """Return the row count, aliased as `customers`."""
    return count("*").alias("customers")


def revenue(alias: str) -> Column:
    """Return the exact sum of customer spend."""
    return F.sum("total_spent").alias(alias)


def mean_spend(alias: str) -> Column:
    """Return mean customer spend in double precision; `avg` on the decimal column would keep only six places."""
    return (F.sum("total_spent").cast("double") / count("*")).alias(alias)


def mean_score(score_column: str) -> Column:
    """Return the mean of a score column rounded to three decimal places, or null for empty input."""
    return rounded_ratio(F.sum(score_column), count("*"), 4, 3)

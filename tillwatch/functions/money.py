"""Exact decimal arithmetic with HALF_UP rounding (ties round away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def decimal_literal(number: float | str) -> Column:
    """Return a decimal literal, so that 0.1 is represented exactly rather than as the nearest double."""
    return lit(Decimal(str(number)))


def discounted_total(
    price: Column, quantity: Column, discount_percentage: Column
) -> Column:
    """Return price times quantity less the discount, computed exactly and then rounded to cents."""
    return F.round(
        price * quantity * (100 - discount_percentage) * decimal_literal("0.01"), 2
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def cents(amount_col: str) -> Column:
    """Convert a dollar amount column to integer cents."""
    return (col(amount_col) * 100).cast("bigint")


def cents_to_dollars(amount_cents: Column) -> Column:
    """Convert integer cents to decimal(20,2) dollars, treating null as 0."""
    return (coalesce(amount_cents, lit(0)) * decimal_literal("0.01")).cast(
        "decimal(20,2)"
    )


def sum_in_cents(amount_col: str) -> Column:
    """Return the exact sum of a dollar amount column as decimal(20,2), or 0 if there are no values.

    Summing integer cents keeps the aggregation buffer a long. Spark's decimal(20,2) buffer uses
    arbitrary precision, which slows an aggregation with distinct counts down by half.
    """
    return cents_to_dollars(F.sum(cents(amount_col)))


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Return the quotient rounded to decimal(precision, scale), or null on division by zero or overflow.

    The numerator may have up to four decimal places and the denominator must be an integer. Decimal division
    already rounds its result, and double rounding can be off by one in the last place. Integer
    division instead truncates the quotient after one extra digit, which is enough to round correctly.
    """
    scale_factor = 10 ** (scale + 1)
    divisor = when(denominator != 0, denominator)
    scaled_quotient = call_function(
        "div", numerator.cast("decimal(28,4)") * scale_factor, divisor
    )
    return (scaled_quotient * lit(1 / Decimal(scale_factor))).try_cast(
        f"decimal({precision},{scale})"
    )

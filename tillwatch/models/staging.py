"""The staging models: cleaned profiles, valid order lines and per-customer metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    greatest,
    least,
    lit,
    regexp_replace,
    size,
    trim,
    try_divide,
    upper,
)

from tillwatch.functions.labels import first_match
from tillwatch.functions.money import discounted_total, decimal_literal, sum_in_cents
from tillwatch.functions.text import (
    is_non_empty,
    lower_and_trim,
    parse_strict_date,
    title_case,
)
from tillwatch.operators.skew import split_hot_keys

# Minimum spend and order count for each segment above 'new'.
SEGMENT_THRESHOLDS = {"premium": (2000, 5), "regular": (500, 2)}
DEFAULT_SEGMENT = "new"
SEGMENTS = (*SEGMENT_THRESHOLDS, DEFAULT_SEGMENT)

# Profile fields used to compute profile_completeness.
CONTACT_FIELDS = ("full_name", "email", "phone", "city", "country")


def customer_profiles(raw_customers: DataFrame) -> DataFrame:
    """Return cleaned, typed profiles for customers with an ID and an email containing '@'."""
    valid_customers = raw_customers.filter(
        col("customer_id").isNotNull() & col("email").contains("@")
    )
    trim_columns = (
        "postal_code",
        "full_address",
        "company_name",
        "job_title",
        "department",
        "university",
    )
    cleaned = valid_customers.withColumns(
        {
            **{
                name: title_case(trim(name))
                for name in ("first_name", "last_name", "city", "state")
            },
            **{name: lower_and_trim(name) for name in ("email", "gender", "card_type")},
            **{name: trim(name) for name in trim_columns},
            "country": upper(trim("country")),
            "iban_country": upper("iban_country"),
            "phone": regexp_replace("phone", "[^0-9+]", ""),
            "birth_date": parse_strict_date(col("birth_date")),
        }
    )
    full_name = concat("first_name", lit(" "), "last_name").alias("full_name")
    return cleaned.select(
        "customer_id",
        full_name,
        "first_name",
        "last_name",
        "email",
        "phone",
        "birth_date",
        "age",
        "gender",
        "city",
        "state",
        "country",
        *trim_columns,
        "card_type",
        "card_last_4",
        "iban_country",
        "created_at",
        "updated_at",
    )


def is_valid_order_line() -> Column:
    """Return a predicate for raw order lines with a customer ID and a positive quantity and price."""
    return col("customer_id").isNotNull() & (col("quantity") > 0) & (col("price") > 0)


def clean_order_lines(raw_orders: DataFrame) -> DataFrame:
    """Filter to valid order lines and normalize product text, keeping all columns. Supports streaming DataFrames."""
    normalized_columns = {
        "product_name": trim("product_name"),
        "product_category": lower_and_trim("product_category"),
    }
    return raw_orders.filter(is_valid_order_line()).withColumns(normalized_columns)


def orders(raw_orders: DataFrame) -> DataFrame:
    """Return valid order lines with the stored total and a total recalculated from price, quantity and discount."""
    calculated_total = discounted_total(
        col("price"), col("quantity"), col("discount_percentage")
    )
    return clean_order_lines(raw_orders).select(
        "order_id",
        "cart_id",
        "customer_id",
        "product_id",
        "product_name",
        "product_category",
        "quantity",
        "price",
        "discount_percentage",
        "line_total",
        calculated_total.cast("decimal(24,2)").alias("calculated_line_total"),
        "created_at",
    )


def order_totals(order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines per customer. An order is a cart, but `avg_order_value` is averaged per line, not per cart.

    Spark shuffles each distinct count by (customer, value) before aggregating per customer, so the
    lines of a hot key are spread across all tasks and never collected into a set.
    """
    return _aggregate_order_totals(order_lines, F.count_distinct)


def low_shuffle_order_totals(order_lines: DataFrame) -> DataFrame:
    """Compute `order_totals` with a much smaller shuffle, for callers that use all three distinct counts.

    Distinct counts shuffle one row per distinct value, which only hot keys need. Values for all other customers
    are shuffled as sets, in one row per customer and task. The trade-off is a sample and a second scan of the lines.
    """
    regular_lines, hot_key_lines = split_hot_keys(order_lines, "customer_id")
    return _aggregate_order_totals(
        regular_lines, lambda name: size(collect_set(name)).cast("bigint")
    ).unionByName(order_totals(hot_key_lines))


def _aggregate_order_totals(
    order_lines: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    total_spent = sum_in_cents("line_total")
    return order_lines.groupBy("customer_id").agg(
        count_distinct("cart_id").alias("total_orders"),
        total_spent.alias("total_spent"),
        (total_spent.cast("double") / greatest(count("line_total"), lit(1))).alias(
            "avg_order_value"
        ),
        count_distinct("product_id").alias("total_products"),
        F.sum("quantity").alias("total_quantity"),
        count_distinct("product_category").alias("unique_categories"),
    )


def segment(total_spent: Column, total_orders: Column) -> Column:
    """Return the highest segment whose spend and order count thresholds are both met."""
    thresholds = SEGMENT_THRESHOLDS.items()
    return first_match(
        (
            ((total_spent >= min_spend) & (total_orders >= min_orders), name)
            for name, (min_spend, min_orders) in thresholds
        ),
        DEFAULT_SEGMENT,
    )


def with_completeness(profiles: DataFrame) -> DataFrame:
    """Add `profile_completeness`, the fraction of contact fields that are populated."""
    populated_count = sum(
        is_non_empty(col(name)).cast("int") for name in CONTACT_FIELDS
    )
    return profiles.withColumn(
        "profile_completeness", populated_count / len(CONTACT_FIELDS)
    )


def customer_metrics(profiles: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one row per profile with its order totals, segment, completeness and activity score."""
    return metrics_from_totals(profiles, order_totals(order_lines))


def full_customer_metrics(profiles: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compute `customer_metrics` for callers that use every column; see `low_shuffle_order_totals`."""
    return metrics_from_totals(profiles, low_shuffle_order_totals(order_lines))


def metrics_from_totals(
    profiles: DataFrame, totals: DataFrame, how: str = "left"
) -> DataFrame:
    """Build `customer_metrics` from precomputed order totals. In a left join, profiles without totals get zeros."""
    profile_columns = ("customer_id", "full_name", "email", "age", "country")
    metric_columns = [name for name in totals.columns if name != "customer_id"]
    customers = (
        with_completeness(profiles)
        .select(*profile_columns, "profile_completeness")
        .join(totals, "customer_id", how)
    )
    if how == "left":
        customers = customers.withColumns(
            {name: coalesce(name, lit(0)) for name in metric_columns}
        )
    total_spent = col("total_spent")
    order_count = col("total_orders")
    activity_score = least(
        order_count * 4 + total_spent * decimal_literal("0.01"), lit(100)
    )
    return customers.select(
        *profile_columns,
        *metric_columns,
        coalesce(try_divide("unique_categories", "total_products"), lit(0.0)).alias(
            "product_diversity_score"
        ),
        segment(total_spent, order_count).alias("customer_segment"),
        "profile_completeness",
        activity_score.cast("decimal(22,4)").alias("customer_activity_score"),
    )

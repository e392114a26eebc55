"""Checkout event filtering, deduplication and ordering, plus predicates on single events and event pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, struct, when

from tillwatch.functions.clock import hours_interval
from tillwatch.functions.geo import great_circle_km, is_valid_coordinate
from tillwatch.operators.slices import SlicedTable
from tillwatch.settings import PatternLimits

EVENT_ORDER = ("event_at", "checkout_id")


def has_customer_and_timestamp() -> Column:
    """Return whether a checkout has a customer ID and timestamp, both required for pattern detection."""
    return col("customer_id").isNotNull() & col("event_at").isNotNull()


def select_valid_checkouts(checkouts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the IDs, timestamp and `extra_cols` of checkouts with a customer and timestamp, keeping duplicates."""
    return checkouts.filter(has_customer_and_timestamp()).select(
        "checkout_id", "customer_id", "event_at", *extra_cols
    )


def deduplicate_checkouts(checkouts: DataFrame) -> DataFrame:
    """Deduplicate valid checkouts. Duplicates are exact, so `distinct` removes most of them before the shuffle."""
    return select_valid_checkouts(checkouts).distinct()


def build_checkout_histories(checkouts: DataFrame, *extra_cols: str) -> SlicedTable:
    """Build a deduplicated, time-ordered history of valid checkouts per customer, sliced to mitigate data skew."""
    return SlicedTable.cut(
        select_valid_checkouts(checkouts, *extra_cols),
        "customer_id",
        EVENT_ORDER,
        distinct=True,
    )


def is_paid() -> Column:
    """Return whether the amount is positive; refunds and card verifications are not purchases."""
    return col("amount") > 0


def has_valid_coordinates() -> Column:
    """Return whether the checkout has a valid latitude and longitude."""
    return is_valid_coordinate(col("latitude"), col("longitude"))


def is_off_hours(thresholds: PatternLimits) -> Column:
    """Return whether the checkout occurred outside business hours (UTC)."""
    return ~hour("event_at").between(
        thresholds.opening_hour, thresholds.closing_hour - 1
    )


def location_event_struct() -> Column:
    """Return a checkout's time and location as a struct that sorts in event order, or null without valid coordinates."""
    return when(has_valid_coordinates(), struct(*EVENT_ORDER, "latitude", "longitude"))


def is_impossible_trip(start: Column, end: Column, thresholds: PatternLimits) -> Column:
    """Return whether two location events are too far apart for the elapsed time, or null if either is missing."""
    within_time_window = end["event_at"] - start["event_at"] <= hours_interval(
        thresholds.travel_hours
    )
    return within_time_window & (great_circle_km(start, end) >= thresholds.travel_km)

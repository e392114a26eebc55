"""Per-customer checkout signals for risk scoring, computed in a single pass over the checkout log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.clock import hours_interval
from tillwatch.operators.skew import repartition_by_key
from tillwatch.operators.slices import PRECEDING_FRAME, SLICE_COLUMN, UNBOUNDED_FRAME
from tillwatch.risk.events import (
    EVENT_ORDER,
    build_checkout_histories,
    is_impossible_trip,
    is_off_hours,
    location_event_struct,
)
from tillwatch.settings import PatternLimits

# Signal columns and their default values for customers with no checkouts.
SIGNAL_DEFAULTS = {
    "total_checkouts": 0,
    "off_hours_checkouts": 0,
    "active_days": 0,
    "max_daily": 0,
    "impossible_trips": 0,
    "has_burst": False,
}


def checkout_signals(
    checkouts: DataFrame, thresholds: PatternLimits = PatternLimits()
) -> DataFrame:
    """Return one row per customer with checkouts, containing the columns in SIGNAL_DEFAULTS."""
    return (
        daily_signals(checkouts, thresholds)
        .groupBy("customer_id")
        .agg(
            F.sum("checkouts").alias("total_checkouts"),
            F.sum("at_night").alias("off_hours_checkouts"),
            count("*").alias("active_days"),
            F.max("checkouts").alias("max_daily"),
            F.sum("trips").alias("impossible_trips"),
            (count_if("burst") > 0).alias("has_burst"),
        )
    )


def daily_signals(checkouts: DataFrame, thresholds: PatternLimits) -> DataFrame:
    """Aggregate the `checkouts`, `at_night` and `trips` counts and the `burst` flag by customer and `day`.

    Impossible trips and bursts are attributed to the day they end, and are detected by two window stages.
    The first runs within each slice of a customer's history and pre-aggregates it to daily counts, keeping
    individual rows only for checkouts at slice boundaries. The second runs over those boundary rows to
    detect patterns that span slices. A customer's rows are shuffled to a single task only after
    pre-aggregation has reduced them to one per day plus a few per slice.
    """
    partial_signals = _add_cross_slice_signals(
        repartition_by_key(
            _compute_slice_signals(checkouts, thresholds), "customer_id"
        ),
        thresholds,
    )
    return partial_signals.groupBy("customer_id", "day").agg(
        F.sum("checkouts").alias("checkouts"),
        F.sum("at_night").alias("at_night"),
        F.sum("trips").alias("trips"),
        bool_or("burst").alias("burst"),
    )


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(window.rowsBetween(*PRECEDING_FRAME))


def _compute_slice_signals(
    checkouts: DataFrame, thresholds: PatternLimits
) -> DataFrame:
    """Aggregate signals by slice and day, keeping boundary checkouts as separate rows with an `edge` struct.

    Boundary checkouts are those a cross-slice pattern can involve: a slice's first and last few checkouts
    for bursts, and its first and last checkout with coordinates for trips.
    """
    slices = build_checkout_histories(checkouts, "latitude", "longitude")
    slice_window = slices.window()
    burst_offset = thresholds.burst_checkouts - 1
    location = col("here")
    previous_location = col("previous")
    window_columns = {
        "previous": _previous_non_null(location, slice_window),
        "final": last(location, ignorenulls=True).over(
            slice_window.rowsBetween(*UNBOUNDED_FRAME)
        ),
        "run_start": lag("event_at", burst_offset).over(slice_window),
        "run_end": lead("event_at", burst_offset).over(slice_window),
    }
    is_first_location = location.isNotNull() & previous_location.isNull()
    is_boundary = (
        col("run_start").isNull()
        | col("run_end").isNull()
        | is_first_location
        | (location == col("final"))
    )
    boundary_event = when(
        slices.is_cut & is_boundary,
        struct(*EVENT_ORDER, location, is_first_location.alias("opens_slice")),
    )
    return (
        slices.rows.withColumn("here", location_event_struct())
        .withColumns(window_columns)
        .groupBy(
            "customer_id",
            SLICE_COLUMN,
            col("event_at").cast("date").alias("day"),
            boundary_event.alias("edge"),
        )
        .agg(
            count("*").alias("checkouts"),
            count_if(is_off_hours(thresholds)).alias("at_night"),
            count_if(is_impossible_trip(previous_location, location, thresholds)).alias(
                "trips"
            ),
            bool_or(
                col("event_at") - col("run_start")
                <= hours_interval(thresholds.burst_hours)
            ).alias("burst"),
        )
    )


def _add_cross_slice_signals(
    slice_signals: DataFrame, thresholds: PatternLimits
) -> DataFrame:
    """Add bursts and trips that span slices, using a window over each customer's boundary checkouts."""
    # Rows with a null `edge` sort first, so they never fall between two boundary rows.
    customer_window = Window.partitionBy("customer_id").orderBy(
        *(f"edge.{name}" for name in EVENT_ORDER)
    )
    event_at = col("edge.event_at")
    location = col("edge.here")
    lagged_df = slice_signals.withColumns(
        {
            "previous": _previous_non_null(location, customer_window),
            "run_start": lag(event_at, thresholds.burst_checkouts - 1).over(
                customer_window
            ),
        }
    )
    is_cross_slice_trip = col("edge.opens_slice") & is_impossible_trip(
        col("previous"), location, thresholds
    )
    return lagged_df.withColumns(
        {
            "trips": when(is_cross_slice_trip, 1).otherwise(col("trips")),
            "burst": col("burst")
            | (event_at - col("run_start") <= hours_interval(thresholds.burst_hours)),
        }
    )


def with_signals(customers: DataFrame, signals: DataFrame) -> DataFrame:
    """Left join signals to one row per customer, filling in defaults for customers with no checkouts."""
    return customers.join(signals, "customer_id", "left").fillna(SIGNAL_DEFAULTS)


def with_off_hours_flag(customers: DataFrame, thresholds: PatternLimits) -> DataFrame:
    """Add `mostly_off_hours` from per-customer checkout counts; null for customers with no checkouts."""
    off_hours_share = try_divide("off_hours_checkouts", "total_checkouts")
    return customers.withColumn(
        "mostly_off_hours", off_hours_share >= thresholds.off_hours_share
    )


def with_ratios(customers: DataFrame, thresholds: PatternLimits) -> DataFrame:
    """Add `mostly_off_hours` and `avg_daily`, derived from the signal columns."""
    avg_daily = coalesce(try_divide("total_checkouts", "active_days"), lit(0.0))
    return with_off_hours_flag(customers, thresholds).withColumn("avg_daily", avg_daily)

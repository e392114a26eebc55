"""Detection of suspicious patterns in the checkout log, with supporting evidence.

All windows over a customer's history are sliced (see `operators.slices`) and use expanding frames,
so the work is linear and evenly distributed even when checkouts are skewed toward one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    when,
    xxhash64,
)

from tillwatch.functions.clock import (
    EPOCH,
    hours_interval,
    timestamp_ntz_literal,
    seconds_between,
)
from tillwatch.functions.geo import great_circle_km
from tillwatch.functions.labels import recode
from tillwatch.functions.money import decimal_literal
from tillwatch.operators.skew import HotKeys, salted_join, source_partition_salt
from tillwatch.operators.slices import (
    SlicedTable,
    preceding_max,
    overall_max,
    overall_min,
    running_sum,
)
from tillwatch.risk.events import (
    select_valid_checkouts,
    deduplicate_checkouts,
    build_checkout_histories,
    is_impossible_trip,
    has_valid_coordinates,
    is_off_hours,
    is_paid,
    location_event_struct,
)
from tillwatch.settings import PatternLimits
from tillwatch.sources.folders import materialize

_ENTER, _PROBE, _LEAVE = range(3)


def timeline(checkouts: DataFrame) -> DataFrame:
    """Return each checkout with its per-customer sequence number and the customer's first and last timestamps."""
    numbered = build_checkout_histories(checkouts).measure(
        sequence_no=running_sum(lit(1)),
        first_transaction=overall_min(col("event_at")),
        last_transaction=overall_max(col("event_at")),
    )
    return numbered.select(
        "checkout_id",
        "customer_id",
        "sequence_no",
        "event_at",
        "first_transaction",
        "last_transaction",
    )


def daily_velocity(customers: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return each customer's active day count and max and mean checkouts per active day, or zeros if inactive."""
    per_customer = (
        deduplicate_checkouts(checkouts)
        .groupBy("customer_id", col("event_at").cast("date"))
        .count()
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_days"),
            F.max("count").alias("max_daily"),
            avg("count").alias("avg_daily"),
        )
    )
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .fillna(0)
    )


def high_velocity(
    checkouts: DataFrame, thresholds: PatternLimits = PatternLimits()
) -> DataFrame:
    """Return checkouts that meet the burst threshold, with their trailing-window count (both bounds inclusive).

    A sliding RANGE frame would recompute the whole window for every row, which is quadratic for a high-volume
    account. Instead, each checkout increments a running count at its event time and decrements it one window
    later. A probe event reads the count after all increments and before all decrements at the same timestamp.
    """
    step = col("step")
    window_events = (
        materialize(
            _filter_burst_candidates(select_valid_checkouts(checkouts), thresholds)
        )
        .withColumn("step", explode(lit([_ENTER, _PROBE, _LEAVE])))
        .withColumn(
            "event_at",
            col("event_at")
            + recode(
                step,
                {_LEAVE: hours_interval(thresholds.burst_hours)},
                hours_interval(0),
            ),
        )
    )
    sliced_events = SlicedTable.cut(
        window_events, "customer_id", ("event_at", "step", "checkout_id"), distinct=True
    )
    running_counts = sliced_events.measure(
        checkouts_24h=running_sum(recode(step, {_ENTER: 1, _LEAVE: -1}, 0))
    )
    bursts = running_counts.filter(
        (step == _PROBE) & (col("checkouts_24h") >= thresholds.burst_checkouts)
    )
    return bursts.select("checkout_id", "customer_id", "event_at", "checkouts_24h")


def _filter_burst_candidates(
    checkouts: DataFrame, thresholds: PatternLimits
) -> DataFrame:
    """Prefilter checkouts to those that could be part of a burst.

    With time split into buckets one window long, any burst falls within two adjacent buckets whose combined count
    meets the threshold. Duplicates and hash collisions can only add false positives.
    """
    bucket = floor(
        seconds_between(timestamp_ntz_literal(EPOCH), col("event_at"))
        / (3600 * thresholds.burst_hours)
    )
    bucket_pairs = checkouts.select(
        "customer_id", explode(array(bucket - 1, bucket)).alias("first")
    )
    candidate_pairs = (
        bucket_pairs.groupBy("customer_id", "first")
        .count()
        .filter(col("count") >= thresholds.burst_checkouts)
    )
    bucket_keys = array(
        *(
            xxhash64("customer_id", (col("first") + offset).cast("bigint"))
            for offset in (0, 1)
        )
    )
    candidate_buckets = materialize(
        candidate_pairs.withColumn("span", explode(bucket_keys))
        .groupBy("span")
        .agg(F.max("count").alias("n"))
    )
    hot_keys = HotKeys.counted(candidate_buckets, "span", "n")
    keyed_checkouts = checkouts.withColumn(
        "span", xxhash64("customer_id", bucket.cast("bigint"))
    )
    return salted_join(
        keyed_checkouts,
        candidate_buckets,
        "span",
        spread_by=source_partition_salt("checkout_id"),
        how="left_semi",
        hot=hot_keys,
    ).drop("span")


def impossible_travel(
    checkouts: DataFrame, thresholds: PatternLimits = PatternLimits()
) -> DataFrame:
    """Return geolocated checkouts that are too far from the customer's previous one given the elapsed time."""
    geolocated = build_checkout_histories(
        checkouts.filter(has_valid_coordinates()), "latitude", "longitude"
    )
    pairs = geolocated.measure(
        previous=preceding_max(location_event_struct())
    ).withColumn("here", location_event_struct())
    current = col("here")
    previous = col("previous")
    return pairs.filter(is_impossible_trip(previous, current, thresholds)).select(
        "checkout_id",
        "customer_id",
        previous["checkout_id"].alias("previous_checkout_id"),
        "event_at",
        great_circle_km(previous, current).alias("distance_km"),
        (
            seconds_between(previous["event_at"], current["event_at"]).cast("double")
            / 3600
        ).alias("hours_apart"),
    )


def with_prior_spend(checkouts: DataFrame) -> DataFrame:
    """Return paid checkouts with the customer's `first_checkout_at`, `prior_count` and `prior_spent`."""
    amount = col("amount")
    running_totals = build_checkout_histories(
        checkouts.filter(is_paid()), "amount"
    ).measure(
        count=running_sum(lit(1)),
        spent=running_sum(amount),
        first_checkout_at=overall_min(col("event_at")),
    )
    prior_totals = {
        "prior_count": col("count") - 1,
        "prior_spent": col("spent") - amount,
    }
    return running_totals.withColumns(prior_totals).drop("count", "spent")


def _is_spike(thresholds: PatternLimits) -> Column:
    prior_count = col("prior_count")
    # Multiply both sides by the count to keep the comparison in exact decimal arithmetic.
    exceeds_threshold = col("amount") * prior_count > col(
        "prior_spent"
    ) * decimal_literal(thresholds.spike_multiplier)
    return (prior_count >= thresholds.spike_baseline_checkouts) & exceeds_threshold


def filter_spikes(
    checkouts_with_prior_spend: DataFrame, thresholds: PatternLimits = PatternLimits()
) -> DataFrame:
    """Filter `with_prior_spend` output to amount spikes that have enough prior checkouts for a baseline."""
    prior_mean = (col("prior_spent").cast("double") / col("prior_count")).alias(
        "prior_mean"
    )
    return checkouts_with_prior_spend.filter(_is_spike(thresholds)).select(
        "checkout_id", "customer_id", "event_at", "amount", "prior_count", prior_mean
    )


def amount_spikes(
    checkouts: DataFrame, thresholds: PatternLimits = PatternLimits()
) -> DataFrame:
    """Return checkouts whose amount exceeds `spike_multiplier` times the customer's prior mean."""
    return filter_spikes(with_prior_spend(checkouts), thresholds)


def _is_in_early_period(thresholds: PatternLimits) -> Column:
    return col("event_at") - col("first_checkout_at") < hours_interval(
        24 * thresholds.early_days
    )


def _exceeds_early_activity_limits(
    checkout_count: Column, spent: Column, thresholds: PatternLimits
) -> Column:
    return (checkout_count >= thresholds.early_checkouts) & (
        spent >= decimal_literal(thresholds.early_spent)
    )


def early_activity(
    checkouts: DataFrame, thresholds: PatternLimits = PatternLimits()
) -> DataFrame:
    """Return customers who meet the count and spend thresholds within `early_days` of their first purchase."""
    paid_checkouts = select_valid_checkouts(checkouts.filter(is_paid()), "amount")
    customer_stats = paid_checkouts.groupBy("customer_id").agg(
        F.min("event_at").alias("first_checkout_at"), count("*").alias("rows")
    )
    candidates = customer_stats.filter(col("rows") >= thresholds.early_checkouts)
    hot_keys = HotKeys.find(paid_checkouts, "customer_id")
    return (
        salted_join(
            paid_checkouts,
            candidates,
            "customer_id",
            spread_by=source_partition_salt("checkout_id"),
            how="inner",
            hot=hot_keys,
        )
        .filter(_is_in_early_period(thresholds))
        .distinct()
        .groupBy("customer_id", "first_checkout_at")
        .agg(count("*").alias("early_checkouts"), F.sum("amount").alias("early_spent"))
        .filter(
            _exceeds_early_activity_limits(
                col("early_checkouts"), col("early_spent"), thresholds
            )
        )
    )


def count_off_hours_checkouts(
    checkouts: DataFrame, thresholds: PatternLimits = PatternLimits()
) -> DataFrame:
    """Count total and off-hours checkouts per customer."""
    return (
        deduplicate_checkouts(checkouts)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_checkouts"),
            count_if(is_off_hours(thresholds)).alias("off_hours_checkouts"),
        )
    )


def find_off_hours_customers(
    checkouts: DataFrame, thresholds: PatternLimits = PatternLimits()
) -> DataFrame:
    """Return customers whose share of off-hours checkouts meets the threshold."""
    return (
        count_off_hours_checkouts(checkouts, thresholds)
        .withColumn(
            "off_hours_share", col("off_hours_checkouts") / col("total_checkouts")
        )
        .filter(col("off_hours_share") >= thresholds.off_hours_share)
    )


def advisory_indicators(
    checkouts: DataFrame,
    thresholds: PatternLimits = PatternLimits(),
    confidence: float = 0.6,
) -> DataFrame:
    """Return one indicator per customer and unscored pattern (amount spike or high new-customer activity)."""
    spike_type = "AMOUNT_SPIKE"
    early_activity_type = "NEW_CUSTOMER_HIGH_ACTIVITY"
    candidate_types = array(
        when(_is_spike(thresholds), spike_type),
        when(_is_in_early_period(thresholds), early_activity_type),
    )
    indicator_type = col("indicator_type")
    is_high_activity = _exceeds_early_activity_limits(
        col("checkouts"), col("amount"), thresholds
    )
    return (
        with_prior_spend(checkouts)
        .withColumn("indicator_type", explode(candidate_types))
        .filter(indicator_type.isNotNull())
        .groupBy("customer_id", indicator_type)
        .agg(
            count("*").alias("checkouts"),
            F.sum("amount").alias("amount"),
            F.min("event_at").alias("since"),
        )
        .filter((indicator_type == spike_type) | is_high_activity)
        .withColumns({"severity": lit("medium"), "confidence": lit(confidence)})
    )

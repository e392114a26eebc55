"""Real-time alerts on the checkout stream, which should be delivered in `received_at` order.

Checkouts arrive out of event-time order. Each is buffered in the `pending` table until the watermark passes it,
so alerts are written once and never retracted. The jobs track their own watermark because Spark's silently
drops late rows and can't flush buffered rows without ending the stream.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from tillwatch.functions.clock import epoch_micros, hours_interval, start_of_hour
from tillwatch.functions.labels import first_match
from tillwatch.operators.caching import cached
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.skew import HotKeys, salted_join
from tillwatch.operators.totals import union_by_name
from tillwatch.plans.shop import Shop
from tillwatch.risk import patterns
from tillwatch.risk.events import (
    EVENT_ORDER,
    select_valid_checkouts,
    has_customer_and_timestamp,
    has_valid_coordinates,
    is_paid,
)
from tillwatch.settings import PatternLimits
from tillwatch.sources.folders import Folder
from tillwatch.streaming.job import StreamJob, deduplicate_stream
from tillwatch.streaming.tables import AppendTable, BatchStateTable, UpsertTable

LATE_AFTER_HOURS = 1
_LATE_AFTER_MICROS = LATE_AFTER_HOURS * 3600 * 1_000_000
_BEFORE_ALL, _AFTER_ALL = -(2**63) + 1, 2**63 - 1


@dataclass(frozen=True)
class FinalizedBatch:
    """Checkouts finalized when a batch advanced the watermark from `since` to `until`, in epoch microseconds."""

    checkouts: DataFrame
    batch_id: int
    since: int
    until: int


class CheckoutAlerts(StreamJob):
    """Base job that evaluates each distinct checkout with a customer and timestamp, or routes it to `late_checkouts`.

    A routed checkout has the reason `late` if it was received over an hour after its event time, or `out_of_turn`
    if it was received on time but delivered after the watermark had passed it.
    """

    source_table, arrival_column = "checkouts", "received_at"
    output_mode = "update"
    # Columns the job reads in addition to checkout ID, customer ID and event time.
    details: tuple[str, ...] = ()

    def __init__(
        self, folder: Folder, thresholds: PatternLimits = PatternLimits()
    ) -> None:
        super().__init__(folder)
        self.limits = thresholds
        self.alerts = AppendTable(folder / "alerts")
        self.late = AppendTable(folder / "late_checkouts")
        self.pending = BatchStateTable(folder / "pending")
        self.pending_alerts = BatchStateTable(folder / "pending_alerts")

    @classmethod
    def for_shop(cls, folder: Folder, shop: Shop) -> Self:
        return cls(folder, shop.settings.patterns)

    @abstractmethod
    def detect(self, batch: FinalizedBatch) -> DataFrame:
        """Return the alerts for a finalized batch, using the state saved by previous batches."""

    @abstractmethod
    def remember(self, batch: FinalizedBatch) -> None:
        """Save the state that later batches need."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter(has_customer_and_timestamp()))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_df = self.pending.read(batch_id - 1)
        previous_watermark = (
            _BEFORE_ALL
            if pending_df is None
            else self.pending.notes(batch_id - 1)["horizon"]
        )
        event_micros = epoch_micros(col("event_at"))
        received_micros = epoch_micros(col("received_at"))
        reason = first_match(
            [
                (received_micros - event_micros > _LATE_AFTER_MICROS, "late"),
                (event_micros < previous_watermark, "out_of_turn"),
            ]
        )
        with cached(batch_df.withColumn("reason", reason)) as incoming_df:
            watermark, late_count = incoming_df.agg(
                F.max(received_micros) - _LATE_AFTER_MICROS, count("reason")
            ).first()
            watermark = (
                previous_watermark
                if watermark is None
                else max(previous_watermark, watermark)
            )
            # The first batch is written even if empty, so that the table exists from the start.
            if late_count or batch_id == 0:
                self.late.append(batch_id, incoming_df.filter(isnotnull("reason")))
            buffered_df = _union_with_previous(
                select_valid_checkouts(
                    incoming_df.filter(isnull("reason")), *self.details
                ),
                pending_df,
            )
            finalized_batch = FinalizedBatch(
                buffered_df.filter(event_micros < watermark),
                batch_id,
                previous_watermark,
                watermark,
            )
            self.alerts.append(batch_id, self.detect(finalized_batch))
            self.remember(finalized_batch)
            self.pending.write(
                batch_id,
                buffered_df.filter(event_micros >= watermark),
                horizon=watermark,
            )

    def flush(self) -> None:
        """Evaluate pending checkouts as if the input had ended. They stay buffered, so the stream can continue."""
        last_batch_id = self.pending.last_batch()
        if (
            last_batch_id is not None
            and self.pending_alerts.read(last_batch_id) is None
        ):
            finalized_batch = FinalizedBatch(
                self.pending.read(last_batch_id),
                last_batch_id + 1,
                self.pending.notes(last_batch_id)["horizon"],
                _AFTER_ALL,
            )
            self.pending_alerts.write(last_batch_id, self.detect(finalized_batch))

    def result(self) -> DataFrame | None:
        """Return finalized alerts, plus provisional alerts from the last flush if no batch has run since."""
        last_batch_id = self.alerts.last_batch()
        return (
            None
            if last_batch_id is None
            else _union_with_previous(
                self.alerts.read(), self.pending_alerts.read(last_batch_id)
            )
        )


def _union_with_previous(df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    return df if previous_df is None else union_by_name([df, previous_df])


def _is_within_watermark(
    timestamp: Column, lookback_hours: int, watermark: int
) -> Column:
    return epoch_micros(timestamp + hours_interval(lookback_hours)) >= watermark


class HighVelocity(CheckoutAlerts):
    """Alerts on each window, sliding hourly, in which a customer's checkout count reaches the burst threshold.

    State holds the hourly counts still needed by open windows.
    """

    name = "high_velocity"

    def __init__(
        self, folder: Folder, thresholds: PatternLimits = PatternLimits()
    ) -> None:
        super().__init__(folder, thresholds)
        self._recent = BatchStateTable(folder / "recent_hours")

    def detect(self, batch: FinalizedBatch) -> DataFrame:
        window_ends = array(
            *(
                col("hour") + hours_interval(offset + 1)
                for offset in range(self.limits.burst_hours)
            )
        )
        window_end = col("window_end")
        return (
            self._hourly(batch)
            .withColumn("window_end", explode(window_ends))
            .filter(epoch_micros(window_end).between(batch.since + 1, batch.until))
            .groupBy("customer_id", window_end)
            .agg(F.sum("count").alias("checkout_count"))
            .filter(col("checkout_count") >= self.limits.burst_checkouts)
            .select(
                "customer_id",
                (window_end - hours_interval(self.limits.burst_hours)).alias(
                    "window_start"
                ),
                window_end,
                "checkout_count",
            )
        )

    def remember(self, batch: FinalizedBatch) -> None:
        is_needed = _is_within_watermark(
            col("hour"), self.limits.burst_hours, batch.until
        )
        self._recent.write(batch.batch_id, self._hourly(batch).filter(is_needed))

    def _hourly(self, batch: FinalizedBatch) -> DataFrame:
        hour = start_of_hour(col("event_at")).alias("hour")
        new_counts = batch.checkouts.select("customer_id", hour, lit(1).alias("count"))
        all_counts = _union_with_previous(
            new_counts, self._recent.read(batch.batch_id - 1)
        )
        return all_counts.groupBy("customer_id", "hour").agg(
            F.sum("count").alias("count")
        )


class ImpossibleTravel(CheckoutAlerts):
    """Alerts on impossible travel. State holds the latest geolocated checkout of each recently active customer."""

    name = "impossible_travel"
    details = ("latitude", "longitude")

    def __init__(
        self, folder: Folder, thresholds: PatternLimits = PatternLimits()
    ) -> None:
        super().__init__(folder, thresholds)
        self._last_seen = BatchStateTable(folder / "last_seen")

    def detect(self, batch: FinalizedBatch) -> DataFrame:
        return patterns.impossible_travel(self._located(batch), self.limits)

    def remember(self, batch: FinalizedBatch) -> None:
        recent_checkouts = self._located(batch).filter(
            _is_within_watermark(col("event_at"), self.limits.travel_hours, batch.until)
        )
        self._last_seen.write(
            batch.batch_id,
            latest_per_key(recent_checkouts, "customer_id", by=struct(*EVENT_ORDER)),
        )

    def _located(self, batch: FinalizedBatch) -> DataFrame:
        return _union_with_previous(
            batch.checkouts, self._last_seen.read(batch.batch_id - 1)
        ).filter(has_valid_coordinates())


class AmountSpike(CheckoutAlerts):
    """Alerts on amounts far above the running mean. State holds a checkout count and total spend per customer."""

    name = "amount_spike"
    details = ("amount",)

    def __init__(
        self, folder: Folder, thresholds: PatternLimits = PatternLimits()
    ) -> None:
        super().__init__(folder, thresholds)
        self._past = UpsertTable(folder / "past_spend", "customer_id")

    def detect(self, batch: FinalizedBatch) -> DataFrame:
        paid_checkouts = batch.checkouts.filter(is_paid())
        previous_totals = self._past_of(batch)
        running_totals = patterns.with_prior_spend(paid_checkouts)
        if previous_totals is not None:
            hot_keys = HotKeys.find(paid_checkouts, "customer_id")
            running_totals = salted_join(
                running_totals,
                previous_totals,
                "customer_id",
                spread_by="checkout_id",
                hot=hot_keys,
            ).withColumns(
                {
                    f"prior_{name}": col(f"prior_{name}") + zeroifnull(f"past_{name}")
                    for name in ("count", "spent")
                }
            )
        return patterns.filter_spikes(running_totals, self.limits)

    def remember(self, batch: FinalizedBatch) -> None:
        new_spend = batch.checkouts.filter(is_paid()).selectExpr(
            "customer_id", "1L AS past_count", "amount AS past_spent"
        )
        totals = (
            _union_with_previous(new_spend, self._past_of(batch))
            .groupBy("customer_id")
            .agg(
                F.sum("past_count").alias("past_count"),
                F.sum("past_spent").cast("decimal(22,2)").alias("past_spent"),
            )
        )
        self._past.upsert(batch.batch_id, totals)

    def _past_of(self, batch: FinalizedBatch) -> DataFrame | None:
        return self._past.read(
            before=batch.batch_id, keys=batch.checkouts.filter(is_paid())
        )

"""Incrementally update customer fraud scores as checkouts arrive."""

from __future__ import annotations

from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tillwatch.functions.clock import utc_now
from tillwatch.operators.caching import cached
from tillwatch.operators.skew import salted_join
from tillwatch.operators.totals import union_by_name
from tillwatch.plans.shop import Shop
from tillwatch.risk.events import select_valid_checkouts
from tillwatch.risk.scoring import SCORE_COLUMNS, assess_risk
from tillwatch.risk.signals import SIGNAL_DEFAULTS, checkout_signals
from tillwatch.settings import Settings
from tillwatch.sources.folders import Folder
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.tables import DayPartitionedLog, UpsertTable

# Signals grouped by how they aggregate across a customer's days: sum or max.
_SUM_COLUMNS = (
    "total_checkouts",
    "off_hours_checkouts",
    "active_days",
    "impossible_trips",
)
_MAX_COLUMNS = ("max_daily", "has_burst")


class LiveScores(StreamJob):
    """Rescores the customers in each micro-batch. Results always match batch scoring of all checkouts so far.

    Late checkouts are never dropped, and one that falls between two others can invalidate an impossible trip,
    so checkout history is retained. To avoid scanning a customer's full history, each micro-batch computes the
    signals for the surrounding days with and without its new checkouts, and applies the delta.

    The set of customers and their order metrics are fixed when the job first starts.
    """

    name = "fraud_scores"
    source_table, arrival_column = "checkouts", "received_at"

    def __init__(
        self, folder: Folder, metrics: DataFrame, settings: Settings = Settings()
    ) -> None:
        super().__init__(folder)
        self.settings = settings
        self.scores = UpsertTable(folder / "scores", "customer_id")
        self.history = DayPartitionedLog(folder / "checkouts")
        self._facts = [*metrics.columns, *SIGNAL_DEFAULTS]
        if not self.scores.is_seeded():
            zero_counts = {name: lit(0).cast("bigint") for name in SIGNAL_DEFAULTS}
            self.scores.seed(
                self._scored(
                    metrics.withColumns({**zero_counts, "has_burst": lit(False)})
                )
            )

    @classmethod
    def for_shop(cls, folder: Folder, shop: Shop) -> Self:
        return cls(folder, shop.metrics, shop.settings)

    def transform(self, stream: DataFrame) -> DataFrame:
        return select_valid_checkouts(stream, "latitude", "longitude").withColumn(
            "day", col("event_at").cast("date")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Deduplicate first: `_nearby` salts its join by checkout_id, so duplicates in the history would cause skew.
        with cached(batch.distinct()) as incoming:
            thresholds = self.settings.patterns
            history = self._nearby(incoming, batch_id)
            if history is None:
                self._rescore(
                    batch_id, incoming, checkout_signals(incoming, thresholds)
                )
            else:
                with cached(history):
                    new_signals = checkout_signals(
                        union_by_name([history, incoming]), thresholds
                    )
                    negated = checkout_signals(history, thresholds).withColumns(
                        {name: -col(name) for name in _SUM_COLUMNS}
                    )
                    self._rescore(
                        batch_id, incoming, union_by_name([new_signals, negated])
                    )
            self.history.append(batch_id, incoming)

    def result(self) -> DataFrame:
        return self.scores.read().select(*SCORE_COLUMNS)

    def _scored(self, features: DataFrame) -> DataFrame:
        return assess_risk(features, self.settings, utc_now()).select(
            *self._facts, *SCORE_COLUMNS[1:], "analyzed_at"
        )

    def _rescore(
        self, batch_id: int, incoming: DataFrame, signal_deltas: DataFrame
    ) -> None:
        """Merge signal deltas into the stored signals of the batch's customers, and upsert their new scores."""
        sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        maxes = (F.max(name).alias(name) for name in _MAX_COLUMNS)
        deltas = signal_deltas.groupBy("customer_id").agg(
            struct(*sums, *maxes).alias("change")
        )
        customers = (
            self.scores.read(before=batch_id, keys=incoming)
            .select(self._facts)
            .join(deltas, "customer_id")
        )
        updated = customers.withColumns(
            {
                **{name: col(name) + col(f"change.{name}") for name in _SUM_COLUMNS},
                **{name: greatest(name, f"change.{name}") for name in _MAX_COLUMNS},
            }
        )
        self.scores.upsert(batch_id, self._scored(updated))

    def _nearby(self, incoming: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the same customers' stored checkouts for days within a new checkout's travel or burst window."""
        # A hash collision only adds another full day, which contributes equally with and without the new checkouts.
        join_key = xxhash64("customer_id", "day").alias("customer_day")
        max_offset = ceil(
            max(self.settings.patterns.burst_hours, self.settings.patterns.travel_hours)
            / 24
        )
        window_dates = array(
            *(date_add("day", offset) for offset in range(-max_offset, max_offset + 1))
        )
        affected_days = incoming.withColumn("day", explode(window_dates))
        history = self.history.read(before=batch_id, like=affected_days)
        if history is None:
            return None
        candidates = history.select("*", join_key)
        keys = affected_days.select(join_key).distinct()
        return salted_join(
            candidates, keys, "customer_day", spread_by="checkout_id", how="left_semi"
        ).drop("customer_day")

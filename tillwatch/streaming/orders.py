"""Streaming jobs that load carts and incrementally update customer totals."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.money import sum_in_cents
from tillwatch.ingest import flatten
from tillwatch.models.staging import clean_order_lines, segment
from tillwatch.operators.caching import cached
from tillwatch.plans.shop import Shop
from tillwatch.sources.folders import Folder, materialize
from tillwatch.streaming.job import StreamJob, running_aggregates
from tillwatch.streaming.tables import AppendTable, UpsertTable


class CartLoad(StreamJob):
    """Flattens incoming cart documents into order lines, using the same transformations as the batch load.

    Documents are deduplicated on `doc_seq` in the state store, so one that appears in several files loads once.
    """

    name = "cart_load"
    source_table, arrival_column = "api_carts", "doc_seq"

    def __init__(self, folder: Folder, users: DataFrame) -> None:
        super().__init__(folder)
        self.lines = AppendTable(folder / "order_lines")
        self.quarantine = AppendTable(folder / "quarantined_lines")
        self._owners = materialize(flatten.get_latest_user_countries(users))

    @classmethod
    def for_shop(cls, folder: Folder, shop: Shop) -> Self:
        return cls(folder, shop.table("api_users"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["doc_seq"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            flatten.explode_cart_lines(flatten.with_regions(batch, self._owners))
        ) as lines:
            self.lines.append(batch_id, flatten.filter_valid_lines(lines))
            self.quarantine.append(batch_id, flatten.filter_quarantined_lines(lines))

    def result(self) -> DataFrame | None:
        return self.lines.read()


class CustomerTotals(StreamJob):
    """Incrementally updates each customer's order count, spend, quantity and segment.

    Structured Streaming does not support distinct counts, and a set of carts per customer would grow unbounded
    in one state row. Instead, each (customer, cart) has its own state row, plus one row for the customer's sums.
    """

    name = "customer_metrics"
    source_table, arrival_column = "raw_orders", "order_id"
    output_mode = "update"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.totals = UpsertTable(folder / "customer_totals", "customer_id")

    @classmethod
    def for_shop(cls, folder: Folder, shop: Shop) -> Self:
        return cls(folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        totals_entry = struct(
            lit(None).cast("bigint").alias("cart_id"), "line_total", "quantity"
        )
        cart_entry = struct(
            "cart_id", lit(None).alias("line_total"), lit(None).alias("quantity")
        )
        entries = clean_order_lines(stream).select(
            "customer_id", inline(array(totals_entry, cart_entry))
        )
        sums = sum_in_cents("line_total").alias("total_spent"), F.sum("quantity").alias(
            "total_quantity"
        )
        return running_aggregates(entries, ["customer_id", "cart_id"], *sums)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_cart = col("cart_id").isNotNull()
        sums = (
            F.max(when(~is_cart, col(name))).alias(name)
            for name in ("total_spent", "total_quantity")
        )
        new_cart_count = count_if(is_cart & col("is_new")).alias("total_orders")
        with cached(batch.groupBy("customer_id").agg(new_cart_count, *sums)) as updates:
            totals, stored = updates, self.totals.read(before=batch_id, keys=updates)
            if stored is not None:
                joined = updates.join(
                    stored.selectExpr("customer_id", "total_orders AS before"),
                    "customer_id",
                    "left",
                )
                totals = joined.withColumn(
                    "total_orders", joined.total_orders + zeroifnull("before")
                ).drop("before")
            segment_col = segment(col("total_spent"), col("total_orders"))
            self.totals.upsert(
                batch_id, totals.withColumn("customer_segment", segment_col)
            )

    def result(self) -> DataFrame | None:
        return self.totals.read()

"""Incrementally merge incoming documents into the stored tables, avoiding a full reload."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.clock import timestamp_ntz_literal
from tillwatch.functions.labels import first_match
from tillwatch.functions.money import sum_in_cents, sum_or_zero
from tillwatch.ingest import flatten
from tillwatch.ingest.load import build_raw_orders, users_without_id
from tillwatch.operators.caching import cached
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.ranking import with_running_sums
from tillwatch.operators.skew import salted_join
from tillwatch.operators.totals import content_digest, union_by_name
from tillwatch.sources.folders import materialize
from tillwatch.sources.store import TableStore

logger = logging.getLogger(__name__)

_MAX_SAFE_BASE_ID = 2**62


def upsert_users(
    store: TableStore, stored_customers: DataFrame, users: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert user documents into `raw_customers` and return the table. Users without an id are quarantined.

    `customer_changes` lists the customers that the batch inserted or updated. It is written first and only once
    per batch, so it still reflects the original changes after a rerun or an interrupted run.
    """
    batch_digest = content_digest(users)
    with cached(merge_customers(stored_customers, users, run_time)) as merged:
        if store.note("customer_changes", "delivery") != batch_digest:
            changes = merged.filter("change_type != 'unchanged'").select(
                "customer_id", "change_type"
            )
            store.replace("customer_changes", changes, delivery=batch_digest)
        tables = {
            "raw_customers": merged.drop("change_type"),
            "quarantined_users": users_without_id(users),
        }
        return store.replace_all(tables)["raw_customers"]


def compute_stored_cart_stats(
    stored_orders: DataFrame, valid_carts: DataFrame
) -> DataFrame:
    """Return the line count (`lines`) and max line id (`last`) per `replaced` cart, plus one row for all other carts.

    Lines are pre-aggregated to one row per cart, so the join needs no salting.
    """
    cart_stats = stored_orders.groupBy("cart_id").agg(
        count("*").alias("lines"), F.max("order_id").alias("last")
    )
    flagged = cart_stats.join(
        valid_carts.selectExpr("id AS cart_id", "id AS replaced"), "cart_id", "left"
    )
    return materialize(
        flagged.groupBy("replaced").agg(
            F.sum("lines").alias("lines"), F.max("last").alias("last")
        )
    )


def get_replaced_cart_ids(cart_stats: DataFrame) -> DataFrame:
    """Return the `cart_id` of each cart present in both the stored table and the incoming batch.

    New carts are excluded, so Spark can broadcast the result even when the full batch is too large to broadcast.
    """
    return cart_stats.select(col("replaced").alias("cart_id")).dropna()


def upsert_carts(
    store: TableStore,
    stored_orders: DataFrame,
    valid_carts: DataFrame,
    skipped_carts: DataFrame,
    run_time: datetime,
    cart_stats: DataFrame | None = None,
) -> DataFrame:
    """Upsert the valid carts from `split_valid_carts` into `raw_orders` and return a per-cart change summary.

    Rejects go to `skipped_carts` and `quarantined_lines`. Pass the `compute_stored_cart_stats` result if available.
    """
    # Line positions from a full load are not comparable across batches.
    stored_orders = stored_orders.drop("doc_seq", "line_no")
    cart_stats = (
        compute_stored_cart_stats(stored_orders, valid_carts)
        if cart_stats is None
        else cart_stats
    )
    replaced_ids = get_replaced_cart_ids(cart_stats)
    row_count, max_order_id = cart_stats.agg(
        sum_or_zero("lines"), zeroifnull(F.max("last"))
    ).first()

    lines = flatten.explode_cart_lines(valid_carts)
    if max_order_id < _MAX_SAFE_BASE_ID:
        new_orders = build_raw_orders(lines, run_time, first_id=max_order_id + 1)
    else:
        new_orders = _assign_unused_ids(
            build_raw_orders(lines, run_time), stored_orders, row_count
        )
    retained_orders = salted_join(
        stored_orders, replaced_ids, "cart_id", spread_by="order_id", how="left_anti"
    )
    merged = union_by_name(
        df.select(stored_orders.columns) for df in (retained_orders, new_orders)
    )
    written = store.replace_all(
        {
            "raw_orders": merged,
            "skipped_carts": skipped_carts,
            "quarantined_lines": flatten.filter_quarantined_lines(lines),
        }
    )
    if skipped_count := store.row_count("skipped_carts"):
        logger.warning(
            "skipped %d carts without an id or a known customer", skipped_count
        )
    return summarize_cart_changes(written["raw_orders"], replaced_ids, valid_carts)


def merge_customers(
    stored_customers: DataFrame, users: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge each user's latest document into the stored customers and tag each row with its `change_type`.

    A row is updated only if a field differs, so the merge is idempotent.
    """
    incoming = flatten.customer_rows(users)
    fields = [name for name in incoming.columns if name != "customer_id"]
    old, new = col("old"), col("new")
    joined = stored_customers.select(
        "customer_id", struct(*fields).alias("old"), "created_at", "updated_at"
    ).join(
        incoming.select("customer_id", struct(*fields).alias("new")),
        "customer_id",
        "full",
    )
    is_inserted = old.isNull()
    is_unchanged = new.isNull() | old.eqNullSafe(new)
    return joined.select(
        "customer_id",
        coalesce(new, old).alias("current"),
        when(is_inserted, timestamp_ntz_literal(run_time))
        .otherwise(col("created_at"))
        .alias("created_at"),
        when(is_unchanged, col("updated_at"))
        .otherwise(timestamp_ntz_literal(run_time))
        .alias("updated_at"),
        first_match(
            [(is_inserted, "inserted"), (is_unchanged, "unchanged")], "updated"
        ).alias("change_type"),
    ).select("customer_id", "current.*", "created_at", "updated_at", "change_type")


def build_customer_lookup(stored_customers: DataFrame, users: DataFrame) -> DataFrame:
    """Return `customer_id` and `country` for all stored and incoming customers. Incoming values take precedence."""
    incoming = flatten.get_latest_user_countries(users)
    return (
        stored_customers.select(incoming.columns)
        .join(incoming, "customer_id", "left_anti")
        .unionByName(incoming)
    )


def split_valid_carts(
    carts: DataFrame, customer_lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split cart documents into valid carts, with their region, and skipped carts, with a `reason`.

    Carts are deduplicated to the latest document per id. A valid cart's customer must exist in `customer_lookup`.
    """
    latest_carts = latest_per_key(
        carts.filter(col("id").isNotNull()), "id", by="doc_seq"
    )
    candidates = materialize(latest_carts.unionByName(carts.filter(col("id").isNull())))
    reason = first_match(
        [
            (col("id").isNull(), "missing_id"),
            (col("customer_id").isNull(), "missing_customer"),
            (col("region").isNull(), "unknown_customer"),
        ]
    )
    classified = materialize(
        flatten.with_regions(candidates, customer_lookup).withColumn("reason", reason)
    )
    skipped_carts = classified.filter(col("reason").isNotNull())
    return (
        classified.filter(col("reason").isNull()).drop("reason"),
        skipped_carts.select(
            "doc_seq", col("id").alias("cart_id"), "customer_id", "reason"
        ),
    )


def _assign_unused_ids(
    new_orders: DataFrame, stored_orders: DataFrame, stored_count: int
) -> DataFrame:
    """Assign the smallest unused positive ids to new order lines. Needed when the stored ids are hashes."""

    def with_row_number(df: DataFrame) -> DataFrame:
        return with_running_sums(df, [col("order_id")], place=lit(1))

    lines = with_row_number(new_orders).drop("order_id")
    candidate_ids = stored_orders.sparkSession.range(
        1, stored_count + lines.count() + 1
    ).toDF("order_id")
    return lines.join(
        with_row_number(candidate_ids.join(stored_orders, "order_id", "left_anti")),
        "place",
    ).drop("place")


def summarize_cart_changes(
    merged: DataFrame, replaced_ids: DataFrame, valid_carts: DataFrame
) -> DataFrame:
    """Return one row per cart in the merged table, with its totals and `change_type`."""
    flagged = union_by_name(
        [
            merged.select(
                "cart_id", "quantity", "line_total", lit(True).alias("is_line")
            ),
            replaced_ids.select("cart_id", lit(True).alias("was_stored")),
            valid_carts.select(
                col("id").alias("cart_id"), lit(True).alias("was_taken")
            ),
        ]
    )
    in_batch = bool_or("was_taken")
    change_type = first_match(
        [(in_batch & bool_or("was_stored"), "replaced"), (in_batch, "inserted")],
        "unchanged",
    )
    return (
        flagged.groupBy("cart_id")
        .agg(
            count("is_line").alias("line_count"),
            sum_or_zero("quantity").alias("total_quantity"),
            sum_in_cents("line_total").alias("cart_total"),
            change_type.alias("change_type"),
        )
        .filter(col("line_count") > 0)
    )

"""Incremental update of the stored scores and marts from one delivery of users and carts.

Metrics and scores are recomputed only for affected customers. The marts are fully rebuilt from the stored metrics
and scores, because one customer's new spend can move another into a different quintile. Every step is idempotent,
so an interrupted delivery can simply be reapplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillwatch.functions.labels import first_match
from tillwatch.ingest import merge, privacy
from tillwatch.models import staging
from tillwatch.operators.skew import salted_join, source_partition_salt
from tillwatch.operators.totals import content_digest, union_by_name
from tillwatch.plans.shop import Shop
from tillwatch.plans.stages import customer_overview, rebuild_marts
from tillwatch.risk.events import select_valid_checkouts
from tillwatch.risk.scoring import assess_risk, build_score_table
from tillwatch.risk.signals import checkout_signals, with_signals
from tillwatch.sources.folders import Scratch
from tillwatch.sources.store import TableStore

_COMPARED_COLUMNS = (
    "total_spent",
    "customer_segment",
    "value_tier",
    "fraud_risk_score",
)
_OUTPUT_COLUMNS = (
    "total_orders",
    "total_spent",
    "customer_segment",
    "value_tier",
    "frequency_score",
    "monetary_score",
    "fraud_risk_score",
    "risk_level",
    "action_required",
    "retention_status",
)


def apply_delivery(store: TableStore, shop: Shop) -> DataFrame:
    """Apply the shop's `api_users` and `api_carts` to the store, and return `delivery_changes`.

    Missing marts are first bootstrapped from the shop's input tables. Reapplying the last completed delivery
    is a no-op that returns its recorded changes.
    """
    users = privacy.sanitize_users(shop.table("api_users"), shop.settings.masking)
    carts = shop.table("api_carts")
    delivery_id = f"{content_digest(users)}/{content_digest(carts)}"
    started_id, completed_id = (
        store.note(table, "delivery")
        for table in ("before_delivery", "delivery_changes")
    )
    if delivery_id == started_id == completed_id:
        return store.read("delivery_changes")
    if not all(
        map(
            store.exists,
            ("customer_segmentation", "fraud_analytics", "high_value_customers"),
        )
    ):
        scored = shop.scored_once()
        store.replace_all(
            {
                "stg_customer_metrics": scored.metrics,
                "fraud_scores": scored.fraud_scores,
            }
        )
        rebuild_marts(store)

    customers, orders = (
        store.read_or_input(table, shop.data_dir)
        for table in ("raw_customers", "raw_orders")
    )
    valid_carts, skipped_carts = merge.split_valid_carts(
        carts, merge.build_customer_lookup(customers, users)
    )
    cart_stats = merge.compute_stored_cart_stats(orders, valid_carts)
    if started_id != delivery_id:
        # An interrupted delivery may have upserted rows for customers it never rescored.
        pending = (
            [store.read("before_delivery").filter("is_touched")]
            if started_id != completed_id
            else []
        )
        snapshot = _snapshot_before_merge(
            store,
            [
                *_get_affected_customers(users, valid_carts, orders, cart_stats),
                *pending,
            ],
        )
        store.replace("before_delivery", snapshot, delivery=delivery_id)
    merge.upsert_users(store, customers, users, shop.run_time)
    merge.upsert_carts(
        store, orders, valid_carts, skipped_carts, shop.run_time, cart_stats
    )
    _rescore(
        store,
        shop,
        store.read("before_delivery").filter("is_touched").select("customer_id"),
    )
    rebuild_marts(store)
    return store.replace("delivery_changes", _changes(store), delivery=delivery_id)


def _get_affected_customers(
    users: DataFrame, valid_carts: DataFrame, orders: DataFrame, cart_stats: DataFrame
) -> list[DataFrame]:
    """Return the customers with a new document, and the current and previous owners of the valid carts."""
    replaced_orders = salted_join(
        orders,
        merge.get_replaced_cart_ids(cart_stats),
        "cart_id",
        spread_by="order_id",
        how="left_semi",
    )
    return [users.selectExpr("id AS customer_id"), valid_carts, replaced_orders]


def _snapshot_before_merge(
    store: TableStore, affected_dfs: list[DataFrame]
) -> DataFrame:
    """Snapshot the affected IDs and every customer's `old` values, which cannot be recovered after the merge."""
    affected_ids = (
        union_by_name(df.select("customer_id") for df in affected_dfs)
        .dropna()
        .distinct()
    )
    old_values = store.read("customer_segmentation").select(
        "customer_id", struct(*_COMPARED_COLUMNS).alias("old")
    )
    return old_values.join(
        affected_ids.withColumn("is_touched", lit(True)), "customer_id", "full"
    )


def _rescore(store: TableStore, shop: Shop, affected_ids: DataFrame) -> None:
    """Replace the metrics and scores of affected customers, removing those who no longer qualify."""

    def filter_affected(df: DataFrame, id_column: str) -> DataFrame:
        return salted_join(
            df,
            affected_ids,
            "customer_id",
            spread_by=source_partition_salt(id_column),
            how="left_semi",
        )

    with Scratch(shop.spark) as scratch:
        profiles = staging.customer_profiles(
            store.read("raw_customers").join(affected_ids, "customer_id", "left_semi")
        )
        metrics = staging.full_customer_metrics(
            profiles,
            staging.orders(filter_affected(store.read("raw_orders"), "order_id")),
        )
        checkouts = filter_affected(
            select_valid_checkouts(shop.table("checkouts"), "latitude", "longitude"),
            "checkout_id",
        )
        signals = checkout_signals(scratch.table(checkouts), shop.settings.patterns)
        assessed = scratch.table(
            assess_risk(with_signals(metrics, signals), shop.settings, shop.run_time)
        )
        updates = {
            "stg_customer_metrics": assessed.select(metrics.columns),
            "fraud_scores": build_score_table(assessed),
        }
        unaffected = {
            table: store.read(table).join(affected_ids, "customer_id", "left_anti")
            for table in updates
        }
        store.replace_all(
            {
                table: union_by_name([df, unaffected[table]])
                for table, df in updates.items()
            }
        )


def _changes(store: TableStore) -> DataFrame:
    old, new = col("old"), col("new")
    snapshot = store.read("before_delivery").filter(old.isNotNull())
    joined = (
        customer_overview(store)
        .withColumn("new", struct(*_COMPARED_COLUMNS))
        .join(snapshot, "customer_id", "full")
    )
    change_type = first_match(
        [(old.isNull(), "added"), (new.isNull(), "removed"), (old != new, "changed")],
        "unchanged",
    )
    old_columns = (old[name].alias(f"old_{name}") for name in _COMPARED_COLUMNS)
    return joined.select(
        "customer_id", change_type.alias("change_type"), *old_columns, *_OUTPUT_COLUMNS
    )

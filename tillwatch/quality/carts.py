"""Cart-level audits for duplicate loads and payment discrepancies.

A load is the set of staged order lines that share a cart, customer and load timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, when, xxhash64

from tillwatch.functions.labels import first_match
from tillwatch.functions.money import decimal_literal, sum_in_cents, sum_or_zero
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.totals import union_by_name
from tillwatch.risk.events import is_paid
from tillwatch.settings import PaymentTolerances

_MONEY_TYPE = "decimal(30,2)"


def loads(order_lines: DataFrame) -> DataFrame:
    """Return one row per load, with its stored total, amount `due` and `content` hash.

    The hash covers each line's product, quantity and price and is order-independent. It excludes the stored total,
    which can differ between loads of the same cart.
    """
    return (
        order_lines.filter(col("cart_id").isNotNull())
        .groupBy("cart_id", "customer_id", "created_at")
        .agg(
            F.sum(
                xxhash64("quantity", "price", "product_id").cast("decimal(28,0)")
            ).alias("content"),
            count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            sum_in_cents("line_total").alias("stored_total"),
            sum_or_zero(coalesce("calculated_line_total", "line_total"))
            .cast(_MONEY_TYPE)
            .alias("due"),
        )
    )


def find_duplicate_loads(order_lines: DataFrame) -> DataFrame:
    """Return carts loaded more than once with the same content. Every load after the first overstates revenue."""
    first_total = min_by("stored_total", "created_at")
    return (
        loads(order_lines.filter(col("created_at").isNotNull()))
        .groupBy("cart_id", "customer_id", "line_count", "total_quantity", "content")
        .agg(
            first_total.alias("cart_total"),
            count("*").alias("loads"),
            F.min("created_at").alias("first_loaded_at"),
            F.max("created_at").alias("last_loaded_at"),
            (F.sum("stored_total") - first_total)
            .cast(_MONEY_TYPE)
            .alias("overstated_revenue"),
        )
        .filter(col("loads") > 1)
        .drop("content")
    )


def find_payment_discrepancies(
    order_lines: DataFrame,
    checkouts: DataFrame,
    notices: DataFrame,
    tolerances: PaymentTolerances = PaymentTolerances(),
) -> DataFrame:
    """Reconcile sold carts against payments and return the discrepancies, classified by `finding`.

    The amount due is the lowest total across a cart's loads. Each payment attempt takes the outcome of its latest
    notice, and only accepted attempts count toward `charged`. A cart with no accepted attempt is `unpaid`, or
    `unconfirmed` while an attempt is pending. Otherwise it may be `paid_by_other`, `underpaid` beyond the tolerance,
    or `charged_twice` if it would still be paid without its smallest charge. Charges include tax and shipping, so
    exceeding the cart total is expected.
    """
    outcomes = notices.filter(col("checkout_id").isNotNull()).select(
        "checkout_id", "notice_id", "outcome"
    )
    attempts = (
        checkouts.filter(is_paid() & col("cart_id").isNotNull())
        .select("checkout_id", "cart_id", col("customer_id").alias("payer"), "amount")
        .distinct()
        .join(
            latest_per_key(outcomes, "checkout_id", by="notice_id"),
            "checkout_id",
            "left",
        )
        .filter(~col("outcome").eqNullSafe("declined"))
    )
    accepted_cols = {
        name: when(col("outcome") == "accepted", col(name))
        for name in ("payer", "amount")
    }
    buyer = F.min("customer_id")
    total = F.min("due")
    charged = F.sum("amount")
    min_payment = total * (
        1 - decimal_literal(tolerances.shortfall_percent) * decimal_literal("0.01")
    )
    finding = first_match(
        [
            (count("checkout_id") == 0, "unpaid"),
            (charged.isNull(), "unconfirmed"),
            ((F.min("payer") != buyer) | (F.max("payer") != buyer), "paid_by_other"),
            (charged < min_payment, "underpaid"),
            (
                (count("amount") > 1) & (charged - F.min("amount") >= min_payment),
                "charged_twice",
            ),
        ]
    )
    # Union and aggregate instead of joining, so skewed carts are partially aggregated before the shuffle.
    return (
        union_by_name(
            [
                loads(order_lines).select("cart_id", "customer_id", "due"),
                attempts.withColumns(accepted_cols),
            ]
        )
        .groupBy("cart_id")
        .agg(
            buyer.alias("customer_id"),
            total.alias("cart_total"),
            charged.alias("charged"),
            finding.alias("finding"),
        )
        .filter(col("cart_total") > 0)
        .dropna(subset=["finding"])
    )

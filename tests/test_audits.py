"""Test cart audits and monthly trends on small datasets that can be verified by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tillwatch.models import staging
from tillwatch.quality import carts
from tillwatch.reports import trends
from tillwatch.settings import PaymentTolerances


def line(cart_id: int | None, total: int, month: int = 1, customer: int = 1) -> dict:
    return {
        "cart_id": cart_id,
        "customer_id": customer,
        "quantity": 1,
        "price": Decimal(total),
        "line_total": Decimal(total),
        "created_at": datetime(2025, month, 28),
    }


def test_duplicate_load_requires_same_cart_and_products(table):
    reloaded = [line(1, total, month) for total in (10, 20) for month in (1, 2, 3)]
    amended = [line(2, 10), line(2, 15, month=2)]
    identical_lines = [line(3, 10), line(3, 10)]
    one_cent_diff = [
        line(4, 10),
        {**line(4, 10, month=2), "line_total": Decimal("10.01")},
    ]
    different_product = [line(5, 10), {**line(5, 10, month=2), "product_id": 9}]
    null_cart_lines = [line(None, 10), line(None, 10, month=2)]
    lines = (
        reloaded
        + amended
        + identical_lines
        + one_cent_diff
        + different_product
        + null_cart_lines
    )
    duplicates_df = carts.find_duplicate_loads(
        staging.orders(table("raw_orders", lines))
    )
    assert sorted(
        duplicates_df["cart_id", "loads", "overstated_revenue"].collect()
    ) == [(1, 3, 60), (4, 2, Decimal("10.01"))]


def test_detects_each_payment_discrepancy_type(table):
    # Every cart costs 100 dollars. Each attempt is (cart ID, amount, payer ID, outcomes in order).
    attempts = [
        (1, 108, 1, ["declined"]),
        (1, 108, None, ["pending", "accepted"]),
        (1, 108, 2, ["declined"]),
        (2, 0, 1, ["accepted"]),
        (2, 108, 1, ["accepted", "declined"]),
        (3, "89.99", 1, ["accepted", "accepted"]),
        (4, 108, 2, ["accepted"]),
        (6, 108, 1, []),
        (6, 108, 1, ["pending"]),
        (7, 108, 1, ["accepted"]),
        (7, 108, 1, ["accepted"]),
        (8, 45, 1, ["accepted"]),
        (8, 45, 1, ["accepted"]),
        (99, 108, 1, ["accepted"]),
        (None, 108, 1, ["accepted"]),
    ]
    checkouts = [
        {
            "checkout_id": checkout_id,
            "cart_id": cart_id,
            "amount": Decimal(amount),
            "customer_id": payer_id,
        }
        for checkout_id, (cart_id, amount, payer_id, _) in enumerate(attempts)
    ]
    notices = [
        {
            "notice_id": 10 * checkout_id + seq,
            "checkout_id": checkout_id,
            "outcome": outcome,
        }
        for checkout_id, attempt in enumerate(attempts)
        for seq, outcome in enumerate(attempt[3])
    ]
    reloaded = line(1, 100, month=2)
    wrong_total_line = {
        **line(8, 100),
        "discount_percentage": Decimal(0),
        "line_total": Decimal(500),
    }
    lines = [
        *(line(cart_id, 100) for cart_id in (*range(1, 8), None)),
        reloaded,
        wrong_total_line,
    ]
    orders_df = staging.orders(table("raw_orders", lines))
    tables = (
        orders_df,
        table("checkouts", checkouts * 2),
        table("payment_outcomes", notices),
    )
    expected = {
        2: "unpaid",
        3: "underpaid",
        4: "paid_by_other",
        5: "unpaid",
        6: "unconfirmed",
        7: "charged_twice",
    }
    assert (
        dict(carts.find_payment_discrepancies(*tables)["cart_id", "finding"].collect())
        == expected
    )
    zero_tolerance_df = carts.find_payment_discrepancies(
        *tables, PaymentTolerances(shortfall_percent=0)
    )
    assert dict(zero_tolerance_df["cart_id", "finding"].collect()) == expected | {
        8: "underpaid"
    }


def test_cohort_is_assigned_by_first_purchase_month(table):
    lines = [
        line(1, 10),
        line(2, 20, month=3),
        line(3, 30, month=3),
        line(4, 5, customer=2),
        line(5, 7, 3, customer=3),
    ]
    assert trends.cohort_retention(table("raw_orders", lines)).collect() == [
        (date(2025, 1, 1), 0, 2, 15, 1.0),
        (date(2025, 1, 1), 2, 1, 50, 0.5),
        (date(2025, 3, 1), 0, 1, 7, 1.0),
    ]


def test_segment_migration_counts_cart_loaded_in_two_months_as_one_order(table):
    customers = table("raw_customers", [{"customer_id": 1}, {"customer_id": 2}])
    lines = [line(1, 400), line(1, 400, month=2), line(2, 1, month=4)]
    transitions = trends.segment_migration(
        customers, table("raw_orders", lines)
    ).collect()
    assert sorted((row.load_month.month, *row[1:]) for row in transitions) == [
        (1, "new", "new", 2),
        (2, "new", "new", 2),
        (4, "new", "new", 1),
        (4, "new", "regular", 1),
    ]

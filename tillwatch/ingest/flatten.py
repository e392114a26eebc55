"""Flatten user and cart documents into customer rows and priced order lines.

`doc_seq` holds each document's arrival order and may be of any sortable type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
)

from tillwatch.functions.geo import sales_region
from tillwatch.functions.labels import first_match
from tillwatch.functions.money import discounted_total
from tillwatch.ingest.privacy import truncate_account_numbers
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.skew import salted_join
from tillwatch.operators.totals import merge_summaries

LINE_COLUMNS = (
    "cart_id",
    "customer_id",
    "product_id",
    "product_name",
    "product_category",
    "quantity",
    "price",
    "discount_percentage",
    "line_total",
    "region",
)
ORPHAN_REASONS = ("missing_customer", "unknown_customer")
REJECTION_REASON = "amount_out_of_range"


def _null_to_empty(field: str) -> Column:
    return coalesce(field, lit(""))


def customer_rows(users: DataFrame) -> DataFrame:
    """Flatten the latest document per user ID, filling nulls with defaults and truncating account numbers."""
    flattened_users = truncate_account_numbers(
        users.filter(col("id").isNotNull())
    ).select(
        col("id").alias("customer_id"),
        *(
            _null_to_empty(name).alias(name)
            for name in ("first_name", "last_name", "email", "phone", "birth_date")
        ),
        coalesce("age", lit(0)).alias("age"),
        _null_to_empty("gender").alias("gender"),
        *(
            _null_to_empty(f"address.{name}").alias(name)
            for name in ("city", "state", "country", "postal_code")
        ),
        _null_to_empty("address.address").alias("full_address"),
        _null_to_empty("company.name").alias("company_name"),
        _null_to_empty("company.title").alias("job_title"),
        _null_to_empty("company.department").alias("department"),
        _null_to_empty("university").alias("university"),
        _null_to_empty("bank.card_type").alias("card_type"),
        _null_to_empty("bank.card_number").alias("card_last_4"),
        _null_to_empty("bank.iban").alias("iban_country"),
        "doc_seq",
    )
    return latest_per_key(flattened_users, "customer_id", by="doc_seq").drop("doc_seq")


def get_latest_user_countries(users: DataFrame) -> DataFrame:
    """Return `customer_id` and `country` from each user's latest document, reading only the required columns."""
    user_countries = users.filter(col("id").isNotNull()).select(
        col("id").alias("customer_id"), "address.country", "doc_seq"
    )
    return latest_per_key(user_countries, "customer_id", by="doc_seq").drop("doc_seq")


def with_regions(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return carts with `customer_id` and the customer's `region`, which is null only for unmatched carts.

    `customers` must have one row per `customer_id` and a `country` column.
    """
    regions = customers.select(
        "customer_id", sales_region(col("country")).alias("region")
    )
    return salted_join(
        carts.withColumnRenamed("user_id", "customer_id"),
        regions,
        "customer_id",
        spread_by="doc_seq",
    )


def explode_cart_lines(carts_with_regions: DataFrame) -> DataFrame:
    """Explode carts into one priced row per product; `reason` is the quarantine reason, or null for valid lines.

    Prices and discounts are cast to decimal before any arithmetic, so totals are exact to the cent.
    """
    lines = carts_with_regions.select(
        "*", posexplode("products").alias("line_no", "product")
    ).select(
        "doc_seq",
        "line_no",
        col("id").alias("cart_id"),
        "customer_id",
        col("product.id").alias("product_id"),
        _null_to_empty("product.title").alias("product_name"),
        _null_to_empty("product.category").alias("product_category"),
        coalesce("product.quantity", lit(1)).alias("quantity"),
        coalesce("product.price", lit(0.0)).try_cast("decimal(10,2)").alias("price"),
        coalesce("product.discount_percentage", lit(0.0))
        .try_cast("decimal(5,2)")
        .alias("discount_percentage"),
        "region",
    )
    line_total = discounted_total(
        col("price"), col("quantity"), col("discount_percentage")
    )
    reason = first_match(
        [
            (col("customer_id").isNull(), "missing_customer"),
            (col("region").isNull(), "unknown_customer"),
            (col("line_total").isNull(), REJECTION_REASON),
        ]
    )
    priced_lines = lines.withColumn("line_total", line_total.try_cast("decimal(10,2)"))
    return priced_lines.select(
        "doc_seq", "line_no", *LINE_COLUMNS, reason.alias("reason")
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from `explode_cart_lines` that can be loaded into the order table."""
    return lines.filter(col("reason").isNull()).drop("reason")


def filter_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return the orphaned and rejected lines from `explode_cart_lines`."""
    return lines.filter(col("reason").isNotNull())


def line_counts() -> list[Column]:
    """Return aggregates that count the total, orphaned, rejected and saved lines from `explode_cart_lines`."""
    reason = col("reason")
    return [
        count("*").alias("lines_flattened"),
        count_if(reason.isin(*ORPHAN_REASONS)).alias("orphan_lines"),
        count_if(reason == REJECTION_REASON).alias("rejected_lines"),
        count_if(reason.isNull()).alias("orders_saved"),
    ]


def summarize_load(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Return a single row of document and line counts for reconciling a load."""
    has_missing_struct = (
        col("address").isNull() | col("company").isNull() | col("bank").isNull()
    )
    return merge_summaries(
        users.agg(
            count("*").alias("user_documents"),
            count_if(has_missing_struct).alias("users_defaulted"),
            count_distinct("id").alias("customers_saved"),
        ),
        carts.agg(
            count("*").alias("cart_documents"),
            count_if(coalesce(array_size("products.id"), lit(0)) == 0).alias(
                "empty_carts"
            ),
        ),
        explode_cart_lines(with_regions(carts, get_latest_user_countries(users))).agg(
            *line_counts()
        ),
    )

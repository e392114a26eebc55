"""Row-level audits of documents, column values and order lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, lit, struct

from tillwatch.functions.labels import first_match
from tillwatch.operators.skew import salted_join

# Maximum length of each customer column, in characters, when the table is exported to a database.
CUSTOMER_MAX_LENGTHS = {
    "first_name": 100,
    "last_name": 100,
    "email": 255,
    "phone": 50,
    "birth_date": 50,
    "gender": 20,
    "city": 100,
    "state": 100,
    "country": 100,
    "postal_code": 50,
    "company_name": 255,
    "job_title": 255,
    "department": 100,
    "university": 255,
    "card_type": 50,
}


def find_duplicate_ids(documents: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count (`copies`) and distinct document count (`versions`)."""
    content_columns = [name for name in documents.columns if name != "doc_seq"]
    documents_with_id = documents.filter(col("id").isNotNull())
    # Most ids are unique, so count by id first and compare full documents only for the duplicates.
    duplicate_ids = documents_with_id.groupBy("id").count().filter(col("count") > 1)
    return (
        salted_join(
            documents_with_id, duplicate_ids, "id", spread_by="doc_seq", how="left_semi"
        )
        .groupBy(*content_columns)
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
    )


def find_length_violations(
    customers: DataFrame, max_lengths: Mapping[str, int] = CUSTOMER_MAX_LENGTHS
) -> DataFrame:
    """Return one row per customer and column whose value exceeds the maximum length."""
    length_structs = [
        struct(
            lit(name).alias("column_name"),
            length(name).alias("value_length"),
            lit(max_length).alias("max_length"),
        )
        for name, max_length in max_lengths.items()
    ]
    return customers.select("customer_id", inline(array(*length_structs))).filter(
        "value_length > max_length"
    )


def find_unreconciled_totals(order_lines: DataFrame) -> DataFrame:
    """Return staged order lines whose stored total doesn't reconcile with price, quantity and discount."""
    stored = col("line_total")
    calculated = col("calculated_line_total")
    finding = first_match(
        [(stored.isNull(), "missing_total"), (calculated.isNull(), "missing_discount")],
        "mismatch",
    )
    return order_lines.filter(stored.isNull() | ~stored.eqNullSafe(calculated)).select(
        "order_id",
        "customer_id",
        stored,
        calculated,
        (stored - calculated).alias("difference"),
        finding.alias("finding"),
    )

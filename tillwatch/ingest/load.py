"""Full refresh of the document tables and the raw customer and order tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillwatch.functions.clock import timestamp_ntz_literal
from tillwatch.ingest import flatten, responses
from tillwatch.ingest.privacy import truncate_account_numbers
from tillwatch.operators.caching import cached
from tillwatch.sources.store import TableStore

logger = logging.getLogger(__name__)


def build_raw_customers(users: DataFrame, run_time: datetime) -> DataFrame:
    """Build `raw_customers` rows from user documents, with audit timestamps set to `run_time`."""
    return flatten.customer_rows(users).withColumns(
        {
            "created_at": timestamp_ntz_literal(run_time),
            "updated_at": timestamp_ntz_literal(run_time),
        }
    )


def build_raw_orders(
    lines: DataFrame, run_time: datetime, first_id: int = 1
) -> DataFrame:
    """Return the valid cart lines with a load timestamp and a unique, not necessarily consecutive, `order_id`.

    IDs depend on partitioning, so write the result without another shuffle.
    """
    order_id = (monotonically_increasing_id() + first_id).alias("order_id")
    return flatten.filter_valid_lines(lines).select(
        "doc_seq",
        "line_no",
        order_id,
        *flatten.LINE_COLUMNS,
        timestamp_ntz_literal(run_time).alias("created_at"),
    )


def users_without_id(users: DataFrame) -> DataFrame:
    """Return user documents with a null ID for quarantine, with account numbers truncated."""
    return truncate_account_numbers(users.filter(col("id").isNull())).withColumn(
        "reason", lit("missing_id")
    )


def overwrite_documents(
    store: TableStore, api_responses: DataFrame, endpoint: responses.Endpoint
) -> tuple[DataFrame, int]:
    """Overwrite an endpoint's document and quarantine tables; return the documents and the valid response count.

    Full account numbers are never stored, so users are returned as parsed rather than read back from the table.
    """
    with cached(responses.parse_pages(api_responses, endpoint)) as pages:
        documents = responses.documents(pages)
        if endpoint == responses.USERS:
            store.replace("api_users", truncate_account_numbers(documents))
        else:
            documents = store.replace(f"api_{endpoint.name}", documents)
        store.replace(
            f"quarantined_{endpoint.name}_responses", responses.unusable(pages)
        )
        return documents, pages.filter(col("problem").isNull()).count()


def overwrite_customers(
    store: TableStore, users: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite `raw_customers` and `quarantined_users`, and return `raw_customers`."""
    tables = {
        "raw_customers": build_raw_customers(users, run_time),
        "quarantined_users": users_without_id(users),
    }
    return store.replace_all(tables)["raw_customers"]


def overwrite_orders(
    store: TableStore, carts: DataFrame, customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite `raw_orders` and `quarantined_lines`, and return `raw_orders`."""
    with cached(
        flatten.explode_cart_lines(flatten.with_regions(carts, customers))
    ) as lines:
        orders = store.replace("raw_orders", build_raw_orders(lines, run_time))
        counts = (
            store.replace("quarantined_lines", flatten.filter_quarantined_lines(lines))
            .agg(*flatten.line_counts())
            .first()
        )
    if counts.orphan_lines or counts.rejected_lines:
        logger.warning(
            "quarantined %d orphan and %d rejected lines",
            counts.orphan_lines,
            counts.rejected_lines,
        )
    return orders

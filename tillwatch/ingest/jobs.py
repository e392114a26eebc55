"""Ingestion, masking, load and merge jobs that run on a directory of input tables.

Jobs that write tables take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.errors import EmptyInput, reported
from tillwatch.functions.clock import utc_now
from tillwatch.functions.geo import sales_region
from tillwatch.ingest import flatten, load, merge, privacy, responses
from tillwatch.ingest.responses import CARTS, ENDPOINTS, USERS
from tillwatch.monitoring.journal import TaskRunLog
from tillwatch.operators.totals import union_by_name
from tillwatch.settings import BUSINESS_DATE, UNMASKED_SETTINGS, Settings
from tillwatch.sources.folders import materialize
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import read_table

logger = logging.getLogger(__name__)


def ingest_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse user pages from the API, tolerating invalid and duplicate responses.

    Returns one nested, unmasked row per document in each page's latest valid response. Documents are written
    to `api_users` with card numbers and IBANs truncated. Invalid responses are quarantined with a reason; if
    all responses are invalid, the job only logs a warning.
    """
    store = TableStore.for_job(spark, "ingest_users", output_dir)
    with TaskRunLog.of(store).task("ingest_users") as task_run:
        users, task_run.records = load.overwrite_documents(
            store, read_table(spark, data_dir, "api_responses"), USERS
        )
        if not task_run.records:
            logger.warning("no user response is usable")
    return users


def ingest_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse cart pages from the API into one row per cart, with its products as an array.

    Responses are selected as in `ingest_users`, and documents are written to `api_carts`. Downstream analysis
    requires carts, so if no response is valid the run log records a failure, which is also raised if `strict` is set.
    """
    store = TableStore.for_job(spark, "ingest_carts", output_dir)
    with reported(strict), TaskRunLog.of(store).task("ingest_carts") as task_run:
        carts, task_run.records = load.overwrite_documents(
            store, read_table(spark, data_dir, "api_responses"), CARTS
        )
        if not task_run.records:
            raise EmptyInput("no cart response is usable")
    return carts


def ingest_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the completeness of an extract before it is loaded.

    Returns one row each for users and carts, with counts of failed responses, pages without a valid
    response and documents received. The run log records the parsing time.
    """
    store = TableStore.for_job(spark, "ingest_summary", output_dir)
    api_responses = read_table(spark, data_dir, "api_responses")
    with TaskRunLog.of(store).task("ingest_summary"):
        pages = (
            responses.parse_pages(api_responses, endpoint) for endpoint in ENDPOINTS
        )
        return store.replace("ingest_summary", responses.summarize_extract(*pages))


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed API responses with their failure reasons and flag the pages to refetch.

    Returns one row per invalid response; `needs_refetch` is true if no other attempt for that page succeeded.
    """
    api_responses = read_table(spark, data_dir, "api_responses")
    pages = (
        responses.parse_pages(api_responses, endpoint).drop("documents")
        for endpoint in ENDPOINTS
    )
    return responses.get_failed_attempts(materialize(union_by_name(pages)))


def mask_users(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Mask names, emails and phone numbers in user documents so they can be shared with analysts.

    Returns one row per document. `email_hash` is a salted hash of the original email and serves as a
    pseudonymous join key. `settings.masking` holds the salt and controls whether masking is enabled.
    """
    users = privacy.mask_user_pii(
        read_table(spark, data_dir, "api_users"), settings.masking
    )
    return users.select(
        "doc_seq", "id", "email_hash", "email", "phone", "first_name", "last_name"
    )


def mask_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Mask the house number in each customer's address, preserving the street name.

    Returns one row per stored customer.
    """
    return privacy.mask_customer_addresses(
        read_table(spark, data_dir, "raw_customers"), settings.masking
    )


def region_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user to the sales region that their orders will be assigned to.

    Returns one row per user document. Only exact country names match, so the rows in OTHER reveal misspellings.
    """
    users = read_table(spark, data_dir, "api_users").select(
        "doc_seq", "id", "address.country"
    )
    return users.withColumn("region", sales_region(col("country")))


def load_raw_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = UNMASKED_SETTINGS,
) -> DataFrame:
    """Rebuild `raw_customers` from each user's latest document, flattened and with account numbers truncated.

    Returns the new table. Documents without an ID go to `quarantined_users`. Empty input more likely indicates an
    upstream failure than a shop without customers, so it leaves the existing table unchanged.
    """
    users = privacy.sanitize_users(
        read_table(spark, data_dir, "api_users"), settings.masking
    )
    if users.isEmpty():
        logger.warning("no user documents; raw_customers is left as it is")
        return flatten.customer_rows(users)
    store = TableStore.for_job(spark, "load_raw_customers", output_dir)
    return load.overwrite_customers(store, users, utc_now()).drop(
        "created_at", "updated_at"
    )


def load_raw_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `raw_orders` with one priced line per product in each cart, assigned to the customer's region.

    Returns the new table. Lines with unknown users or out-of-range amounts go to `quarantined_lines`,
    and their counts are logged. If there are no carts or no users, the existing table is left unchanged.
    """
    users = read_table(spark, data_dir, "api_users")
    carts = read_table(spark, data_dir, "api_carts")
    if users.isEmpty() or carts.isEmpty():
        logger.warning("no user or no cart documents; raw_orders is left as it is")
        return load.build_raw_orders(_read_cart_lines(spark, data_dir), utc_now()).drop(
            "created_at"
        )
    store = TableStore.for_job(spark, "load_raw_orders", output_dir)
    return load.overwrite_orders(
        store, carts, flatten.get_latest_user_countries(users), utc_now()
    ).drop("created_at")


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart lines that cannot be loaded because they have no matching user document.

    Returns one row per line; `reason` indicates whether the cart's user ID is missing or unknown.
    """
    orphans = _read_cart_lines(spark, data_dir).filter(col("region").isNull())
    return orphans.select(
        "doc_seq", "line_no", "cart_id", "customer_id", "product_id", "reason"
    )


def transform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of a load to show that no lines were lost.

    Returns one row of counts, in which the orphaned, rejected and saved lines sum to the total.
    """
    return flatten.summarize_load(
        read_table(spark, data_dir, "api_users"),
        read_table(spark, data_dir, "api_carts"),
    )


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = BUSINESS_DATE,
    settings: Settings = UNMASKED_SETTINGS,
) -> DataFrame:
    """Upsert a batch of user documents into `raw_customers`, retaining customers that are not in the batch.

    Returns the merged table, with each row marked inserted, updated or unchanged as of the batch's first
    merge. The first run starts from the input table and later runs from `output_dir`. Enable masking if
    the target table is masked.
    """
    store = TableStore.for_job(spark, "upsert_customers", output_dir)
    users = privacy.sanitize_users(
        read_table(spark, data_dir, "api_users"), settings.masking
    )
    merged = merge.upsert_users(
        store, store.read_or_input("raw_customers", data_dir), users, run_time
    )
    return merged.join(store.read("customer_changes"), "customer_id", "left").fillna(
        {"change_type": "unchanged"}
    )


def merge_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = BUSINESS_DATE,
) -> DataFrame:
    """Merge a batch of carts into `raw_orders`, replacing all existing lines of each updated cart.

    Returns one row per cart in the merged table, marked inserted, replaced or unchanged. Carts without an ID or
    a known customer are written to `skipped_carts`. Reapplying a batch leaves all totals unchanged.
    """
    store = TableStore.for_job(spark, "merge_orders", output_dir)
    users = read_table(spark, data_dir, "api_users")
    carts = read_table(spark, data_dir, "api_carts")
    valid_carts, skipped_carts = merge.split_valid_carts(
        carts,
        merge.build_customer_lookup(
            store.read_or_input("raw_customers", data_dir), users
        ),
    )
    return merge.upsert_carts(
        store,
        store.read_or_input("raw_orders", data_dir),
        valid_carts,
        skipped_carts,
        run_time,
    )


def _read_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    user_countries = flatten.get_latest_user_countries(
        read_table(spark, data_dir, "api_users")
    )
    return flatten.explode_cart_lines(
        flatten.with_regions(read_table(spark, data_dir, "api_carts"), user_countries)
    )

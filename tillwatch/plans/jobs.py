"""Job entry points that run the refresh on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillwatch.functions.clock import utc_now
from tillwatch.ingest import flatten, load, privacy, responses
from tillwatch.operators.caching import cached
from tillwatch.operators.totals import union_by_name
from tillwatch.plans.delivery import apply_delivery
from tillwatch.plans.refresh import refresh
from tillwatch.plans.shop import Shop
from tillwatch.plans.stages import customer_overview
from tillwatch.quality import gate
from tillwatch.quality.gate_journal import GateRunLog
from tillwatch.settings import UNMASKED_SETTINGS, MaskingConfig, Settings
from tillwatch.sources.folders import Scratch, job_folder
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import literal_table

REFRESHED_TABLES = (
    "raw_customers",
    "raw_orders",
    "fraud_scores",
    "customer_segmentation",
    "fraud_analytics",
    "high_value_customers",
)

_OVERVIEW_SCHEMA = """
    customer_id bigint, full_name string, email string, country string, total_orders bigint,
    total_spent decimal(20,2), customer_segment string, value_tier string, frequency_score int, monetary_score int,
    fraud_risk_score decimal(3,2), risk_level string, action_required string, retention_status string
"""
_INVENTORY_SCHEMA = (
    "table_name string, row_count bigint, customers bigint, written_in_attempt int"
)
_STATUS_SCHEMA = "stage_no int, stage string, status string, problems bigint"


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the full pipeline from raw API responses to validated marts; this is the job to schedule.

    Returns a per-customer overview of the three marts, or no rows if a check stopped the run. See
    `plans.refresh` for restarts and retries, and `plans.stages` for each stage's outputs.
    """
    result = refresh(
        spark, data_dir, job_folder(spark, "full_run", output_dir).path, settings
    )
    empty_df = literal_table(spark, [], _OVERVIEW_SCHEMA)
    return (
        customer_overview(result.store).select(empty_df.columns)
        if result.succeeded
        else empty_df
    )


def resume_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Simulate a restart by stopping a refresh after scoring and then resuming it.

    Returns the counts for each written table and the attempt that wrote it, to verify that the restart neither
    reran completed stages nor duplicated rows.
    """
    output_dir = job_folder(spark, "resume_full_run", output_dir).path
    refresh(spark, data_dir, output_dir, settings, stop_after="scoring")
    store = refresh(spark, data_dir, output_dir, settings).store
    table_stats = [
        store.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            lit(store.marker(table).get("attempt"))
            .cast("int")
            .alias("written_in_attempt"),
        )
        for table in REFRESHED_TABLES
        if store.exists(table)
    ]
    return (
        union_by_name(table_stats)
        if table_stats
        else literal_table(spark, [], _INVENTORY_SCHEMA)
    )


def gated_run_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = UNMASKED_SETTINGS,
) -> DataFrame:
    """Run a refresh from already parsed documents and report the status of each stage.

    Returns one row per stage: whether it succeeded, failed or was skipped, and how many problems it found.
    """
    output_dir = job_folder(spark, "gated_run_status", output_dir).path
    stages = refresh(spark, data_dir, output_dir, settings, from_documents=True).stages
    rows = [
        (stage_no, stage.task, stage.status, stage.problems)
        for stage_no, stage in enumerate(stages, start=1)
    ]
    return literal_table(spark, rows, _STATUS_SCHEMA)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = UNMASKED_SETTINGS,
) -> DataFrame:
    """Update scores and marts from one delivery of users and carts, rescoring only the affected customers.

    Returns each customer as added, removed, changed or unchanged, with their old and new values. The first
    run starts from the input tables and later ones from `output_dir`; repeating a delivery returns the same rows.
    """
    return apply_delivery(
        TableStore.for_job(spark, "incremental_refresh", output_dir),
        Shop(spark, data_dir, settings),
    )


def gate_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compare quality gate results and runtimes for the stored tables, parsed documents and raw responses.

    Returns this call's three records from the gate run log in `output_dir`, which also holds the records of
    earlier calls and of every refresh in that directory. The `gate-history` command shows them all.
    """
    shop = Shop(spark, data_dir)
    store = TableStore.for_job(spark, "gate_history", output_dir)
    prior_run_count = len(GateRunLog(store))
    pages = [
        responses.parse_pages(shop.table("api_responses"), endpoint)
        for endpoint in responses.ENDPOINTS
    ]
    with Scratch(spark) as scratch, cached(pages[0]), cached(pages[1]):
        parsed = (
            responses.with_doc_seq(responses.documents(endpoint_pages))
            for endpoint_pages in pages
        )
        tables_by_source = {
            "stored": (shop.table("raw_customers"), shop.table("raw_orders")),
            "documents": _dry_run_load(
                shop.table("api_users"),
                shop.table("api_carts"),
                UNMASKED_SETTINGS.masking,
                scratch,
            ),
            "responses": _dry_run_load(
                *parsed, settings.masking, scratch, needs_both=True
            ),
        }
        for source, tables in tables_by_source.items():
            gate.record_verdict(store, *tables, settings.gate, source)
    runs = (
        GateRunLog(store)
        .read(settings.targets)
        .withColumn("log_id", col("log_id") - prior_run_count)
    )
    return runs.filter("log_id > 0").withColumnRenamed("log_id", "run_no")


def _dry_run_load(
    users: DataFrame,
    carts: DataFrame,
    masking: MaskingConfig,
    scratch: Scratch,
    needs_both: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the raw tables a load would produce. With `needs_both`, load nothing if either input is empty, as in a refresh."""
    customers = scratch.table(
        load.build_raw_customers(privacy.sanitize_users(users, masking), utc_now())
    )
    if needs_both:
        carts, cart_count = scratch.counted(carts)
        customers = customers.filter(lit(cart_count > 0))
    return customers, load.build_raw_orders(
        flatten.explode_cart_lines(flatten.with_regions(carts, customers)), utc_now()
    )

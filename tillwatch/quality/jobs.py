"""Data quality jobs that run on a directory of input tables.

Validation jobs return their results even when checks fail, and record the outcome in the task run log
alongside their output. With `strict`, they raise on failure instead, aborting the calling run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, posexplode

from tillwatch.errors import reported
from tillwatch.ingest.flatten import customer_rows
from tillwatch.monitoring.journal import TaskRunLog
from tillwatch.operators.totals import union_by_name
from tillwatch.plans.shop import Shop
from tillwatch.quality import audits, carts, constraints, documentation, gate
from tillwatch.quality.constraints import Constraint
from tillwatch.risk.scoring import SCORE_COLUMNS
from tillwatch.settings import Settings
from tillwatch.sources.descriptions import Descriptions
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import read_table


def dq_measures(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the metrics used by the quality gate, for charting or tuning its thresholds.

    Returns one row: counts of missing contact fields and invalid or undated lines, and the mean and maximum price.
    """
    return gate.compute_quality_metrics(
        *_read_raw_tables(spark, data_dir), settings.gate
    ).drop("missing_customer_id")


def dq_checks(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the result of each quality gate check.

    Returns one row per check, with its status and the count and percentage of failing rows.
    """
    return gate.evaluate_quality_gate(
        *_read_raw_tables(spark, data_dir), settings.gate
    ).select(inline("checks"))


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    strict: bool = False,
) -> DataFrame:
    """Validate a load before it reaches the marts. The gate fails on any critical issue or if too few checks pass.

    Returns the verdict as one row. The persisted `quality_gate` table also includes all checks and recommendations,
    and the task run log records the validated row count and duration.
    """
    store = TableStore.for_job(spark, "quality_gate", output_dir)
    with reported(strict), TaskRunLog.of(store).task("quality_gate") as task_run:
        verdict = gate.record_verdict(
            store, *_read_raw_tables(spark, data_dir), settings.gate
        )
        task_run.records = verdict.rows_validated
        gate.require_gate_passed(verdict)
    return store.read("quality_gate").select(
        *gate.VERDICT_COLUMNS, "profile_readiness", "fraud_detection_readiness"
    )


def daily_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Evaluate the quality gate for each daily load to identify when bad data arrived.

    Returns one verdict per load date; undated rows form a separate group.
    """
    return gate.evaluate_quality_gate(
        *_read_raw_tables(spark, data_dir), settings.gate, daily=True
    ).select(
        "load_date",
        col("total_customers").alias("customer_rows"),
        col("total_transactions").alias("order_rows"),
        *gate.VERDICT_COLUMNS,
    )


def dq_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Generate recommendations for data owners on loads that passed the quality gate.

    Returns numbered recommendations per load date, with those for warnings first.
    """
    daily_results = gate.evaluate_quality_gate(
        *_read_raw_tables(spark, data_dir), settings.gate, daily=True
    )
    return daily_results.select(
        "load_date", posexplode(gate.recommendations()).alias("position", "advice")
    ).select(
        "load_date",
        "advice.recommendation",
        (col("position") + 1).alias("recommendation_no"),
        "advice.percentage",
        "advice.message",
    )


def source_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the raw tables and the score table against the key and value constraints the models rely on.

    Returns one row per declared test, with its failure count.
    """
    return _test(
        Shop(spark, data_dir), "source_tests", ["source"], output_dir, strict
    ).drop("layer", "rows_tested")


def staging_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate that cleaned rows are unique, complete and plausible before scoring.

    Returns one row per declared test of the three staging models, with its failure count.
    """
    return _test(
        Shop(spark, data_dir), "staging_tests", ["staging"], output_dir, strict
    ).drop("layer", "rows_tested")


def mart_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the marts before downstream use: keys, labels, ranges and non-negative revenue.

    Returns one row per declared test, with its failure count.
    """
    shop = Shop(spark, data_dir).scored_once()
    return _test(shop, "mart_tests", ["mart"], output_dir, strict).drop(
        "layer", "rows_tested"
    )


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_tests: Sequence[Constraint] = (),
    strict: bool = False,
) -> DataFrame:
    """Run the tests for all layers and persist a single report, without stopping at the first failure.

    Returns one row per test in `declared_tests.toml` and `extra_tests`, with the tested table's row count.
    """
    shop = Shop(spark, data_dir).scored_once()
    return _test(
        shop,
        "quality_suite",
        ["source", "staging", "mart"],
        output_dir,
        strict,
        extra_tests,
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs of raw and staging rows that violate a not-null, relationship or range constraint.

    Returns one row per test and failing row, for remediation.
    """
    id_columns = {
        **dict.fromkeys(("raw_orders", "stg_orders"), "order_id"),
        **dict.fromkeys(
            ("raw_customers", "stg_customer_profiles", "stg_customer_metrics"),
            "customer_id",
        ),
    }
    tests = [
        test
        for test in constraints.load_constraints("source", "staging")
        if test.table_name in id_columns
        and test.test_name in ("not_null", "relationships", "accepted_range")
    ]
    return constraints.find_violations(
        tests, Shop(spark, data_dir).models(id_columns), id_columns
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate users and carts in the API feed and report whether the duplicates conflict.

    Returns one row per duplicate ID. If there are multiple versions, arrival order determines which is kept.
    """
    return union_by_name(
        audits.find_duplicate_ids(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("api_users", "api_carts")
    )


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming customer strings that a database with column length limits would reject.

    Returns one row per customer and column, with the actual and maximum lengths.
    """
    return audits.find_length_violations(
        customer_rows(read_table(spark, data_dir, "api_users"))
    )


def line_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored line totals against recomputed values, since all revenue metrics rely on them.

    Returns the order lines whose total is missing, cannot be verified or differs by at least one cent.
    """
    return audits.find_unreconciled_totals(Shop(spark, data_dir).orders)


def reloaded_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts reloaded under new keys, which pass key tests but are double-counted in totals.

    Returns one row per reloaded cart, with its load times and the amount by which it overstates revenue.
    """
    return carts.find_duplicate_loads(Shop(spark, data_dir).orders)


def payment_audit(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Reconcile orders against payments, since revenue is booked from order lines alone.

    Returns one row per cart that is unpaid, still unconfirmed, paid from another account, underpaid by more
    than `settings.payments` allows, or charged twice. Only attempts that the provider accepted count as paid.
    """
    shop = Shop(spark, data_dir)
    return carts.find_payment_discrepancies(
        shop.orders,
        shop.table("checkouts"),
        shop.table("payment_outcomes"),
        settings.payments,
    )


def data_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_tests: Sequence[Constraint] = (),
    descriptions: Descriptions | None = None,
) -> DataFrame:
    """Build a data catalog of table and column descriptions, tests and null statistics.

    Returns the persisted catalog, with one row per column of the sources, staging models and marts. These tables
    are also registered as views, with the descriptions attached as comments.
    """
    descriptions = descriptions or Descriptions()
    tables = Shop(spark, data_dir).scored_once().models(descriptions.tables())
    tables["fraud_scores"] = tables["fraud_scores"].select(
        *SCORE_COLUMNS, "confidence", "indicator_types"
    )
    for name, df in tables.items():
        descriptions.expose(name, df)
    tests = constraints.load_constraints("source", "staging", "mart", extra=extra_tests)
    catalog = documentation.catalog(tables, descriptions, tests)
    return TableStore.for_job(spark, "data_catalog", output_dir).replace(
        "data_catalog", catalog
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_customers"), read_table(
        spark, data_dir, "raw_orders"
    )


def _test(
    shop: Shop,
    job_name: str,
    layers: Sequence[str],
    output_dir: str | None,
    strict: bool,
    extra_tests: Sequence[Constraint] = (),
) -> DataFrame:
    store = TableStore.for_job(shop.spark, job_name, output_dir)
    tests = constraints.load_constraints(*layers, extra=extra_tests)
    with reported(strict), TaskRunLog.of(store).task(job_name):
        results = store.replace(
            job_name,
            constraints.evaluate(
                tests, shop.models(constraints.get_required_tables(tests))
            ),
        )
        constraints.require_passed(results)
    return results

"""Physical plan tests that catch performance regressions which run times on small tables would not reveal."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    count_stage_input_rows,
    session_settings,
    write_tables,
)
from tillwatch.catalog import discover_jobs
from tillwatch.ingest import responses
from tillwatch.ingest.jobs import merge_orders
from tillwatch.models import staging
from tillwatch.plans.shop import Shop
from tillwatch.quality import constraints
from tillwatch.sources.store import TableStore


@pytest.fixture
def shop(spark, sample_dir):
    return Shop(spark, sample_dir)


def get_scanned_columns(plan_text: str) -> list[set[str]]:
    """Return the columns read by each Parquet scan in the plan."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan_text)
    ]


def test_dashboard_prunes_unused_columns(spark, sample_dir, plan):
    plan_text = plan(discover_jobs()["dash_revenue_by_tier"](spark, sample_dir))
    assert get_scanned_columns(plan_text) == [
        {"customer_id", "email"},
        {"customer_id", "quantity", "price", "line_total"},
    ]
    assert "GreaterThan(quantity,0)" in plan_text and "Expand" not in plan_text


def test_scoring_scans_each_table_once_without_python_udfs(shop, plan):
    plan_text = plan(shop.fraud_scores)
    assert len(get_scanned_columns(plan_text)) == 3
    assert not re.search(
        "Python|Pandas|SinglePartition|CartesianProduct|NestedLoop", plan_text
    )


def test_signals_shuffle_and_sort_checkouts_once(shop, plan):
    plan_below_daily_agg = plan(shop.signals).rpartition("HashAggregate")[2]
    assert re.findall(r"(Sort|Exchange) ", plan_below_daily_agg) == ["Sort", "Exchange"]


def test_constraints_avoid_row_explosion_key_casts_and_joins(shop, plan):
    tables = {**shop.models(["raw_customers", "raw_orders"]), "fraud_scores": None}
    plan_text = plan(
        constraints.evaluate(constraints.load_constraints("source"), tables)
    )
    assert "as string" not in plan_text and "Join" not in plan_text
    assert set(re.findall(r"Generate \w+\((\w*)", plan_text)) <= {"counts", ""}
    assert [scan for scan in get_scanned_columns(plan_text) if len(scan) > 1] == [
        {"order_id", "customer_id", "quantity", "price"}
    ]


@pytest.mark.parametrize(
    ("job", "table", "passes"),
    [
        ("dash_risk_factors", "checkouts", 2),
        ("merge_orders", "raw_orders", 3),
        ("pattern_high_velocity", "checkouts", 2),
    ],
)
def test_job_scans_largest_table_expected_number_of_times(
    spark, tmp_path, job, table, passes
):
    id_columns = dict.fromkeys(("checkout_id", "order_id", "cart_id", "customer_id"))
    rows = [
        dict.fromkeys(id_columns, i) | {"event_at": datetime(2025, 3, 1)}
        for i in range(1009)
    ]
    # Include one burst; otherwise Spark skips the scan that fetches burst rows.
    rows[:5] = [row | {"customer_id": 1} for row in rows[:5]]
    data_dir = write_tables(
        tmp_path, raw_customers=[{"customer_id": 1, "email": "@"}], **{table: rows}
    )

    def run_job() -> None:
        result_df = discover_jobs()[job](spark, data_dir)
        # A merge returns a summary of the new table, not the existing one, so don't count that scan.
        if job != "merge_orders":
            result_df.collect()

    assert sum(count_stage_input_rows(spark, run_job)) // len(rows) == passes


def test_large_merge_of_mostly_new_carts_does_not_shuffle_existing_rows(
    spark, store, tmp_path, plan, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "input",
        raw_customers=[{"customer_id": 1}],
        raw_orders=[
            {"order_id": n, "cart_id": n, "customer_id": 1} for n in range(1000)
        ],
        api_carts=[
            {"doc_seq": n, "id": n, "user_id": 1, "products": [{"price": 1.0}]}
            for n in range(997, 20_000)
        ],
    )
    written_tables = {}
    original_replace = TableStore.replace

    def spy_replace(self, table, df, **metadata):
        written_tables[table] = df
        return original_replace(self, table, df, **metadata)

    monkeypatch.setattr(TableStore, "replace", spy_replace)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        merge_orders(spark, data_dir, store.folder.path)
        assert "Exchange hashpartitioning" not in plan(written_tables["raw_orders"])
    assert store.row_count("raw_orders") == 20_000


def test_low_shuffle_totals_expand_distinct_values_only_for_hot_keys(
    spark, awkward_dir, plan
):
    totals_df = staging.low_shuffle_order_totals(Shop(spark, awkward_dir).orders)
    regular_key_plan, _, hot_key_plan = plan(totals_df).partition("FileScan")
    assert "Expand" not in regular_key_plan and "collect_set" not in hot_key_plan
    assert_matches_sql(totals_df, awkward_dir, "order_aggregates")


def test_response_json_is_parsed_once(shop, plan):
    plan_text = plan(
        responses.documents(
            responses.parse_pages(shop.table("api_responses"), responses.CARTS)
        )
    )
    assert plan_text.count("from_json(") == 1


def test_new_customer_activity_avoids_window_functions(spark, sample_dir, plan):
    assert "Window" not in plan(
        discover_jobs()["pattern_new_customer_activity"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        "transaction_timeline",
        "pattern_high_velocity",
        "pattern_impossible_travel",
        "pattern_amount_spike",
        "investigation_queue",
    ],
)
def test_row_level_windows_are_partitioned_by_slice(spark, sample_dir, plan, job):
    plan_text = plan(discover_jobs()[job](spark, sample_dir))
    windows = [line for line in plan_text.splitlines() if "Window [" in line]
    assert windows and all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_text)

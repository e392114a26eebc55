"""Test the data catalog and the marts and reports served from a table store."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, collect_rows, run_sql
from tillwatch import cli
from tillwatch.models.listings import sort_for_display
from tillwatch.models.marts import MARTS
from tillwatch.plain_sql import load_statement
from tillwatch.plans.shop import Shop
from tillwatch.plans.stages import rebuild_marts
from tillwatch.quality.constraints import parse_constraints
from tillwatch.quality.jobs import data_catalog
from tillwatch.reports.stored import REPORTS, build_report_from_store
from tillwatch.sources.descriptions import Descriptions
from tillwatch.sources.store import TableStore


@pytest.fixture(scope="module")
def refreshed(spark, sample_dir, tmp_path_factory):
    store = TableStore.at(spark, str(tmp_path_factory.mktemp("marts")))
    shop = Shop(spark, sample_dir).scored_once()
    store.replace_all(shop.models(["stg_customer_metrics", "fraud_scores"]))
    rebuild_marts(store)
    return store


@pytest.mark.parametrize("name", REPORTS)
def test_stored_report_matches_reference_sql(refreshed, sample_dir, name):
    report = build_report_from_store(refreshed, name)
    assert not report.isEmpty()
    assert_matches_sql(report, sample_dir, name)


@pytest.mark.parametrize("mart", MARTS)
def test_stored_mart_is_displayed_in_listing_order(refreshed, sample_dir, capsys, mart):
    query = f"SELECT customer_id FROM ({load_statement('mart_listings')}) WHERE mart = '{mart}' ORDER BY place"
    expected = run_sql(sample_dir, query)
    assert (
        collect_rows(sort_for_display(mart, refreshed.read(mart)).select("customer_id"))
        == expected
    )
    assert cli.main(["mart", mart, refreshed.folder.path, "--rows", "1"]) == 0
    assert f"|{expected[0]['customer_id']} " in capsys.readouterr().out


def test_published_views_include_descriptions(spark, refreshed):
    refreshed.publish_views("catalog_test")
    assert (
        "fraud team"
        in spark.catalog.getTable("catalog_test.fraud_analytics").description
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("catalog_test.fraud_scores")
    )


def test_catalog_has_counts_and_descriptions_for_every_column(spark, awkward_dir):
    entries = {
        (entry.table_name, entry.column_name): entry
        for entry in data_catalog(spark, awkward_dir).collect()
    }
    expected = {}
    for table in {table for table, _ in entries}:
        rows = run_sql(
            awkward_dir,
            f"FROM {table}" if table.startswith("raw_") else load_statement(table),
        )
        expected |= {
            (table, name): (len(rows), sum(row[name] is None for row in rows))
            for name in rows[0]
        }
    expected["fraud_analytics", "analyzed_at"] = expected[
        "fraud_analytics", "customer_id"
    ]
    assert {
        key: (entry.row_count, entry.null_count) for key, entry in entries.items()
    } == expected
    # Two of the 71 data quality tests apply to the score table's surrogate key, which the catalog excludes.
    assert (
        len({table for table, _ in entries}) == 9
        and sum(len(entry.tests) for entry in entries.values()) == 69
    )
    assert all(
        entry.table_description and entry.column_description
        for entry in entries.values()
    )
    assert entries["raw_orders", "price"][:5] == (
        "source",
        "raw_orders",
        "price",
        "decimal(10,2)",
        ["not_null"],
    )


def test_catalog_accepts_custom_descriptions_and_tests(spark, empty_dir):
    custom_descriptions = Descriptions(
        """[stg_orders.columns]\nprice = "The shop's price" """
    )
    custom_tests = parse_constraints(
        "[staging.stg_orders]\nprice = { unique = true, not_null = true }"
    )
    catalog = data_catalog(
        spark, empty_dir, extra_tests=custom_tests, descriptions=custom_descriptions
    )
    (entry,) = catalog.filter(
        "table_name = 'stg_orders' AND column_name = 'price'"
    ).collect()
    assert (entry.tests, entry.row_count, entry.column_description) == (
        ["not_null", "unique"],
        0,
        "The shop's price",
    )
    assert (
        spark.table("stg_orders").schema["price"].metadata["comment"]
        == "The shop's price"
    )

"""Test that approximate aggregations match the exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql
from tillwatch.plain_sql import load_statement
from tillwatch.reports import estimates, jobs


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, data_dir):
    exact_counts = {
        (row["product_category"], row["load_period"]): row
        for row in run_sql(data_dir, load_statement("distinct_buyers"))
    }
    for row in jobs.approx_distinct_buyers(spark, data_dir).collect():
        expected = exact_counts.pop((row.product_category, row.load_period))
        assert row.line_count == expected["line_count"]
        assert (row.buyers, row.carts) == pytest.approx(
            (expected["buyers"], expected["carts"]), rel=0.05, abs=2
        )
    assert not exact_counts


def test_distinct_buyers_when_cardinality_exceeds_sketch_size(spark):
    lines = spark.range(600_000).selectExpr(
        "id AS cart_id",
        "id % 200000 AS customer_id",
        "1 AS quantity",
        "1 AS price",
        "'' AS product_name",
        "'tea' AS product_category",
        "make_timestamp_ntz(2025, 1 + int(id / 300000), 1, 0, 0, 0) AS created_at",
    )
    overall = estimates.distinct_buyers(lines).filter("load_period = 'all'").first()
    assert (overall.buyers, overall.carts) == pytest.approx(
        (200_000, 600_000), rel=0.03
    )


def test_spend_quantiles(spark, data_dir):
    customers = run_sql(data_dir, load_statement("stg_customer_metrics"))
    actual = jobs.approx_spend_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(
        {customer["customer_segment"] for customer in customers}
    )
    for row in actual:
        spends = sorted(
            customer["total_spent"]
            for customer in customers
            if customer["customer_segment"] == row.customer_segment
        )
        assert row.customers == len(spends) and row.spend in spends
        assert (
            bisect_left(spends, row.spend) / len(spends) <= float(row.quantile) + 0.005
        )
        assert (
            bisect_right(spends, row.spend) / len(spends) >= float(row.quantile) - 0.005
        )


def test_spend_quintiles(spark, data_dir):
    expected = {
        row["customer_id"]: row["total_spent"]
        for row in run_sql(data_dir, load_statement("stg_customer_metrics"))
    }
    actual = jobs.approx_value_quintiles(spark, data_dir).collect()
    spends = sorted(expected.values())
    assert sorted((row.customer_id, row.total_spent) for row in actual) == sorted(
        expected.items()
    )
    assert len({(row.total_spent, row.monetary_score) for row in actual}) == len(
        set(spends)
    )
    for _, total_spent, score in actual:
        assert 1 - bisect_right(spends, total_spent) / len(spends) <= score / 5 + 0.01
        assert (
            1 - bisect_left(spends, total_spent) / len(spends) >= (score - 1) / 5 - 0.01
        )

"""Tests that historical and incremental jobs match a full recomputation. All customer data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import spark_partition_id

from tests import awkward_shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from tillwatch import cli
from tillwatch.learning.jobs import churn_risk
from tillwatch.operators import skew
from tillwatch.plain_sql import load_statement
from tillwatch.plans import delivery
from tillwatch.plans.jobs import gate_history, incremental_refresh
from tillwatch.plans.refresh import refresh
from tillwatch.quality.gate_journal import GateRunLog
from tillwatch.risk.jobs import risk_score_history
from tillwatch.risk.scoring import SCORE_COLUMNS
from tillwatch.risk.signals import checkout_signals
from tillwatch.settings import UNMASKED_SETTINGS
from tillwatch.sources.tables import read_table


def test_score_history_matches_point_in_time_scores(spark, awkward_dir, tmp_path):
    history = collect_rows(risk_score_history(spark, awkward_dir))
    tables = awkward_shop.tables()
    for day in (
        date(2025, 3, 9),
        date(2025, 3, 10),
        date(2025, 3, 12),
        date(2025, 4, 23),
        date.max,
    ):
        snapshot = {
            table: [
                row
                for row in tables[table]
                if row[time_col] and row[time_col].date() <= day
            ]
            for table, time_col in (
                ("raw_orders", "created_at"),
                ("checkouts", "event_at"),
            )
        }
        data_dir = write_tables(
            tmp_path / str(day), raw_customers=tables["raw_customers"], **snapshot
        )
        active_sql = f"SELECT customer_id FROM checkouts UNION SELECT customer_id FROM ({load_statement('stg_orders')})"
        scores_sql = f"SELECT {', '.join(SCORE_COLUMNS)} FROM ({load_statement('fraud_scores')}) WHERE customer_id IN ({active_sql})"
        valid = [
            row
            for row in history
            if row["valid_from"] <= day
            and (not row["valid_to"] or day < row["valid_to"])
        ]
        assert_same_rows(
            ({name: row[name] for name in SCORE_COLUMNS} for row in valid),
            run_sql(data_dir, scores_sql),
        )
    versions = {
        (row["customer_id"], row["valid_from"]): [row[name] for name in SCORE_COLUMNS]
        for row in history
    }
    for row in (row for row in history if row["valid_to"]):
        assert (
            versions[row["customer_id"], row["valid_to"]]
            != versions[row["customer_id"], row["valid_from"]]
        )


def test_history_and_signal_partition_sizes_stay_bounded_as_input_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_INPUT_BYTES", 3000, raising=False)
    timestamp = datetime(2025, 3, 1)
    line = {
        "quantity": 1,
        "price": Decimal(5),
        "line_total": Decimal(5),
        "created_at": timestamp,
    }
    max_sizes = []
    for count in (2000, 8000):
        data_dir = write_tables(
            tmp_path / str(count),
            raw_customers=[{"customer_id": n, "email": "@"} for n in range(count)],
            raw_orders=[
                {**line, "order_id": n, "customer_id": n} for n in range(count)
            ],
            checkouts=[
                {"checkout_id": n, "customer_id": n, "event_at": timestamp}
                for n in range(count)
            ],
        )
        for df in (
            risk_score_history(spark, data_dir),
            checkout_signals(read_table(spark, data_dir, "checkouts")),
        ):
            partition_sizes = Counter(
                row["task"]
                for row in collect_rows(df.withColumn("task", spark_partition_id()))
            )
            assert partition_sizes.total() == count
            max_sizes.append(max(partition_sizes.values()))
    assert all(
        large < 1.5 * small for small, large in zip(max_sizes[:2], max_sizes[2:])
    ), max_sizes


def test_incremental_refresh_matches_full_rebuild(spark, store, awkward_dir, tmp_path):
    changes = collect_rows(incremental_refresh(spark, awkward_dir, store.folder.path))
    merged = {
        table: collect_rows(store.read(table))
        for table in ("raw_customers", "raw_orders")
    }
    merged_dir = write_tables(
        tmp_path / "merged", checkouts=awkward_shop.tables()["checkouts"], **merged
    )
    for mart in ("customer_segmentation", "fraud_analytics", "high_value_customers"):
        assert_matches_sql(store.read(mart).drop("analyzed_at"), merged_dir, mart)
    assert {row["change_type"] for row in changes} == {
        "added",
        "removed",
        "changed",
        "unchanged",
    }
    assert_same_rows(
        collect_rows(incremental_refresh(spark, awkward_dir, store.folder.path)),
        changes,
    )


def test_reassigned_cart_rescores_both_customers_after_failed_run(
    spark, store, tmp_path, monkeypatch
):
    line = {"quantity": 1, "price": Decimal(50), "line_total": Decimal(50)}
    data_dir = write_tables(
        tmp_path / "input",
        raw_customers=[
            {"customer_id": n, "email": "a@shop.example"} for n in (1, 2, 3, 4)
        ],
        raw_orders=[
            {**line, "order_id": n, "cart_id": n, "customer_id": n} for n in (1, 3)
        ],
        api_users=[
            {"doc_seq": 1, "id": 4, "email": "none"},
            {"doc_seq": 2, "id": 5, "email": "b@shop.example"},
        ],
        api_carts=[
            {"doc_seq": 1, "id": 1, "user_id": 2, "products": [{"price": 70.0}]}
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(delivery, "_rescore", None)
        incremental_refresh(spark, data_dir, store.folder.path)
    changes_df = incremental_refresh(spark, data_dir, store.folder.path).orderBy(
        "customer_id"
    )
    assert changes_df["change_type", "old_total_spent", "total_spent"].collect() == [
        ("changed", 50, 0),
        ("changed", 0, 70),
        ("unchanged", 50, 50),
        ("removed", 0, None),
        ("added", None, 0),
    ]
    scored_at = dict(store.read("fraud_scores")["customer_id", "analyzed_at"].collect())
    assert (
        scored_at.keys() == {1, 2, 3, 5}
        and scored_at[3] < scored_at[1] == scored_at[2] == scored_at[5]
    )


def test_gate_run_log_records_every_job_and_refresh_run(
    spark, store, awkward_dir, capsys
):
    refresh(
        spark,
        awkward_dir,
        store.folder.path,
        UNMASKED_SETTINGS,
        from_documents=True,
        stop_after="quality_gate",
    )
    refresh(spark, awkward_dir, store.folder.path, stop_after="quality_gate")
    runs = gate_history(spark, awkward_dir, store.folder.path).collect()
    run_log = GateRunLog(store).read().collect()
    assert [(run.run_no, run.load_source) for run in runs] == [
        (1, "stored"),
        (2, "documents"),
        (3, "responses"),
    ]
    assert [run[1:8] for run in runs[1:]] == [run[1:8] for run in run_log[:2]] and len(
        run_log
    ) == 5
    (expected,) = run_sql(awkward_dir, load_statement("quality_gate"))
    assert (runs[0].critical_issues, runs[0].should_continue) == (
        expected["critical_issues"],
        False,
    )
    assert all(run.execution_time_minutes > 0 and run.sla_compliance for run in run_log)
    assert [run.logged_at for run in run_log] == sorted(
        run.logged_at for run in run_log
    )
    assert (
        cli.main(["gate-history", store.folder.path]) == 0
        and "responses" in capsys.readouterr().out
    )


def test_churn_model_is_saved_and_no_worse_than_baselines(spark, store, sample_dir):
    rows = collect_rows(
        churn_risk(spark, sample_dir, store.folder.path).drop("churn_probability")
    )
    expected_sql = """
        SELECT customer_id,
            count(*) FILTER (event_at >= '2025-03-03' AND event_at < '2025-06-01') AS recent_purchases,
            count(*) FILTER (event_at >= '2025-06-01' AND event_at < '2025-07-01') = 0 AS churned
        FROM (SELECT DISTINCT * FROM checkouts WHERE amount > 0) JOIN raw_customers USING (customer_id)
        WHERE email LIKE '%@%' GROUP BY customer_id HAVING min(event_at) < '2025-06-01'
    """
    assert_same_rows(rows, run_sql(sample_dir, expected_sql))
    (metrics,) = store.read("churn_model_quality").collect()
    assert metrics.model_auc >= metrics.fewest_purchases_auc - 0.01
    assert metrics.model_squared_error <= metrics.constant_squared_error
    assert PipelineModel.load(metrics.model_path).stages


def test_purchases_after_cutoff_do_not_leak_into_churn_probability(spark, tmp_path):
    rng = random.Random(1)
    cutoff = datetime(2025, 6, 1)
    customers = [
        {"customer_id": customer_id, "email": "@"} for customer_id in range(60)
    ]
    times = enumerate(cutoff + timedelta(rng.randint(-99, 30)) for _ in range(240))
    checkouts = [
        {"checkout_id": n, "customer_id": n % 60, "amount": Decimal(5), "event_at": ts}
        for n, ts in times
    ]
    scores = []
    for name, rows in (
        ("all", checkouts),
        ("past", [row for row in checkouts if row["event_at"] < cutoff]),
    ):
        data_dir = write_tables(
            tmp_path / name, raw_customers=customers, checkouts=rows
        )
        scores.append(collect_rows(churn_risk(spark, data_dir).drop("churned")))
    assert_same_rows(*scores)
    with pytest.raises(ValueError, match="at least horizon_days"):
        churn_risk(spark, data_dir, horizon_days=40)


def test_jobs_handle_empty_input(spark, empty_dir):
    assert [
        job(spark, empty_dir).count()
        for job in (risk_score_history, incremental_refresh, churn_risk)
    ] == [0, 0, 0]
    assert (
        gate_history(spark, empty_dir)["records_validated", "should_continue"].collect()
        == [(0, False)] * 3
    )

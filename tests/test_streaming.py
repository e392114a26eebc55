"""Tests that streaming jobs produce the same output regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, percentile_approx

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    count_stage_input_rows,
    run_sql,
)
from tillwatch import cli
from tillwatch.errors import HistoryChanged
from tillwatch.plain_sql import load_statement
from tillwatch.plans.shop import Shop
from tillwatch.session import run_concurrently
from tillwatch.settings import BackfillConfig
from tillwatch.streaming.alerts import AmountSpike, HighVelocity, ImpossibleTravel
from tillwatch.streaming.jobs import STREAMS
from tillwatch.streaming.orders import CartLoad, CustomerTotals
from tillwatch.streaming.replay import replay
from tillwatch.streaming.scores import LiveScores
from tillwatch.streaming.tables import DayPartitionedLog, UpsertTable

NOON = datetime(2025, 3, 8, 12)


def make_checkout(
    checkout_id: int,
    happened: float,
    received: float,
    longitude: float = 0,
    customer: int = 1,
) -> dict:
    """Build a checkout on the equator. Times are hours after noon; nine degrees of longitude is about 1000 km."""
    return {
        "checkout_id": checkout_id,
        "customer_id": customer,
        "event_at": NOON + timedelta(hours=happened),
        "received_at": NOON + timedelta(hours=received),
        "latitude": 0.0,
        "longitude": float(longitude),
    }


@pytest.fixture
def deliver(table):
    """Return a function that writes checkouts to a job's landing directory, runs the job and returns its result."""

    def process_checkouts(job, *checkouts: dict):
        landing_dir = job.folder / "landing"
        table("checkouts", checkouts).write.mode("append").parquet(landing_dir.path)
        job.drain(landing_dir)
        return job.result()

    return process_checkouts


def test_jobs_recover_from_crash_between_batch_write_and_commit(
    spark, store, awkward_dir
):
    shop = Shop(spark, awkward_dir)
    factories = {
        "loaded_lines": partial(CartLoad, users=shop.table("api_users")),
        "stream_customer_metrics": CustomerTotals,
        "stream_fraud_scores": partial(LiveScores, metrics=shop.metrics),
        "stream_high_velocity": HighVelocity,
        "stream_impossible_travel": ImpossibleTravel,
        "stream_amount_spike": AmountSpike,
    }

    def crash_and_resume(name: str):
        failing_job = factories[name](store.folder / name)
        write_batch = failing_job.write_batch
        source_df = shop.table(failing_job.source_table)

        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 3:
                raise OSError("power cut")

        failing_job.write_batch = write_and_crash
        with pytest.raises(StreamingQueryException, match="power cut"):
            replay(failing_job, source_df, BackfillConfig(batches=5))
        resumed_job = factories[name](store.folder / name)
        assert_matches_sql(
            replay(resumed_job, source_df, BackfillConfig(batches=5)), awkward_dir, name
        )
        return resumed_job

    jobs = dict(
        zip(
            factories,
            run_concurrently(
                spark, (partial(crash_and_resume, name) for name in factories)
            ),
        )
    )

    is_late = "customer_id NOT NULL AND received_at > event_at + INTERVAL 1 HOUR"
    late_rows = run_sql(
        awkward_dir,
        f"SELECT DISTINCT *, 'late' AS reason FROM checkouts WHERE {is_late}",
    )
    for name in (
        "stream_high_velocity",
        "stream_impossible_travel",
        "stream_amount_spike",
    ):
        assert_same_rows(collect_rows(jobs[name].late.read()), late_rows)
    (summary,) = run_sql(awkward_dir, load_statement("transform_summary"))
    assert (
        jobs["loaded_lines"].quarantine.read().count()
        == summary["orphan_lines"] + summary["rejected_lines"]
    )


def test_incremental_backfill_matches_full_backfill(spark, store, awkward_dir):
    shop = Shop(spark, awkward_dir)

    def check_incremental_backfill(job_cls) -> None:
        job = job_cls.under(store.folder, shop)
        source_df = shop.table(job_cls.source_table)
        cutoff = source_df.agg(percentile_approx(job_cls.arrival_column, 0.6)).scalar()
        replay(
            job,
            source_df.filter(col(job_cls.arrival_column) < cutoff),
            BackfillConfig(batches=1),
        )
        name = "loaded_lines" if job_cls is CartLoad else f"stream_{job_cls.name}"
        for _ in range(2):
            assert_matches_sql(
                replay(job, source_df, BackfillConfig(batches=1)), awkward_dir, name
            )

    run_concurrently(
        spark,
        (partial(check_incremental_backfill, job_cls) for job_cls in STREAMS.values()),
    )


def test_replay_processes_out_of_order_inserts_and_rejects_modified_rows(
    spark, store, table
):
    lines = [
        {
            "order_id": n,
            "cart_id": n,
            "customer_id": 1,
            "quantity": 1,
            "price": Decimal(1),
        }
        for n in range(6)
    ]
    job = CustomerTotals(store.folder)
    config = BackfillConfig(batches=1, state_partitions=3)
    replay(job, table("raw_orders", lines[1::2]), config)
    assert replay(job, table("raw_orders", lines), config).first().total_orders == 6
    with pytest.raises(HistoryChanged, match="1 rows"):
        replay(
            job, table("raw_orders", [{**lines[0], "quantity": 2}, *lines[1:]]), config
        )
    assert len((store.folder / "_checkpoint/state/0").names("[0-9]*")) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_live_spike_detection_uses_backfilled_history(store, table):
    def make_purchase(i: int, amount: int) -> dict:
        return {**make_checkout(i, i, i), "amount": Decimal(amount)}

    job = AmountSpike(store.folder)
    assert replay(
        job,
        table("checkouts", [make_purchase(i, 10) for i in range(4)]),
        BackfillConfig(batches=1),
    ).isEmpty()
    table("checkouts", [make_purchase(4, 1000), make_purchase(6, 10)]).write.parquet(
        (store.folder / "_landing/live").path
    )
    job.drain(store.folder / "_landing")
    assert job.result().select(
        "checkout_id", "prior_count", "prior_mean"
    ).collect() == [(4, 4, 10.0)]


def test_cart_load_deduplicates_documents(store, table):
    job = CartLoad(store.folder, table("api_users", [{"doc_seq": 1, "id": 1}]))
    for doc_seqs in ([1, 1], [1, 2]):
        carts = [
            {"doc_seq": doc_seq, "id": 5, "user_id": 1, "products": [{}]}
            for doc_seq in doc_seqs
        ]
        table("api_carts", carts).write.mode("append").parquet(
            (store.folder / "landing").path
        )
        job.drain(store.folder / "landing")
    assert sorted(line.doc_seq for line in job.result().collect()) == [1, 2]


def test_rows_scanned_for_small_batch_do_not_grow_with_history(spark, store):
    def make_days_df(start: int, end: int):
        return spark.range(100 * start, 100 * end).selectExpr(
            "id", "date_from_unix_date(int(id DIV 100)) AS day"
        )

    log = DayPartitionedLog(store.folder / "log")
    rows_read = []
    for batch_id, (start, end) in enumerate([(0, 5), (5, 50)]):
        log.append(batch_id, make_days_df(start, end))
        rows_read.append(
            sum(
                count_stage_input_rows(
                    spark, log.read(before=2, like=make_days_df(end - 2, end)).collect
                )
            )
        )
    assert rows_read == [200, 200]

    customers = UpsertTable(store.folder / "customers", "id")
    customers.seed(spark.range(500_000).withColumn("score", lit(1)))
    assert (
        sum(
            count_stage_input_rows(
                spark, customers.read(keys=spark.range(7, 8)).collect
            )
        )
        < 50_000
    )


def test_alert_is_emitted_only_after_watermark_passes(store, deliver):
    job = ImpossibleTravel(store.folder)
    future_dated = make_checkout(9, happened=500, received=2, customer=2)
    assert deliver(
        job, make_checkout(1, 0, 0), make_checkout(3, 1, 2, longitude=10), future_dated
    ).isEmpty()
    on_time = make_checkout(2, 1, 2, longitude=5)
    late = make_checkout(4, 1, 2.001, longitude=90)
    alerts_df = deliver(
        job,
        on_time,
        late,
        make_checkout(5, 3, 3, longitude=30),
        make_checkout(6, 5, 5, longitude=60),
    )
    assert alerts_df.select("previous_checkout_id", "checkout_id").collect() == [(3, 5)]
    assert [row.checkout_id for row in job.late.read().collect()] == [4]


def test_each_checkout_is_evaluated_or_quarantined_exactly_once(store, deliver):
    job = ImpossibleTravel(store.folder)
    on_time = [make_checkout(1, 10, 10), make_checkout(2, 11, 11, longitude=90)]
    late = make_checkout(3, 0, 5)
    deliver(job, *on_time, late, late, make_checkout(4, 48, 48))
    alerts_df = deliver(
        job, *on_time, late, make_checkout(5, 0, 0), make_checkout(5, 0, 0)
    )
    assert [alert.checkout_id for alert in alerts_df.collect()] == [2]
    assert sorted(job.late.read().select("checkout_id", "reason").collect()) == [
        (3, "late"),
        (5, "out_of_turn"),
    ]
    assert [row.checkout_id for row in job.pending.read(1).collect()] == [4]


@pytest.mark.parametrize("at", [datetime(1, 1, 2), datetime(1970, 1, 1)])
def test_checkouts_with_placeholder_dates_are_not_dropped(store, table, at):
    checkouts = [
        {"checkout_id": i, "customer_id": 1, "event_at": at, "received_at": at}
        for i in range(5)
    ]
    windows = replay(
        HighVelocity(store.folder),
        table("checkouts", checkouts),
        BackfillConfig(batches=1),
    ).collect()
    assert {window.window_start for window in windows} == {
        at - timedelta(hours=hours) for hours in range(24)
    }


def test_late_checkout_can_lower_risk_score(spark, store, awkward_dir, deliver):
    job = LiveScores(
        store.folder, Shop(spark, awkward_dir).metrics.filter("customer_id = 1")
    )
    (baseline,) = job.result().collect()
    (after_travel,) = deliver(
        job, make_checkout(1, 11, 11), make_checkout(3, 13, 13, longitude=10)
    ).collect()
    (after_late_event,) = deliver(
        job, make_checkout(2, 11.5, 90, longitude=5), make_checkout(1, 11, 11)
    ).collect()
    assert (
        after_travel.geographic_risk
        > baseline.geographic_risk
        == after_late_event.geographic_risk
    )


def test_live_scores_deduplicates_stored_checkouts(spark, store, awkward_dir, deliver):
    job = LiveScores(store.folder, Shop(spark, awkward_dir).metrics)
    deliver(job, *[make_checkout(1, 11, 11)] * 500)
    assert spark.read.parquet((store.folder / "checkouts").path).count() == 1


def test_streams_sharing_output_dir_use_separate_paths(spark, store, empty_dir):
    jobs = [
        job_cls.under(store.folder, Shop(spark, empty_dir))
        for job_cls in STREAMS.values()
    ]
    assert len({job.folder.path for job in jobs}) == 6


def test_cli_stream_processes_new_files_incrementally(
    table, empty_dir, tmp_path, capsys
):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "totals")
    line = {
        "customer_id": 1,
        "quantity": 1,
        "price": Decimal(200),
        "line_total": Decimal(200),
    }
    outputs = []
    for cart_ids in ([10], [10, 11]):
        table(
            "raw_orders", [{**line, "cart_id": cart_id} for cart_id in cart_ids]
        ).write.mode("append").parquet(landing_dir)
        assert (
            cli.main(["stream", "customer_metrics", empty_dir, landing_dir, output_dir])
            == 0
        )
        outputs.append(capsys.readouterr().out.replace(" ", ""))
    assert "|1|1|200.00|1|new|" in outputs[0] and "|1|2|600.00|3|regular|" in outputs[1]

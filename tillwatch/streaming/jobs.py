"""Entry points that backfill each streaming job from a stored table.

A backfill splits the table into chunks and restarts the job from its checkpoint for each one. Reruns process
only new rows. To process live data, before or after a backfill, call `start` on a job from STREAMS or use the
`stream` command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.shop import Shop
from tillwatch.settings import Settings
from tillwatch.sources.folders import job_folder
from tillwatch.streaming.alerts import AmountSpike, HighVelocity, ImpossibleTravel
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.orders import CartLoad, CustomerTotals
from tillwatch.streaming.replay import replay
from tillwatch.streaming.scores import LiveScores

STREAMS: dict[str, type[StreamJob]] = {
    job_cls.name: job_cls
    for job_cls in (
        CartLoad,
        CustomerTotals,
        LiveScores,
        HighVelocity,
        ImpossibleTravel,
        AmountSpike,
    )
}


def stream_cart_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append order lines as cart documents arrive, so that sales are visible before the next refresh.

    Returns the order lines. Lines with unknown users or invalid amounts go to `quarantined_lines`.
    """
    return _backfill(CartLoad, Shop(spark, data_dir, settings), output_dir)


def stream_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Update customer order counts, spend and segments as order lines arrive, so that upgrades apply immediately.

    Returns one row per customer with orders, with or without a profile. A cart spanning several micro-batches
    counts as one order.
    """
    return _backfill(CustomerTotals, Shop(spark, data_dir, settings), output_dir)


def stream_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rescore customers on every checkout, so that fraud scores reflect attacks in progress.

    Returns the scores of all customers. They match batch scoring regardless of how late a checkout arrives.
    """
    return _backfill(LiveScores, Shop(spark, data_dir, settings), output_dir)


def stream_high_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report hourly on customers with five or more checkouts in the past 24 hours, a common sign of card testing.

    Returns one row per customer and 24-hour window. Checkouts over an hour late go to `late_checkouts`.
    """
    return _backfill(HighVelocity, Shop(spark, data_dir, settings), output_dir)


def stream_impossible_travel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Flag an account within about an hour of its use in two distant locations, to limit further losses.

    Returns the later checkout of each flagged pair. Checkouts over an hour late go to `late_checkouts`.
    """
    return _backfill(ImpossibleTravel, Shop(spark, data_dir, settings), output_dir)


def stream_amount_spike(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Flag a payment far above the customer's average while the order can still be put on hold.

    Returns each flagged checkout with the mean it exceeds. Checkouts over an hour late go to `late_checkouts`.
    """
    return _backfill(AmountSpike, Shop(spark, data_dir, settings), output_dir)


def _backfill(
    job_cls: type[StreamJob], shop: Shop, output_dir: str | None
) -> DataFrame:
    job = job_cls.under(job_folder(shop.spark, "backfill", output_dir), shop)
    return replay(job, shop.table(job.source_table), shop.settings.backfill)

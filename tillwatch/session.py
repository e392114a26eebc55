"""SparkSession configuration and a helper for running actions concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only: job results do not depend on these settings.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code: a refresh compiles several hundred classes, and streams would recompile on every start.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Streams keep one state row per cart, so at production scale store state on disk rather than on the heap.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOCAL_DEFAULTS = {"spark.sql.shuffle.partitions": str(os.cpu_count() or 1)}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `config` overrides the defaults. Leave `master` unset under spark-submit."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and is_local(master) else CLUSTER_DEFAULTS
    )
    builder = SparkSession.builder.appName("tillwatch").config(
        map={**defaults, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same configuration except for the number of shuffle partitions."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that none is blocked by another's straggler tasks."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

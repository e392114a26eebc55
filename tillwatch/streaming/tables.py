"""Output and state tables for streaming jobs, with idempotent writes per batch."""

from __future__ import annotations

from math import inf
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, unix_date, xxhash64

from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.totals import union_by_name
from tillwatch.sources.folders import Folder
from tillwatch.sources.store import TableVersions

# Bucket count for large tables. Each batch reads only the buckets it affects.
NUM_BUCKETS = 1024
_BATCH, _BUCKET = "_batch", "bucket"


class AppendTable:
    """An append-only table with one folder per batch."""

    def __init__(self, folder: Folder) -> None:
        self._batches = TableVersions(folder)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch's rows."""
        self._batches.publish(batch_id, df)

    def read(self) -> DataFrame | None:
        """Return the rows of all batches, or None if no batch has been written."""
        names = self._batches.published().values()
        return self._batches.read(*names) if names else None

    def last_batch(self) -> int | None:
        """Return the ID of the last batch written, if any."""
        return max(self._batches.published(), default=None)


class BatchStateTable:
    """State passed between batches: a small DataFrame and metadata that supersede those of the previous batch."""

    def __init__(self, folder: Folder) -> None:
        self._batches = TableVersions(folder)

    def write(self, batch_id: int, df: DataFrame, **metadata: Any) -> None:
        """Write a batch's state rows and metadata."""
        self._batches.publish(batch_id, df, **metadata)

    def read(self, batch_id: int) -> DataFrame | None:
        """Return a batch's state rows, or None if it wrote no state."""
        name = self._batches.find(batch_id)
        return self._batches.read(name) if name else None

    def notes(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata stored with a batch."""
        return self._batches.marker(self._batches.find(batch_id))

    def last_batch(self) -> int | None:
        """Return the ID of the last batch written, if any."""
        return max(self._batches.published(), default=None)


class UpsertTable:
    """A merge-on-read table with one row per key. Each batch writes only the rows it changes.

    Reads merge the latest snapshot with subsequent changes. Compacting into a new snapshot every `snapshot_every`
    change sets bounds the merge cost. Files are sorted by a hash bucket of the key, so that lookups of a few keys
    can skip unrelated Parquet pages.
    """

    def __init__(self, folder: Folder, key: str, snapshot_every: int = 16) -> None:
        self._snapshots = TableVersions(folder / "snapshots")
        self._changes = TableVersions(folder / "changes")
        self._key = key
        self._snapshot_every = snapshot_every

    def is_seeded(self) -> bool:
        """Return whether the table has a snapshot."""
        return bool(self._snapshots.published())

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot, which precedes the first batch."""
        self._snapshot(0, df)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace rows by key."""
        self._changes.publish(
            batch_id, self._stamped(df, batch_id).sortWithinPartitions(_BUCKET)
        )
        if len(self._parts(batch_id + 1)[1]) >= self._snapshot_every:
            self._snapshot(batch_id + 1, self.read(before=batch_id + 1))

    def read(
        self, before: float = inf, keys: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table as it was prior to batch `before`, optionally filtered to `keys`; None if never written."""
        snapshots, changes = self._parts(before)
        sources = ((self._snapshots, snapshots), (self._changes, changes))
        dfs = [store.read(*names) for store, names in sources if names]
        if not dfs:
            return None
        versions = union_by_name(dfs)
        if keys is not None:
            versions = versions.filter(
                f"{_BUCKET} IN ({', '.join(['-1', *_get_affected_buckets(keys, self._bucket())])})"
            )
            versions = versions.join(
                keys.select(self._key).distinct(), self._key, "left_semi"
            )
        needs_dedup = len(snapshots) + len(changes) > 1
        return (
            latest_per_key(versions, self._key, by=_BATCH) if needs_dedup else versions
        ).drop(_BATCH, _BUCKET)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._key), lit(NUM_BUCKETS))

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {_BATCH: lit(batch_id).cast("bigint"), _BUCKET: self._bucket()}
        )

    def _snapshot(self, before: int, df: DataFrame) -> None:
        snapshot = self._stamped(df, before - 1)
        self._snapshots.publish(
            before, snapshot.repartition(_BUCKET).sortWithinPartitions(_BUCKET)
        )

    def _parts(self, before: float) -> tuple[list[str], list[str]]:
        """Return the names of the latest snapshot, if any, and subsequent change sets prior to batch `before`."""
        snapshots = {
            version: name
            for version, name in self._snapshots.published().items()
            if version <= before
        }
        start = max(snapshots, default=0)
        changes = [
            name
            for version, name in self._changes.published().items()
            if start <= version < before
        ]
        return list(snapshots.values())[-1:], changes


class DayPartitionedLog:
    """An append-only log partitioned by `day` modulo NUM_BUCKETS, so a batch lists and reads only the days it needs.

    Writes are not idempotent: a retried batch appends its rows again, so readers must tolerate duplicates.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch's rows."""
        bucketed = df.withColumns(
            {_BATCH: lit(batch_id).cast("bigint"), _BUCKET: _day_bucket()}
        )
        # Range partitioning keeps the file count low while still splitting a skewed day.
        repartitioned = bucketed.repartitionByRange(_BUCKET, xxhash64(*df.columns))
        repartitioned.write.mode("append").partitionBy(_BUCKET).parquet(
            self._folder.path
        )

    def read(self, before: int, like: DataFrame) -> DataFrame | None:
        """Return the rows written prior to batch `before` for the days in `like`, using its schema.

        May include other days that share a bucket. Returns None if no matching partition exists.
        """
        partitions = {
            f"{_BUCKET}={bucket}"
            for bucket in _get_affected_buckets(like, _day_bucket())
        }
        paths = [
            (self._folder / name).path
            for name in self._folder.names(f"{_BUCKET}=*")
            if name in partitions
        ]
        if not paths:
            return None
        stored = like.sparkSession.read.schema(
            f"{like.schema.toDDL()}, {_BATCH} bigint"
        ).parquet(*paths)
        return stored.filter(col(_BATCH) < before).drop(_BATCH)


def _day_bucket() -> Column:
    return pmod(unix_date("day"), lit(NUM_BUCKETS))


def _get_affected_buckets(df: DataFrame, bucket: Column) -> list[str]:
    """Collect the distinct bucket IDs in `df`. The result is bounded by NUM_BUCKETS regardless of input size."""
    return [str(bucket_id) for (bucket_id,) in df.select(bucket).distinct().collect()]

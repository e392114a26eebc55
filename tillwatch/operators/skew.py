"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a fixed-size sample. The sample only affects partitioning: every row is
processed, and results do not depend on it. Detected keys are embedded in the plan as literals, so a
task retried after executor loss sends each row to the same partition as before.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
)

# A key is hot if it exceeds one chunk (portion): a quarter of an average shuffle partition. The lower bound
# keeps chunks small enough to balance across few partitions; the upper bound caps the sample at 400,000 rows.
CHUNKS_PER_PARTITION = 4
MIN_CHUNKS = 256
MAX_CHUNKS = 20_000
SAMPLES_PER_PORTION = 20
# Upper bound on the Parquet row size of these tables. Wider rows yield a smaller sample and coarser chunks.
_WIDE_ROW_BYTES = 200
# Target input size per task in `repartition_by_key`: about half a million order lines.
TASK_INPUT_BYTES = 8 * 2**20

_SALT = "_salt"


def get_chunk_count(rows: DataFrame) -> int:
    """Return the number of logical chunks per table, based on the session's shuffle partition count."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(CHUNKS_PER_PARTITION * partitions, MIN_CHUNKS), MAX_CHUNKS)


def balance_sample(
    rows: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> list[Row]:
    """Sample about SAMPLES_PER_PORTION rows per chunk in a single pass, regardless of table size.

    Without `row_count`, oversample based on the input file size and then downsample to the target size.
    """
    sample_size = get_chunk_count(rows) * SAMPLES_PER_PORTION
    keys = rows.select(*columns)
    if row_count is None and (input_bytes := _estimate_input_bytes(rows)) is not None:
        oversampled = keys.sample(
            fraction=min(1.0, sample_size * _WIDE_ROW_BYTES / max(input_bytes, 1)),
            seed=1,
        )
        return (
            oversampled.withColumn("_lot", rand(2))
            .orderBy("_lot")
            .limit(sample_size)
            .drop("_lot")
            .coalesce(1)
            .collect()
        )
    total_rows = rows.count() if row_count is None else row_count
    return keys.sample(
        fraction=min(1.0, sample_size / max(total_rows, 1)), seed=1
    ).collect()


def _estimate_input_bytes(rows: DataFrame) -> int | None:
    """Return the size in bytes of the plan's largest source table, or None if Spark has no estimate."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    max_bytes = max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return max_bytes if max_bytes < 2**62 else None


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, scaling the partition count with the input size to bound per-task memory.

    By default, Spark coalesces partitions by compressed size. Rows of small counts compress so well
    that millions can end up in one task, where every sort and aggregate holds them uncompressed.
    """
    spark = rows.sparkSession
    input_bytes = _estimate_input_bytes(rows)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if input_bytes is None:
        return rows.repartition(partitions, key)
    min_partitions = min(partitions, spark.sparkContext.defaultParallelism)
    max_partitions = max(partitions, MAX_CHUNKS)
    return rows.repartition(
        min(max(ceil(input_bytes / TASK_INPUT_BYTES), min_partitions), max_partitions),
        key,
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than one chunk of rows. `portions` maps each key to its chunk count."""

    portions: dict[Any, int]

    @classmethod
    def find(cls, rows: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
        """Detect hot keys by sampling the key column. Pass `row_count`, if known, to avoid a count."""
        key_counts = Counter(
            value
            for (value,) in balance_sample(rows, [key], row_count)
            if value is not None
        )
        return cls(
            {
                value: ceil(n / SAMPLES_PER_PORTION)
                for value, n in key_counts.items()
                if n > SAMPLES_PER_PORTION
            }
        )

    @classmethod
    def counted(
        cls, counts: DataFrame, key: str, size: str, row_count: int | None = None
    ) -> HotKeys:
        """Detect hot keys from per-key counts in the `size` column. Pass their sum as `row_count`, if known."""
        if row_count is None:
            row_count = counts.agg(F.sum(size)).first()[0] or 0
        chunk_size = max(row_count / get_chunk_count(counts), SAMPLES_PER_PORTION)
        return cls(
            dict(
                counts.filter(col(size) > chunk_size)
                .select(key, F.ceil(col(size) / chunk_size))
                .collect()
            )
        )

    def ways(self, key: Column) -> Column:
        """Return the number of salt buckets for a key.

        It is rounded up to a power of two, so a few hash set lookups cover any number of hot keys.
        """
        keys_by_bucket_count = defaultdict(list)
        for value, chunk_count in self.portions.items():
            keys_by_bucket_count[1 << (chunk_count - 1).bit_length()].append(value)
        return coalesce(
            *(when(key.isin(values), n) for n, values in keys_by_bucket_count.items()),
            lit(1),
        )


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key fits in one task and rows with a hot or null key."""
    is_hot_or_null = col(key).isNull() | col(key).isin(
        list(HotKeys.find(rows, key).portions)
    )
    return rows.filter(~is_hot_or_null), rows.filter(is_hot_or_null)


def source_partition_salt(name: str) -> Column:
    """Build a `spread_by` salt for file input. It includes the source partition ID to spread duplicate rows."""
    return F.hash(name, spark_partition_id())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: Column | str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table with one row per key, salting the keys that are hot in `rows`.

    `spread_by` is a column that varies within each key. Null keys never match and are always salted.
    Spark's adaptive skew join is no substitute: it doesn't apply when `lookup` is an aggregate on the
    join key, or in a stateful stream. Spark still broadcasts a small `lookup`.
    """
    hot = hot or HotKeys.find(rows, key)
    num_buckets = hot.ways(col(key))
    salt_modulus = when(col(key).isNull(), get_chunk_count(rows)).otherwise(num_buckets)
    salted = rows.withColumn(_SALT, pmod(F.hash(spread_by), salt_modulus))
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)

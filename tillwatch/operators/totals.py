"""Helpers for unioning tables, merging summaries and computing table checksums."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the columns of all summaries into one row per `by` key. Each must have at most one row per key.

    Equivalent to a null-safe full outer join, implemented as a single aggregation.
    """
    unioned = union_by_name(summaries)
    return unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in by)
    )


def content_digest(df: DataFrame) -> str:
    """Return a checksum of the DataFrame's contents that is independent of row order."""
    # Hashing only the columns would not detect a value moving to an adjacent null column.
    row_hash = xxhash64(struct("*").cast("string"), "*").cast("decimal(38,0)")
    return "{}:{}".format(*df.agg(count("*"), F.sum(row_hash)).first())

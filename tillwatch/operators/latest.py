"""Deduplication to the latest record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(df: DataFrame, key: str, by: Column | str) -> DataFrame:
    """Return the row with the maximum `by` value for each key.

    Uses an aggregate rather than a window: partial aggregation keeps one row per key in each task before
    the shuffle, so even a key with a billion rows sends its reducer only one row per task.
    """
    value_columns = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(max_by(struct(*value_columns), by).alias("_newest"))
    return latest.select(key, "_newest.*")

"""Scoped caching for DataFrames that feed multiple outputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is preserved, so executor loss only triggers recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

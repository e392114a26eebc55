"""Skew-resistant ordered windows that split hot keys across tasks.

A standard window sorts all rows of a key in one task, and a shop's guest account can hold a third of
all checkouts. `SlicedTable` range-partitions each hot key into consecutive slices of about one chunk
(see `skew`), evaluates the window within each slice, and combines the results using one summary row per
slice. Boundaries are sampled from the data rather than fixed by date, and may fall between rows with the
same timestamp, so a one-second burst is split as evenly as a year of steady traffic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from tillwatch.functions.literals import struct_array
from tillwatch.operators.skew import SAMPLES_PER_PORTION, balance_sample

SLICE_COLUMN = "_slice"

# Window frames, as arguments of `rowsBetween`.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def running_sum(value: Column) -> WindowAggregate:
    """Define a per-key sum over the current row and all preceding rows."""
    return WindowAggregate(value, F.sum, _null_safe_add, RUNNING_FRAME)


def preceding_max(value: Column) -> WindowAggregate:
    """Define a per-key maximum over preceding rows. Equivalent to `lag` if the value is non-decreasing."""
    return WindowAggregate(value, F.max, greatest, PRECEDING_FRAME)


def overall_min(value: Column) -> WindowAggregate:
    """Define a minimum over all rows of a key."""
    return WindowAggregate(value, F.min, least, UNBOUNDED_FRAME)


def overall_max(value: Column) -> WindowAggregate:
    """Define a maximum over all rows of a key."""
    return WindowAggregate(value, F.max, greatest, UNBOUNDED_FRAME)


@dataclass(frozen=True)
class SlicedTable:
    """A table whose SLICE_COLUMN is non-decreasing in each key's sort order. `is_cut` is true for hot keys."""

    rows: DataFrame
    key: str
    order: Sequence[str]
    is_cut: Column

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        *,
        distinct: bool = False,
        row_count: int | None = None,
    ) -> SlicedTable:
        """Slice hot keys by ascending `order`, which must break all ties. Key and order columns must be non-null.

        With `distinct`, exact duplicates are dropped. This normally needs no extra shuffle, since the
        window's sort makes them adjacent. Duplicates cannot be split across slices, however, so if the sample
        shows enough of them to overload a slice, they are deduplicated by an aggregate first.
        """
        columns = [key, *order]
        sample = sorted(tuple(row) for row in balance_sample(rows, columns, row_count))
        key_groups = (list(group) for _, group in groupby(sample, itemgetter(0)))
        bounds = sorted(
            {
                bound
                for group in key_groups
                for bound in group[SAMPLES_PER_PORTION::SAMPLES_PER_PORTION]
            }
        )
        is_hot = (
            col(key).isin(sorted({bound[0] for bound in bounds}))
            if bounds
            else lit(False)
        )

        dedupe_first = (
            distinct and max(Counter(sample).values(), default=0) > SAMPLES_PER_PORTION
        )
        sliced = cls(
            _with_slice(
                rows.distinct() if dedupe_first else rows, columns, bounds, is_hot
            ),
            key,
            order,
            is_hot,
        )
        return (
            sliced._without_adjacent_copies()
            if distinct and not dedupe_first
            else sliced
        )

    def window(self) -> WindowSpec:
        """Return the ordered window partitioned by key and slice."""
        return Window.partitionBy(self.key, SLICE_COLUMN).orderBy(*self.order)

    def measure(self, **aggregates: WindowAggregate) -> DataFrame:
        """Add a column per aggregate, with the same result as a window over the whole key."""
        slice_window = self.window()
        key_window = Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
        within_slice, cross_slice, combined = {}, {}, {}
        for name, spec in aggregates.items():
            partial_agg = spec.aggregate(spec.value)
            cross_slice_window = key_window.rowsBetween(
                *(UNBOUNDED_FRAME if spec.frame == UNBOUNDED_FRAME else PRECEDING_FRAME)
            )
            within_slice[name] = partial_agg.over(slice_window.rowsBetween(*spec.frame))
            cross_slice[f"_carried_{name}"] = spec.aggregate(partial_agg).over(
                cross_slice_window
            )
            combined[name] = spec.combine(col(name), col(f"_carried_{name}"))
        summaries = (
            self.rows.filter(self.is_cut)
            .groupBy(self.key, SLICE_COLUMN)
            .agg(*(column.alias(name) for name, column in cross_slice.items()))
        )
        # Safe to broadcast: there are at most two summaries per boundary, and the sample size caps the boundaries.
        return (
            self.rows.withColumns(within_slice)
            .join(broadcast(summaries), [self.key, SLICE_COLUMN], "left")
            .withColumns(combined)
            .drop(SLICE_COLUMN, *cross_slice)
        )

    def _without_adjacent_copies(self) -> SlicedTable:
        sort_key = struct(*self.order)
        flagged = self.rows.withColumn(
            "_is_copy", sort_key.eqNullSafe(lag(sort_key).over(self.window()))
        )
        return replace(self, rows=flagged.filter(~col("_is_copy")).drop("_is_copy"))


def _with_slice(
    rows: DataFrame, columns: Sequence[str], bounds: Sequence[tuple], is_hot: Column
) -> DataFrame:
    """Add SLICE_COLUMN: the number of sorted `bounds` at or before the row for hot keys, and 0 otherwise.

    Uses a binary search with one projection per level, each adding one bit to the slice ID. Unlike a
    higher-order function it supports codegen, and unlike a CASE it doesn't grow with the number of boundaries.
    """
    schema = rows.select(*columns).schema
    sort_key = struct(*columns)
    slice_id = col(SLICE_COLUMN)
    rows = rows.withColumn(SLICE_COLUMN, lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        midpoints = struct_array(bounds[2**level - 1 :: 2 ** (level + 1)], schema)
        in_upper_half = is_hot & (get(midpoints, slice_id) <= sort_key)
        rows = rows.withColumn(
            SLICE_COLUMN, 2 * slice_id + when(in_upper_half, 1).otherwise(0)
        )
    return rows

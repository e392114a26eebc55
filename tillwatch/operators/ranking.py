"""Global ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exists,
    inline,
    lit,
    row_number,
    struct,
)

from tillwatch.operators.slices import (
    SLICE_COLUMN,
    RUNNING_FRAME,
    SlicedTable,
    running_sum,
)
from tillwatch.sources.folders import materialize_counted


def top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top `n` rows with their 1-based rank in `place`.

    Each task emits only its local top `n`, and the ranking window processes just `n` rows.
    """
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def with_running_sums(
    df: DataFrame, order: Sequence[Column], **values: Column
) -> DataFrame:
    """Add a running sum of each value in ascending `order`, which must have no nulls or ties.

    The whole table is treated as one hot key and split into range slices that are summed in parallel.
    """
    sort_keys = {f"_order_{index}": column for index, column in enumerate(order)}
    materialized, row_count = materialize_counted(
        df.withColumns({"_everything": lit(0), **sort_keys})
    )
    sliced = SlicedTable.cut(
        materialized, "_everything", list(sort_keys), row_count=row_count
    )
    sums = {name: running_sum(value) for name, value in values.items()}
    return sliced.measure(**sums).drop("_everything", *sort_keys)


def with_ntiles(
    df: DataFrame,
    num_tiles: int,
    id_column: str,
    rankings: Mapping[str, Column],
    stored_count: int | None = None,
) -> DataFrame:
    """Add a column per ranking, equal to `ntile(num_tiles) OVER (ORDER BY value DESC NULLS LAST, id)`.

    Values must be integers or decimals with a scale of at most six. The table is neither sorted nor shuffled:
    each row is compared with the tile boundaries, which are the sort keys of each tile's first row.
    The input is read several times, so it is materialized first; if it already is, pass its row count as `stored_count`.
    """
    materialized, row_count = (
        materialize_counted(df) if stored_count is None else (df, stored_count)
    )
    sort_keys = {name: _sort_key(value, id_column) for name, value in rankings.items()}
    entries = array(
        *(
            struct(lit(name).alias("ranking"), key.alias("key"))
            for name, key in sort_keys.items()
        )
    )
    all_keys = materialized.select(inline(entries)).select("ranking", "key.*")
    key_schema = all_keys.drop("ranking").schema

    tile_size, remainder = divmod(row_count, num_tiles)
    boundary_ranks = [
        tile * tile_size + min(tile, remainder) + 1 for tile in range(1, num_tiles)
    ]
    sliced = SlicedTable.cut(
        all_keys, "ranking", key_schema.names, row_count=row_count * len(rankings)
    )

    tile_numbers = dict.fromkeys(rankings, lit(1))
    for boundary in _get_rows_at_ranks(sliced, boundary_ranks):
        lower_bound = struct(*(lit(boundary[name]) for name in key_schema.names)).cast(
            key_schema
        )
        tile_numbers[boundary.ranking] += (
            sort_keys[boundary.ranking] >= lower_bound
        ).cast("int")
    return materialized.withColumns(tile_numbers)


def _get_rows_at_ranks(sliced: SlicedTable, ranks: Sequence[int]) -> list[Row]:
    """Collect the rows at `ranks` in each ranking. Counts all slices but sorts only those containing a requested rank."""
    running_window = (
        Window.partitionBy(sliced.key).orderBy(SLICE_COLUMN).rowsBetween(*RUNNING_FRAME)
    )
    first_rank = col("first_place")
    last_rank = col("last_place")
    matching_slices = (
        sliced.rows.groupBy(sliced.key, SLICE_COLUMN)
        .count()
        .withColumn("last_place", F.sum("count").over(running_window))
        .withColumn("first_place", last_rank - col("count") + 1)
        .filter(
            exists(lit(list(ranks)), lambda rank: rank.between(first_rank, last_rank))
        )
    )
    # The broadcast and the collect are each bounded by one row per ranking and requested rank.
    return (
        sliced.rows.join(broadcast(matching_slices), [sliced.key, SLICE_COLUMN])
        .withColumn("place", first_rank - 1 + row_number().over(sliced.window()))
        .filter(col("place").isin(list(ranks)))
        .collect()
    )


def _sort_key(value: Column, id_column: str) -> Column:
    """Build a null-free struct whose ascending order matches `value DESC NULLS LAST, id`."""
    negated = -coalesce(value, lit(0)).cast("decimal(30,6)")
    return struct(
        value.isNull().alias("missing"),
        negated.alias("negated"),
        col(id_column).alias("id"),
    )

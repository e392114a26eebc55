"""Partition documents into shards of nearly equal byte size, using a k-d tree to co-locate similar metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    isnan,
    least,
    left,
    length,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    rpad,
    startswith,
    struct,
    substring,
    timestamp_diff,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillwatch.llm.frames import with_document_key, unpack_columns, shuffle_partitions
from tillwatch.sources.folders import Scratch

# Every collected or broadcast table has one row per node of a single tree level, so this limits their size.
MAX_SHARDS = 1 << 20
_COORDINATE_DIGITS = 12
# Hex digits consumed per pass of the median search, giving at most 4,096 bins per node.
_DIGITS_PER_PASS = 3


@dataclass(frozen=True)
class ShardTree:
    """A k-d tree. Each node is identified by its first `shard`; rows with a key at or above its `cut` go to `upper`."""

    dimensions: tuple[str, ...]
    extents: tuple[tuple[float, float], ...]
    shards: int
    levels: tuple[list[dict], ...] = ()


def build_tree(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> ShardTree:
    """Split the documents until each leaf has about `target_bytes`, or until there are `shards` leaves.

    A document's weight is its UTF-8 byte length plus one. Each node is split at the exact weighted median (or the
    matching quantile for an odd leaf count) of its widest dimension, relative to the range of the whole corpus.
    Dimensions can be numeric, temporal or strings (compared by their first six bytes); null and NaN sort first.
    Ties are broken by text hash and then by id, so a heavily skewed value is still split evenly, and documents
    with identical text and metadata are separated only when a split falls between them.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or shards"
        )
    with Scratch(docs.sparkSession) as scratch:
        points = scratch.table(_build_points(docs, dimensions).drop("row", "text"))
        extent_aggs = [
            struct(F.min(value), F.max(value))
            for value in _array_elements("values", dimensions)
        ]
        total_bytes, *extents = points.agg(F.sum("size"), *extent_aggs).first()
        num_shards = (
            max(1, -(-(total_bytes or 0) // target_bytes)) if shards is None else shards
        )
        if not 1 <= num_shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must be between 1 and {MAX_SHARDS}, not {num_shards}"
            )
        tree = ShardTree(
            tuple(dimensions),
            tuple((low or 0.0, high or 0.0) for low, high in extents),
            num_shards,
        )
        leaf_counts = {0: num_shards}
        while level := _compute_level_splits(
            _assign_points_to_shards(points, tree), dimensions, leaf_counts
        ):
            tree = replace(tree, levels=(*tree.levels, level))
            for node in level:
                lower_leaves = node["upper"] - node["shard"]
                leaf_counts |= {
                    node["shard"]: lower_leaves,
                    node["upper"]: leaf_counts[node["shard"]] - lower_leaves,
                }
    return tree


def assign(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add `size`, `shard` and `slot`, a contiguous zero-based row index within the shard in pseudorandom order.

    A null text has size 1. Duplicate rows share a shard but get distinct slots. A shard may be empty if there are
    few documents or one exceeds the shard size. Slots are computed per hash bucket (`lane`) to avoid sorting a
    whole shard in one task.
    """
    num_lanes = max(1, 16 * shuffle_partitions(docs) // tree.shards)
    assigned = _assign_points_to_shards(
        _build_points(docs, tree.dimensions), tree
    ).withColumn("lane", pmod(xxhash64("tie"), lit(num_lanes)))
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets = (
        assigned.groupBy("shard", "lane").count().withColumn("offset", lane_offset)
    )
    slot = (
        col("offset")
        + row_number().over(Window.partitionBy("shard", "lane").orderBy("tie"))
        - 1
    )
    return unpack_columns(
        assigned.join(offsets, ["shard", "lane"]),
        docs,
        size=col("size"),
        shard=col("shard"),
        slot=slot,
    )


def write_shards(assigned: DataFrame, tree: ShardTree, path: str) -> None:
    """Write the result of `assign` to a new directory, with one Parquet file per shard, sorted by slot."""
    ordered = assigned.repartitionById(tree.shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_points(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    values = [
        _to_numeric(col("row").getField(name), docs.schema[name].dataType)
        for name in dimensions
    ]
    return with_document_key(docs).select(
        "row",
        "text",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        array(*values).alias("values"),
        concat(
            _to_padded_hex(xxhash64("text"), 16), _to_padded_hex(col("id"), 16)
        ).alias("tie"),
    )


def _to_numeric(value: Column, data_type) -> Column:
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return timestamp_diff("second", lit("1970-01-01").cast(data_type), value).cast(
            "double"
        )
    if isinstance(data_type, (NumericType, BooleanType)):
        number = value.cast("double")
        return when(
            ~isnan(number) & number.isNotNull(),
            greatest(least(number, lit(1e300)), lit(-1e300)),
        )
    prefix_hex = F.hex(
        substring(value.cast("string").cast("binary"), 1, _COORDINATE_DIGITS // 2)
    )
    return conv(rpad(prefix_hex, _COORDINATE_DIGITS, "0"), 16, 10).cast("double")


def _to_padded_hex(number: Column, digits: int) -> Column:
    return lpad(F.hex(number), digits, "0")


def _array_elements(array_col: str, dimensions: Sequence[str]) -> list[Column]:
    return [col(array_col)[index] for index in range(len(dimensions))]


def _key() -> Column:
    """Build a string sort key from a point's coordinate along its node's split `dimension` and its tiebreaker."""
    return concat(
        _to_padded_hex(col("coordinates")[col("dimension")], _COORDINATE_DIGITS), "tie"
    )


def _assign_points_to_shards(points: DataFrame, tree: ShardTree) -> DataFrame:
    """Add min-max scaled `coordinates` and the `shard` of the leaf that contains each point."""
    normalized_values = (
        least(greatest((value - low) / (high - low or 1.0), lit(0.0)), lit(1.0))
        for value, (low, high) in zip(
            _array_elements("values", tree.dimensions), tree.extents
        )
    )
    coordinates = array(
        *(
            (fraction * (16**_COORDINATE_DIGITS - 1)).cast("long")
            for fraction in normalized_values
        )
    )
    assigned = points.withColumns({"coordinates": coordinates, "shard": lit(0)})
    for level in tree.levels:
        child_shard = (
            when(_key() >= col("cut"), col("upper")).otherwise(col("shard")).cast("int")
        )
        assigned = (
            _join_nodes(assigned, level, "left")
            .withColumn("shard", child_shard)
            .select(assigned.columns)
        )
    return assigned


def _join_nodes(points: DataFrame, nodes: list[dict], how: str = "inner") -> DataFrame:
    """Add each node's fields to its points. A single node, such as the root, uses literals to avoid a join."""
    if len(nodes) > 1:
        return points.join(
            broadcast(points.sparkSession.createDataFrame(pa.Table.from_pylist(nodes))),
            "shard",
            how,
        )
    fields = dict(nodes[0])
    is_in_node = col("shard") == fields.pop("shard")
    with_fields = points.withColumns(
        {name: when(is_in_node, value) for name, value in fields.items()}
    )
    return with_fields.filter(is_in_node) if how == "inner" else with_fields


def _compute_level_splits(
    points: DataFrame, dimensions: Sequence[str], leaf_counts: dict[int, int]
) -> list[dict]:
    """Compute a split for each non-empty node that is allocated more than one leaf."""
    internal_nodes = [
        {"shard": shard} for shard, count in leaf_counts.items() if count > 1
    ]
    if not internal_nodes:
        return []
    spans = array(
        *(
            F.max(value) - F.min(value)
            for value in _array_elements("coordinates", dimensions)
        )
    )
    searches = [
        {
            "shard": shard,
            "dimension": widths.index(max(widths)),
            "wanted": size * (leaf_counts[shard] // 2) // leaf_counts[shard],
        }
        for shard, size, widths in _join_nodes(points, internal_nodes)
        .groupBy("shard")
        .agg(F.sum("size"), spans)
        .collect()
    ]
    return [
        split | {"upper": split["shard"] + leaf_counts[split["shard"]] // 2}
        for split in _find_weighted_split_keys(points, searches)
    ]


def _find_weighted_split_keys(points: DataFrame, searches: list[dict]) -> list[dict]:
    """Find each node's split key such that the total bytes below it are as close as possible to `wanted`.

    Runs radix selection on all nodes at once: each pass sums bytes by the next key digits and keeps the bin containing
    the target offset, until one key remains. The points are never sorted, and each pass collects one row per node.
    """
    splits, searches = [], [search | {"prefix": ""} for search in searches]
    while searches:
        keyed = (
            _join_nodes(points, searches)
            .withColumn("key", _key())
            .filter(startswith("key", "prefix"))
        )
        bins = keyed.groupBy(
            "shard",
            "dimension",
            "wanted",
            left("key", length("prefix") + _DIGITS_PER_PASS),
        ).agg(
            F.sum("size").alias("size"),
            F.min("key").alias("first"),
            F.max("key").alias("last"),
        )
        preceding_bytes = F.sum("size").over(
            Window.partitionBy("shard").orderBy("first")
        ) - col("size")
        target_bins = bins.withColumn("wanted", col("wanted") - preceding_bytes).filter(
            "wanted >= 0 AND wanted < size"
        )
        searches = []
        for row in target_bins.collect():
            node = {"shard": row.shard, "dimension": row.dimension}
            if row.first == row.last:
                splits.append(
                    node | {"cut": row.first + "0" * (2 * row.wanted > row.size)}
                )
            else:
                searches.append(
                    node
                    | {
                        "wanted": row.wanted,
                        "prefix": commonprefix([row.first, row.last]),
                    }
                )
    return splits

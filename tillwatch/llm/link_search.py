"""Find connected components of similar sets without enumerating every pair in each LSH bucket.

A node is a distinct set of shingles. Nodes whose sketches match on a band share a bucket. Candidate pairs are
filtered by a likelihood test on their sketches, then verified against their full sets. There are two passes:

1. Compare each node only with its pivots, the most central nodes of its buckets. This connects most of a group
   of near duplicates in linear time.
2. Compare the stray nodes, those still outside a bucket's largest component, with all other nodes in the bucket.
   Nodes with too many unique shingles to reach the similarity threshold are pruned.

Both passes process tiles, each a pair of size-bounded blocks of nodes, regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.money import decimal_literal
from tillwatch.llm import shingles
from tillwatch.llm.arrays import runs
from tillwatch.llm.frames import DOCUMENT_KEY, let, shuffle_partitions
from tillwatch.llm.shingles import SimilarityConfig
from tillwatch.operators.graph import connected_components_from_edges
from tillwatch.operators.skew import HotKeys, salted_join
from tillwatch.sources.folders import Scratch

# Approximate upper limits on the number of nodes and shingles per block.
BLOCK_NODES = 256
BLOCK_SHINGLES = 1 << 20


class LinkSearch:
    """Similarity search over `nodes`, each with a `node` ID, set `size`, `registers` and `first` document in `docs`."""

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        block_nodes: int,
        scratch: Scratch,
    ):
        self.similarity = similarity
        self.block_nodes = block_nodes
        self.scratch = scratch
        # These tables contain only nodes that share a bucket with at least one other node.
        self.entries, self.crowded = _build_bucket_entries(nodes, similarity, scratch)
        self.stars = scratch.table(
            _select_pivots(self.entries, self.crowded).join(nodes, "node")
        )
        self.sets = scratch.table(_recompute_shingles(docs, self.stars, similarity))
        self.sketches = scratch.table(
            _with_shared_shingle_counts(
                _assign_blocks(self.stars, block_nodes), self.sets
            )
        )

    def components(self) -> DataFrame:
        """Return a component `label` for each `node`. Two nodes share a label only if they are connected."""
        labels = self.stars.select("node", col("node").alias("label"))
        labels = self._relabelled(labels, self._pivot_tiles())
        return self._relabelled(labels, self._stray_tiles(labels))

    def _pivot_tiles(self) -> DataFrame:
        """Build tiles that pair each pivot (the query side, flagged by `asks`) with each block of its nodes."""
        pivot_pairs = self.stars.select(
            "node", explode("pivots.node").alias("pivot")
        ).where("node != pivot")
        tiled = pivot_pairs.join(self.sketches, "node").withColumn(
            "tile", xxhash64("pivot", "block")
        )
        assignments = tiled.selectExpr(
            "tile", "stack(2, pivot, true, node, false) AS (node, asks)"
        ).distinct()
        return assignments.withColumns({"band": lit(0), "is_stray": lit(False)})

    def _stray_tiles(self, labels: DataFrame) -> DataFrame:
        """For each multi-component bucket, build tiles pairing each block of stray nodes with each block of all nodes."""
        # Prune a node from a bucket if it cannot reach the threshold even against the bucket's smallest set.
        min_union_size = col("size") + greatest("smallest", "common") - col("common")
        can_match = col("common") >= min_union_size * decimal_literal(
            self.similarity.threshold
        )
        node_stats = labels.join(self.sketches["node", "common"], "node")
        labelled = self.scratch.table(
            self.entries.join(node_stats, "node").where(can_match)
        )
        component_sizes = labelled.groupBy("bucket", "label").count()
        bucket_stats = component_sizes.groupBy("bucket").agg(
            F.max(struct("count", "label"))["label"].alias("main"),
            F.sum("count").alias("nodes"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        unresolved = salted_join(
            labelled,
            bucket_stats.where("strays > 0"),
            "bucket",
            spread_by="node",
            how="inner",
            hot=self.crowded,
        )
        num_rows, num_columns = (
            ceil(col(count_col) / self.block_nodes) for count_col in ("strays", "nodes")
        )
        row, column = (
            pmod(xxhash64("node"), count) for count in (num_rows, num_columns)
        )

        def assign_tiles(
            count: Column, tile_id: Callable[[Column], Column], is_query: bool
        ) -> Column:
            indices = sequence(lit(0), count - 1)
            return transform(
                indices,
                lambda index: struct(
                    tile_id(index).alias("tile"), lit(is_query).alias("asks")
                ),
            )

        query_tiles = assign_tiles(
            num_columns, lambda index: xxhash64("bucket", row, index), True
        )
        candidate_tiles = assign_tiles(
            num_rows, lambda index: xxhash64("bucket", index, column), False
        )
        is_stray = col("label") != col("main")
        assignments = when(is_stray, concat(query_tiles, candidate_tiles)).otherwise(
            candidate_tiles
        )
        return unresolved.select(
            "node", "band", is_stray.alias("is_stray"), inline(assignments)
        )

    def _relabelled(self, labels: DataFrame, tiles: DataFrame) -> DataFrame:
        """Screen and verify the candidate pairs in `tiles`, then merge the labels of newly connected components."""
        tile_sketches = tiles.join(self.sketches.join(labels, "node"), "node")
        screened = self._each_tile(
            tile_sketches, shingles.screen, "tile bigint, pairs array<bigint>"
        )
        pairs = self.scratch.table(
            screened.groupBy("tile").agg(flatten(collect_list("pairs")).alias("pairs"))
        )
        pair_nodes = pairs.select(
            "tile", explode(array_distinct("pairs")).alias("node")
        )
        verify_input = pair_nodes.join(
            self.sets.join(labels, "node"), "node"
        ).unionByName(pairs, allowMissingColumns=True)
        edges = self._each_tile(
            verify_input, shingles.verify, "left bigint, right bigint"
        )
        merged = salted_join(
            labels,
            connected_components_from_edges(edges).toDF("label", "component"),
            "label",
            spread_by="node",
        )
        return self.scratch.table(
            merged.select("node", coalesce("component", "label").alias("label"))
        )

    def _each_tile(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Stream the tiles through `func`. Most tiles are tiny, so the overhead of a grouped UDF would dominate."""
        similarity = self.similarity
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(start, 256)
                for batch in batches
                for start in range(0, len(batch), 256)
            )
            tiles = groupby(
                (row for chunk in chunks for row in chunk.to_pylist()),
                itemgetter("tile"),
            )
            results = (
                result for _, tile in tiles for result in func(list(tile), similarity)
            )
            while output_rows := list(islice(results, 1024)):
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

        return (
            df.repartition(shuffle_partitions(df), "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(process_partition, schema)
        )


def _build_bucket_entries(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, HotKeys]:
    """Return a row per node and shared `bucket` (with `band`, node count `company`, `smallest` set size) and the hot keys."""
    band_bytes = 2 * similarity.rows
    bucket_keys = (
        xxhash64(lit(b), substring("registers", b * band_bytes + 1, band_bytes))
        for b in range(similarity.bands)
    )
    banded = nodes.select(
        "node", "size", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("company"), F.min("size").alias("smallest")
    )
    shared_buckets = scratch.table(buckets.where("company > 1"))
    hot_keys = HotKeys.counted(shared_buckets, "bucket", "company")
    return (
        scratch.table(
            salted_join(
                banded,
                shared_buckets,
                "bucket",
                spread_by="node",
                how="inner",
                hot=hot_keys,
            )
        ),
        hot_keys,
    )


def _select_pivots(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each node's `pivots`. A bucket's pivot is its node with the largest total bucket size across all bands."""
    ranks = entries.groupBy("node").agg(
        struct(F.sum("company").alias("company"), "node").alias("rank")
    )
    pivots = (
        entries.join(ranks, "node").groupBy("bucket").agg(F.max("rank").alias("pivot"))
    )
    with_pivots = salted_join(entries, pivots, "bucket", spread_by="node", hot=hot_keys)
    return with_pivots.groupBy("node").agg(collect_set("pivot").alias("pivots"))


def _recompute_shingles(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute each node's `shingles` from its first document, to avoid storing them for the whole corpus."""

    @arrow_udf("binary")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            shingles.serialize_shingle_sets(texts[chunk], similarity)
            for texts in batches
            for chunk in runs(texts)
        )

    texts = docs.join(nodes.select("node", "first.*"), DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    return texts.select("node", shingles_udf("text").alias("shingles"))


def _assign_blocks(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Group nodes with the same top-ranked pivot into a few `block`s, so each set is shuffled to few tiles."""
    with_top_pivot = nodes.select(
        "node", "size", "registers", array_max("pivots")["node"].alias("home")
    )
    num_blocks = ceil(
        greatest(F.count("*") / block_nodes, F.sum("size") / BLOCK_SHINGLES)
    )
    with_counts = salted_join(
        with_top_pivot,
        with_top_pivot.groupBy("home").agg(num_blocks.alias("blocks")),
        "home",
        spread_by="node",
    )
    block = xxhash64("home", pmod(xxhash64("node"), col("blocks")))
    return with_counts.select("node", "size", "registers", block.alias("block"))


def _with_shared_shingle_counts(
    sketches: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Add `common`, the number of each node's shingles that also occur in another of these nodes.

    This is a guaranteed upper bound on the intersection of two nodes. It prunes pages that share only a template
    and variants that differ too much, regardless of how many there are.
    """
    by_shingle = shingle_sets.select(
        "node", explode(let(col("shingles"), _unpack_shingles)).alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).where("holders = 1")
    with_counts = sketches.join(unique_shingles.groupBy("node").count(), "node", "left")
    return with_counts.withColumn("common", col("size") - zeroifnull("count")).drop(
        "count"
    )


def _unpack_shingles(packed: Column) -> Column:
    offsets = sequence(lit(1), length(packed), lit(8))
    return transform(offsets, lambda offset: xxhash64(substring(packed, offset, 8)))

"""Graph algorithms over members linked by a shared value, such as a device.

The `memberships` input has an integer `member` column and a `shared` column, both non-null.
Member pairs are never enumerated, so a value shared by a million members costs only a million rows.
Each iteration is checkpointed to shared storage to truncate query plans and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillwatch.operators.skew import HotKeys, salted_join
from tillwatch.operators.totals import union_by_name
from tillwatch.sources.folders import Scratch, materialize

_ARC_TYPE = "struct<node: string, target: string, length: bigint>"


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return `member` and `component` for each member with a neighbour. A component's ID is one of its member IDs."""
    with Scratch(memberships.sparkSession) as scratch:
        edges, groups, hot_keys = _group_memberships(memberships, scratch)
        star_edges = salted_join(
            edges, groups, "shared", spread_by="member", how="inner", hot=hot_keys
        )
        return connected_components_from_edges(star_edges.select("member", "least"))


def connected_components_from_edges(edge_list: DataFrame) -> DataFrame:
    """Compute `connected_components` from a two-column edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the node with
    the smallest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration,
    so a chain of n members takes about log n iterations, regardless of ID order.
    """
    with Scratch(edge_list.sparkSession) as scratch:
        edges, edge_count = scratch.counted(
            _symmetrize_edges(edge_list.toDF("node", "neighbour"))
        )
        contractions: list[tuple[DataFrame, HotKeys]] = []
        while edge_count:
            node_hash, neighbour_hash = (
                xxhash64(lit(len(contractions)), name) for name in ("node", "neighbour")
            )
            target = when(node_hash < F.min(neighbour_hash), col("node")).otherwise(
                min_by("neighbour", neighbour_hash)
            )
            targets = scratch.table(
                edges.groupBy("node").agg(
                    target.alias("target"), count("*").alias("degree")
                )
            )
            contractions.append(
                (
                    targets.drop("degree"),
                    HotKeys.counted(targets, "node", "degree", edge_count),
                )
            )
            edges, edge_count = scratch.counted(
                _contract_edges(edges, *contractions[-1])
            )

        # Only a node's neighbours merge into it, so an iteration's high-degree nodes are also its hot `target` keys.
        labels = (contractions.pop()[0] if contractions else edges).toDF(
            "target", "component"
        )
        for mapping, hubs in reversed(contractions):
            labelled = salted_join(
                mapping, labels, "target", spread_by="node", hot=hubs
            )
            labels = labelled.select("node", coalesce("component", "target")).toDF(
                "target", "component"
            )
        return materialize(labels.toDF("member", "component"))


def _group_memberships(
    memberships: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Return distinct memberships, the size and min/max member of each multi-member group, and the hot keys."""
    edges, edge_count = scratch.counted(
        memberships.select("member", "shared").distinct()
    )
    bounds = F.min("member").alias("least"), F.max("member").alias("most")
    groups = scratch.table(
        edges.groupBy("shared")
        .agg(count("*").alias("members"), *bounds)
        .filter("members > 1")
    )
    return edges, groups, HotKeys.counted(groups, "shared", "members", edge_count)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return non_loop_edges.select(
        inline(array(struct("node", "neighbour"), reverse_edge))
    ).distinct()


def _contract_edges(edges: DataFrame, mapping: DataFrame, hubs: HotKeys) -> DataFrame:
    # Edges are symmetric, so both endpoint columns have the same hot keys.
    with_start = salted_join(
        edges,
        mapping.toDF("node", "start"),
        "node",
        spread_by="neighbour",
        how="inner",
        hot=hubs,
    )
    remapped = salted_join(
        with_start,
        mapping.toDF("neighbour", "end"),
        "neighbour",
        spread_by="node",
        how="inner",
        hot=hubs,
    )
    return (
        remapped.filter(col("start") != col("end"))
        .select("start", "end")
        .toDF("node", "neighbour")
        .distinct()
    )


def find_nearest_seeds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable `member`, its nearest `seed` (lowest ID on ties) and `hops`. `seeds` must be distinct.

    Runs a multi-source shortest-path search with no hop limit: in each iteration, nodes whose label improved
    propagate it along their arcs. Arcs are pruned once their source is settled, so later iterations are cheaper.
    Path doubling adds shortcuts along chains of degree-2 nodes, so a chain of n edges takes about 2 log n
    iterations. Each shortcut represents a real path, so the result is exact.
    """
    with Scratch(memberships.sparkSession) as scratch:
        arcs, arc_count = scratch.counted(
            _build_arcs(*_group_memberships(memberships, scratch))
        )
        degrees = scratch.table(arcs.groupBy("node").count())
        hubs = HotKeys.counted(degrees, "node", "count", arc_count)
        chain_arcs = salted_join(
            arcs,
            degrees.filter("count = 2"),
            "node",
            spread_by="target",
            how="left_semi",
            hot=hubs,
        )
        paths, path_count = (
            chain_arcs.selectExpr("*", "target AS second", "node AS last_but_one"),
            arc_count,
        )

        seed_labels = seeds.selectExpr(
            "string(member) AS node",
            "0L AS distance",
            "member AS seed",
            "true AS is_new",
        )
        labels = scratch.table(seed_labels)
        while (
            frontier := labels.filter("is_new").agg(F.min("distance")).first()[0]
        ) is not None:
            labels, arcs = _relaxed(labels, arcs, frontier, hubs, scratch)
            if path_count:
                # Only a path that loops around a cycle can exceed the total arc count.
                paths, path_count = scratch.counted(
                    _double_paths(paths, hubs).filter(col("length") <= arc_count)
                )
                arcs = union_by_name([arcs, paths.select(arcs.columns)])
        members = labels.filter("distance % 2 = 0")
        return materialize(
            members.selectExpr(
                "bigint(node) AS member", "int(distance DIV 2) AS hops", "seed"
            )
        )


def _build_arcs(
    memberships: DataFrame, groups: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build arcs between `node` and `target` in both directions, with `length` measured in half hops.

    Groups of two members are connected directly. Larger groups are connected through an intermediate hub node.
    """

    def make_arc_pair(src: Column, dst: Column, length: int) -> Column:
        arcs = (
            struct(*endpoints, lit(length)).cast(_ARC_TYPE)
            for endpoints in ((src, dst), (dst, src))
        )
        return inline(array(*arcs))

    pairs = groups.filter("members = 2").select("least", "most").distinct()
    spokes = salted_join(
        memberships,
        groups.filter("members > 2"),
        "shared",
        spread_by="member",
        how="left_semi",
        hot=hot_keys,
    )
    hub = concat(lit("#"), col("shared").cast("string"))
    return union_by_name(
        [
            pairs.select(make_arc_pair(pairs.least, pairs.most, 2)),
            spokes.select(make_arc_pair(spokes.member, hub, 1)),
        ]
    )


def _relaxed(
    labels: DataFrame, arcs: DataFrame, frontier: int, hubs: HotKeys, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Relax the arcs once and return the updated labels and remaining arcs. Labels up to `frontier` distance are final."""
    is_unsettled = coalesce(col("distance") > frontier, lit(True))
    active_arcs = scratch.table(
        salted_join(arcs, labels, "node", spread_by="target", hot=hubs).filter(
            is_unsettled | col("is_new")
        )
    )
    updates = active_arcs.filter("is_new").selectExpr(
        "target AS node", "distance + length AS distance", "seed", "is_new"
    )
    candidates = union_by_name([labels.withColumn("is_new", lit(False)), updates])
    best_labels = candidates.groupBy("node").agg(
        F.min(struct("distance", "seed", "is_new")).alias("best")
    )
    return scratch.table(best_labels.select("node", "best.*")), active_arcs.filter(
        is_unsettled
    ).select(arcs.columns)


def _double_paths(paths: DataFrame, hubs: HotKeys) -> DataFrame:
    """Extend each path with the path that starts at its target, without backtracking."""
    next_paths = paths.select(col("node").alias("target"), struct("*").alias("next"))
    joined = salted_join(
        paths, next_paths, "target", spread_by="node", how="inner", hot=hubs
    )
    return joined.filter("next.second != last_but_one").selectExpr(
        "node",
        "next.target",
        "length + next.length AS length",
        "second",
        "next.last_but_one",
    )

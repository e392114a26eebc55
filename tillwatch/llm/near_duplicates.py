"""Near-duplicate document detection using LSH banding over SetSketch registers.

Documents with identical shingle sets are collapsed into one node, `link_search` connects similar nodes, and each
document is mapped to the first document of its connected component.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillwatch.llm import shingles
from tillwatch.llm.arrays import runs
from tillwatch.llm.frames import (
    DOCUMENT_KEY,
    to_doc_id,
    with_document_key,
    unpack_columns,
    expand_struct,
)
from tillwatch.llm.link_search import BLOCK_NODES, LinkSearch
from tillwatch.llm.shingles import SimilarityConfig
from tillwatch.operators.skew import HotKeys, salted_join
from tillwatch.sources.folders import Scratch, materialize


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's minimum `doc_id`) and `kept` (true if that is this document).

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle width yields one
    shingle. A null text or one without words has no shingles and matches nothing, not even its exact duplicates.
    """
    labelled_docs = _with_components(docs, similarity, block_nodes)
    component = col("first.id")
    return unpack_columns(
        labelled_docs,
        docs,
        n_shingles=col("size"),
        component_id=to_doc_id(component),
        kept=component == labelled_docs.id,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first document of each near-duplicate group, deduplicating repeated rows."""
    labelled_docs = _with_components(docs, similarity, BLOCK_NODES)
    canonical_docs = labelled_docs.filter(col("first") == struct(*DOCUMENT_KEY))
    return unpack_columns(canonical_docs.dropDuplicates(DOCUMENT_KEY), docs)


def _with_components(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return the keyed documents with their shingle set `size` and the `first` document of their component."""

    @arrow_udf("size bigint, digest binary, registers binary")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            shingles.compute_signatures(texts[chunk], similarity)
            for texts in batches
            for chunk in runs(texts)
        )

    keyed_docs = with_document_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        signatures = expand_struct(keyed_docs, signature_udf("text")).drop(
            "text", "row"
        )
        members, member_count = scratch.counted(signatures.filter("size > 0"))
        distinct_sets = members.groupBy("digest", "size").agg(
            F.min(struct(*DOCUMENT_KEY)).alias("first"),
            first("registers").alias("registers"),
            count("*").alias("copies"),
        )
        # Node IDs are nondeterministic, but are read only from the materialized table and do not affect results.
        nodes = scratch.table(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        components = LinkSearch(
            keyed_docs, nodes, similarity, block_nodes, scratch
        ).components()

        labelled, labelled_count = scratch.counted(
            nodes["node", "first"].join(components, "node")
        )
        leaders = labelled.groupBy("label").agg(F.min("first").alias("leader"))
        with_leaders = salted_join(
            labelled,
            leaders,
            "label",
            spread_by="node",
            hot=HotKeys.find(labelled, "label", labelled_count),
        )
        canonical_keys = nodes.join(
            with_leaders["node", "leader"], "node", "left"
        ).select("digest", coalesce("leader", "first"))
        hot_digests = HotKeys.counted(nodes, "digest", "copies", member_count)
        assigned = salted_join(
            members,
            canonical_keys.toDF("digest", "first"),
            "digest",
            spread_by="id",
            hot=hot_digests,
        )
        doc_components = materialize(
            assigned.select(*DOCUMENT_KEY, "size", "first").distinct()
        )
    singleton_defaults = {
        "size": coalesce("size", lit(0)),
        "first": coalesce("first", struct(*DOCUMENT_KEY)),
    }
    return keyed_docs.join(doc_components, DOCUMENT_KEY, "left").withColumns(
        singleton_defaults
    )

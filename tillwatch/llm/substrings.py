"""Exact substring deduplication across a corpus, using a suffix tree built as independent subtrees.

As in ERA (Mansour et al., VLDB 2011), each prefix is extended word by word until it covers few enough
suffixes, and prefixes are packed into groups that fit in memory. A single shuffle co-locates each group's
leaves, and the deep nodes of its subtree identify the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    right,
    struct,
)

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    to_byte_strings,
    to_list_array,
    mix64,
    run_bounds,
    runs,
    segment_sums,
    text_bytes,
)
from tillwatch.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    unpack_columns,
    shuffle_partitions,
    expand_struct,
)
from tillwatch.llm.suffix_tree import POSITION_DTYPE, Anchors, Leaves, find_repeats
from tillwatch.llm.words import TokenizedTexts
from tillwatch.sources.folders import Scratch, materialize

# Leaves overlap, so their total size is roughly this multiple of the input text size.
_LEAF_BYTES_PER_BYTE = 3.3
# A prefix is hot if it covers more than one portion (an equal share) of the leaves. At most _MAX_PORTIONS
# prefixes of each length can therefore be hot, which bounds the list sent to every task.
_PORTIONS_PER_GROUP, _MAX_PORTIONS = 4, 1 << 20
_SAMPLE_BYTES_PER_CHUNK = 8_000
# Bytes of text a task converts to leaves before flushing them to the shuffle.
_FLUSH_BYTES = 4 << 20
# On a large corpus a block holds only a few leaves, which compress well only with a shared dictionary.
_DICTIONARY_BYTES = 1 << 16
_DICTIONARY_SNIPPETS = 4_000
_SNIPPET_CHARS = 400
_HEADER_DTYPE = np.dtype([("place", POSITION_DTYPE), ("text_bytes", "<u4")])
_SPAN_SCHEMA = "id bigint, variant bigint, start int, end int"


def remove_repeats(
    docs: DataFrame, window: int = 20, group_bytes: int = 8 << 20
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. The earlier occurrence may be in a
    previous document or in the same one. Adds `n_words` (before removal), `n_removed` and `removed_spans`, the
    maximal ranges of removed words as `start` and exclusive `end`. Remaining text keeps its whitespace, and null
    text stays null with zero words. `group_bytes` is the target size of a subtree's leaves and does not affect results.
    """
    if not 1 <= window <= 10_000:
        raise ValueError("window must be between 1 and 10,000 words")
    keyed_docs = with_document_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        spans = _find_duplicate_spans(
            keyed_docs.drop("row"),
            _build_shuffle_plan(
                keyed_docs.select("text"), window, group_bytes, scratch
            ),
        )
        spans_by_doc = materialize(
            spans.groupBy(*DOCUMENT_KEY).agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )

    output_schema = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"

    @arrow_udf(output_schema)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (
            _remove_spans(texts[chunk], spans[chunk])
            for texts, spans in batches
            for chunk in runs(texts)
        )

    deduplicated = expand_struct(
        keyed_docs.join(spans_by_doc, DOCUMENT_KEY, "left"),
        remove_spans_udf("text", "spans"),
    )
    return unpack_columns(
        deduplicated,
        docs,
        **{name: col(name) for name in ("n_words", "n_removed", "removed_spans")},
    )


@dataclass(frozen=True)
class _ShufflePlan:
    """Shared settings for partitioning and serializing leaves; `crowded` holds the sorted hashes of hot prefixes."""

    window: int
    groups: int
    group_bytes: int
    crowded: np.ndarray
    dictionary: bytes


def _build_shuffle_plan(
    texts: DataFrame, window: int, group_bytes: int, scratch: Scratch
) -> _ShufflePlan:
    """Size the groups and find the hot prefixes to extend. A sample is enough, as they only affect partitioning."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    # Groups are assigned round-robin, so every partition gets the same number.
    num_partitions = shuffle_partitions(texts)
    num_groups = num_partitions * ceil(
        total_bytes * _LEAF_BYTES_PER_BYTE / group_bytes / num_partitions
    )
    num_portions = min(num_groups * _PORTIONS_PER_GROUP, _MAX_PORTIONS)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in runs(batch["text"]):
                for depth, hashes in enumerate(
                    Anchors(batch["text"][chunk], window).prefixes(), 1
                ):
                    prefixes, leaf_counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "depth": np.full(len(prefixes), depth),
                            "prefix": prefixes,
                            "leaves": leaf_counts,
                        }
                    )

    sample = texts.sample(
        fraction=min(1.0, num_portions * _SAMPLE_BYTES_PER_CHUNK / total_bytes), seed=1
    )
    partial_counts = sample.mapInArrow(
        count_prefixes, "depth bigint, prefix bigint, leaves bigint"
    )
    prefix_counts = scratch.table(
        partial_counts.groupBy("depth", "prefix").agg(F.sum("leaves").alias("leaves"))
    )
    total_leaves = (
        prefix_counts.filter("depth = 1").agg(F.sum("leaves")).first()[0] or 0
    )
    hot_prefixes = (
        prefix_counts.filter(col("leaves") > max(total_leaves / num_portions, 8))
        .select("prefix")
        .toArrow()
    )
    sorted_hot_prefixes = np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64))
    return _ShufflePlan(
        window,
        num_groups,
        group_bytes,
        sorted_hot_prefixes,
        _train_compression_dictionary(sample),
    )


def _train_compression_dictionary(sample: DataFrame) -> bytes:
    """Train a zstd dictionary, or return empty bytes if there is too little text. Only affects shuffle size."""
    snippets = (
        sample.dropna()
        .select(right("text", lit(_SNIPPET_CHARS)).cast("binary"))
        .limit(_DICTIONARY_SNIPPETS)
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, [bytes(row[0]) for row in snippets.collect()]
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _find_duplicate_spans(docs: DataFrame, plan: _ShufflePlan) -> DataFrame:
    def emit_leaf_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in runs(batch["text"], _FLUSH_BYTES):
                yield _build_leaf_blocks(batch[chunk], plan)
                pa.default_memory_pool().release_unused()

    def find_group_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch["block"].to_pylist())
        for positions in _find_group_repeats(
            _deserialize_leaves(blocks, plan), plan.window
        ):
            spans = {
                name: positions[name].copy() for name in ("id", "variant", "start")
            }
            yield pa.record_batch(
                spans | {"end": positions["start"] + positions["length"]}
            )

    blocks = docs.mapInArrow(
        emit_leaf_blocks, "group int, block binary"
    ).repartitionById(shuffle_partitions(docs), "group")
    return blocks.groupBy("group").applyInArrow(find_group_spans, _SPAN_SCHEMA)


def _build_leaf_blocks(docs: pa.RecordBatch, plan: _ShufflePlan) -> pa.RecordBatch:
    """Build the leaves for a batch of documents and pack them into one compressed block per group.

    A leaf that duplicates another in the batch is already a known repeat. It is sent without text under a salted
    key to avoid skew, so a very frequent passage reaches its own group only once per batch.
    """
    chunk_results = [
        Anchors(part["text"], plan.window).leaves(
            part["id"].to_numpy(), part["variant"].to_numpy(), plan.crowded
        )
        for part in (docs[chunk] for chunk in runs(docs["text"]))
    ]
    leaves = Leaves.joined([part for part, _ in chunk_results])
    prefixes = np.concatenate([part for _, part in chunk_results])
    originals, duplicates = leaves.originals_and_copies()
    salted_keys = mix64(
        leaves.places["id"][duplicates].view(np.uint64) * GOLDEN_GAMMA
        + prefixes[duplicates]
    )
    group_ids = (
        np.concatenate([prefixes[originals], salted_keys]) % np.uint64(plan.groups)
    ).astype(np.int32)
    order = np.argsort(group_ids, kind="stable")
    leaf_indices = np.concatenate([originals, duplicates])[order]
    bounds = run_bounds(group_ids[order])
    positions = leaves.places[leaf_indices]
    texts = leaves.texts.take(pa.array(leaf_indices, mask=order >= len(originals)))
    blocks = pa.array(
        _serialize_leaves(Leaves(positions, texts), bounds.tolist(), plan), pa.binary()
    )
    return pa.record_batch({"group": group_ids[order][bounds[:-1]], "block": blocks})


def _serialize_leaves(
    leaves: Leaves, bounds: list[int], plan: _ShufflePlan
) -> Iterator[bytes]:
    """Yield one compressed block per range of leaves, laid out as total header size, headers, then texts."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(plan.dictionary), write_dict_id=False
    )
    data, text_bounds = text_bytes(leaves.texts)
    headers = np.rec.fromarrays(
        [leaves.places, np.diff(text_bounds)], _HEADER_DTYPE
    ).tobytes()
    texts = memoryview(data)
    offsets = text_bounds[bounds].tolist()
    for leaf_start, leaf_end, byte_start, byte_end in zip(
        bounds, bounds[1:], offsets, offsets[1:]
    ):
        header = headers[
            leaf_start * _HEADER_DTYPE.itemsize : leaf_end * _HEADER_DTYPE.itemsize
        ]
        yield compressor.compress(
            len(header).to_bytes(4) + header + texts[byte_start:byte_end]
        )


def _deserialize_leaves(
    blocks: Iterator[bytes], plan: _ShufflePlan
) -> Iterator[Leaves]:
    """Decode a group's blocks into batches of leaves, ending a batch once it exceeds twice the target group size."""
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(plan.dictionary)
    )
    while True:
        headers, texts = bytearray(), bytearray()
        for payload in map(decompressor.decompress, blocks):
            header_end = 4 + int.from_bytes(payload[:4])
            headers += payload[4:header_end]
            texts += payload[header_end:]
            if len(headers) + len(texts) > 2 * plan.group_bytes:
                break
        if not headers:
            return
        fields = np.frombuffer(headers, _HEADER_DTYPE)
        yield Leaves(
            fields["place"],
            to_byte_strings(
                np.frombuffer(texts, np.uint8), lengths_to_bounds(fields["text_bytes"])
            ),
        )


def _find_group_repeats(batches: Iterator[Leaves], window: int) -> Iterator[np.ndarray]:
    """Yield the positions of repeats in one group, deduplicating after each batch so only distinct leaves accumulate."""
    distinct = None
    for batch in batches:
        distinct, duplicates = _deduplicate_leaves(
            Leaves.joined([distinct, batch]) if distinct else batch
        )
        yield duplicates
    yield find_repeats(distinct, window)


def _deduplicate_leaves(leaves: Leaves) -> tuple[Leaves, np.ndarray]:
    """Return the earliest leaf for each text, and the positions of duplicates, including those sent without text."""
    has_text = np.diff(text_bytes(leaves.texts)[1]) > 0
    originals, duplicates = leaves.originals_and_copies()
    is_duplicate = ~has_text
    is_duplicate[duplicates] = True
    return leaves.take(originals[has_text[originals]]), leaves.places[is_duplicate]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words in `spans` along with their trailing whitespace. Spans may overlap."""
    words, (data, byte_bounds) = TokenizedTexts.of(texts), text_bytes(texts)
    doc_indices = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Pad each text with one unused position so that spans from adjacent texts are not merged.
    shift = words.bounds[doc_indices] + doc_indices
    starts, ends = (
        np.sort(endpoints.to_numpy() + shift) for endpoints in spans.flatten().flatten()
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    doc_indices = doc_indices[is_new_span]
    starts, ends = (
        starts[is_new_span] - doc_indices,
        ends[np.roll(is_new_span, -1)] - doc_indices,
    )
    span_bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    word_offsets = np.append(words.starts, len(words.data))
    byte_starts = word_offsets[starts] - doc_indices - 1
    byte_ends = np.minimum(
        word_offsets[ends] - doc_indices - 1, byte_bounds[doc_indices + 1]
    )
    edges = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    output_bytes = data[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))]
    output_bounds = byte_bounds - lengths_to_bounds(
        segment_sums(byte_ends - byte_starts, span_bounds)
    )
    output_texts = (
        to_byte_strings(output_bytes, output_bounds).cast(pa.binary()).view(pa.string())
    )
    merged_spans = {
        name: (endpoints - words.bounds[doc_indices]).astype(np.int32)
        for name, endpoints in (("start", starts), ("end", ends))
    }
    fields = {
        "text": output_texts.take(
            pa.array(
                np.arange(len(texts)),
                mask=texts.is_null().to_numpy(zero_copy_only=False),
            )
        ),
        "n_words": words.counts,
        "n_removed": segment_sums(ends - starts, span_bounds),
        "removed_spans": to_list_array(
            pa.record_batch(merged_spans).to_struct_array(), span_bounds
        ),
    }
    return pa.record_batch(fields).to_struct_array()

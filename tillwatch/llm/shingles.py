"""Executor-side steps of near-duplicate detection: shingling, candidate screening and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tillwatch.llm import set_sketch
from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    to_byte_strings,
    mix64,
    owners,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from tillwatch.llm.words import LOWERCASE_TRANSLATION, TokenizedTexts, hash_phrases

# Estimate similarities in batches of this many pairs to limit the size of temporary arrays.
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their sets of `words`-word shingles is at least `threshold`.

    A pair is a candidate if it collides in any of `bands` LSH bands of `rows` registers. With the defaults, the
    false negative rate is one in eight million at the threshold, and one in 10**10 at a similarity of 0.85.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 5

    def __post_init__(self) -> None:
        if min(self.words, self.bands, self.rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words, bands and rows must be positive, and threshold above 0 and at most 1"
            )
        if (1 - self.threshold**self.rows) ** self.bands > 1e-3:
            raise ValueError(
                "so few bands would miss links at this threshold; take more bands or fewer rows"
            )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and their bounds. A short text yields one shingle."""
    words = TokenizedTexts.of(texts, LOWERCASE_TRANSLATION)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    # Zero-pad each text so that one with fewer than `width` words still fills a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    shingles = hash_phrases(padded, range(width))[concat_ranges(starts, counts)]
    bounds = lengths_to_bounds(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = run_bounds(owners(bounds), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute the `size`, 128-bit `digest` and sketch `registers` of each text's shingle set."""
    shingles, bounds = compute_shingle_sets(texts, similarity.words)
    digests = np.column_stack(
        [segment_sums(shingles, bounds), segment_sums(mix64(shingles), bounds)]
    )
    registers = set_sketch.sketches(
        shingles, bounds, similarity.bands * similarity.rows
    )
    fields = {
        "size": np.diff(bounds),
        "digest": _rows_as_bytes(digests),
        "registers": _rows_as_bytes(registers),
    }
    return pa.record_batch(fields).to_struct_array()


def serialize_shingle_sets(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Serialize each text's full shingle set to bytes."""
    shingles, bounds = compute_shingle_sets(texts, similarity.words)
    return to_byte_strings(shingles.view(np.uint8), bounds * shingles.itemsize).cast(
        pa.binary()
    )


def screen(tile: list[dict], similarity: SimilarityConfig) -> Iterator[dict]:
    """Yield pairs of a query node (`asks`) and a candidate node whose sketches may reach the similarity threshold.

    Skips pairs that already share a label, and pairs that collide in an earlier band and are handled there. A pair
    of stray nodes occurs in both orders, so only one is kept. Output is grouped by the blocks of the two nodes.
    """
    nodes, labels, sizes, shared_counts, blocks, is_query, is_stray = map(
        np.array,
        zip(
            *map(
                itemgetter(
                    "node", "label", "size", "common", "block", "asks", "is_stray"
                ),
                tile,
            )
        ),
    )
    registers = np.frombuffer(
        b"".join(row["registers"] for row in tile), "<u2"
    ).reshape(len(tile), -1)
    queries = np.flatnonzero(is_query)[:, None]
    candidates = np.flatnonzero(~is_query)
    is_eligible = (labels[queries] != labels[candidates]) & (
        ~is_stray[candidates] | (nodes[queries] < nodes[candidates])
    )
    max_overlap = np.minimum(shared_counts[queries], shared_counts[candidates])
    is_eligible &= max_overlap >= (sizes[queries] + sizes[candidates] - max_overlap) * (
        similarity.threshold - 1e-9
    )
    weights = mix64(np.arange(1, similarity.rows + 1, dtype=np.uint64))
    prior_band_hashes = (
        registers.reshape(len(tile), similarity.bands, -1)[:, : tile[0]["band"]]
        @ weights
    )
    query_idx, candidate_idx = np.nonzero(
        is_eligible
        & ~(prior_band_hashes[queries] == prior_band_hashes[candidates]).any(axis=2)
    )
    if not len(query_idx):
        return
    pairs = np.column_stack([queries[query_idx, 0], candidates[candidate_idx]])
    batch_masks = [
        set_sketch.may_reach_threshold(
            similarity.threshold, *registers[batch.T], *sizes[batch.T]
        )
        for batch in np.split(
            pairs, range(_PAIR_BATCH_SIZE, len(pairs), _PAIR_BATCH_SIZE)
        )
    ]
    pairs = pairs[np.concatenate(batch_masks)]
    block_pairs = np.sort(blocks[pairs], axis=1).view(np.uint64)
    tile_ids = mix64(block_pairs[:, 0] * GOLDEN_GAMMA + block_pairs[:, 1]).view(
        np.int64
    )
    order = np.argsort(tile_ids)
    tile_bounds = run_bounds(tile_ids[order])
    for start, end in zip(tile_bounds, tile_bounds[1:]):
        yield {
            "tile": tile_ids[order[start]],
            "pairs": nodes[pairs[order[start:end]]].ravel(),
        }


def verify(tile: list[dict], similarity: SimilarityConfig) -> Iterator[dict]:
    """Yield edges between labels, verified by exact Jaccard similarity. Uses union-find to skip connected pairs."""
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = {
        row["node"]: np.frombuffer(row["shingles"], np.uint64)
        for row in tile
        if row["pairs"] is None
    }
    labels = {row["node"]: row["label"] for row in tile}
    parents = {label: label for label in labels.values()}

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    for pairs in (row["pairs"] for row in tile if row["pairs"]):
        for left, right in zip(pairs[::2], pairs[1::2]):
            roots = find_root(labels[left]), find_root(labels[right])
            if roots[0] != roots[1]:
                left_set = shingle_sets[left]
                right_set = shingle_sets[right]
                overlap = int(
                    np.count_nonzero(
                        left_set.take(left_set.searchsorted(right_set), mode="clip")
                        == right_set
                    )
                )
                if (
                    overlap * threshold.denominator
                    >= (len(left_set) + len(right_set) - overlap) * threshold.numerator
                ):
                    parents[roots[1]] = roots[0]
                    yield {"left": roots[0], "right": roots[1]}


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    bounds = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return to_byte_strings(matrix.view(np.uint8).ravel(), bounds).cast(pa.binary())

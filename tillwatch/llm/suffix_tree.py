"""Leaf construction for a word-level sparse suffix tree, and repeat detection within a subtree.

Each window of words has an anchor: the start of its minimizer, the short phrase with the smallest hash. Equal
windows have their anchor at the same offset, so indexing only the suffixes that start at anchors finds every
repeat (Grabowski and Raniszewski, 2015). A leaf stores the words of the windows that share its anchor, which is
all the text its subtree needs. Hashes only select anchors and groups; equality is checked on the words themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, run_bounds
from tillwatch.llm.words import TokenizedTexts, hash_phrases

# A leaf covers `length` words of its document from word `start`; its suffix begins at offset `anchor` in that range.
POSITION_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("anchor", "<u2"),
        ("length", "<u2"),
    ]
)


def anchor_phrase_length(window: int) -> int:
    """Return the anchor phrase length, which is the minimum depth at which the leaves of equal windows diverge."""
    return max(window // 4, 1)


@dataclass(frozen=True)
class Leaves:
    """A batch of leaves: their document positions and their text, with one space after each word."""

    places: np.ndarray
    texts: pa.Array

    @classmethod
    def joined(cls, batches: Sequence[Leaves]) -> Leaves:
        """Concatenate batches of leaves."""
        return cls(
            np.concatenate([batch.places for batch in batches]),
            pa.concat_arrays([batch.texts for batch in batches]),
        )

    def take(self, indices: np.ndarray) -> Leaves:
        """Return the leaves at the given indices."""
        return Leaves(self.places[indices], self.texts.take(indices))

    def originals_and_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each text's first occurrence, in corpus order, and of duplicates at later positions."""
        sort_keys = [self.places[name] for name in ("start", "variant", "id")]
        order = np.lexsort(sort_keys)
        text_ids = self.texts.dictionary_encode().indices.to_numpy()[order]
        first_indices = order[np.unique(text_ids, return_index=True)[1]][text_ids]
        is_duplicate = np.logical_or.reduce(
            [key[order] != key[first_indices] for key in sort_keys]
        )
        return order[order == first_indices], order[is_duplicate]


class Anchors:
    """Window anchors for a batch of texts. Anchor i is shared by `counts[i]` windows, starting at word `firsts[i]`."""

    def __init__(self, texts: pa.Array, window: int):
        self.window = window
        self.words = TokenizedTexts.of(texts)
        self.hashes = self.words.hashes()
        # The low 32 bits of each key hold the position, so ties resolve to the leftmost phrase.
        keys = hash_phrases(
            self.hashes, range(anchor_phrase_length(window))
        ) << np.uint64(32)
        keys |= np.arange(len(keys), dtype=np.uint64)
        starts = self.words.window_starts(window)
        anchor_positions = _sliding_minima(
            keys, window - anchor_phrase_length(window) + 1
        )[starts].astype(np.uint32)
        bounds = run_bounds(anchor_positions)
        self.positions = anchor_positions[bounds[:-1]]
        self.firsts = starts[bounds[:-1]]
        self.counts = np.diff(bounds)

    def prefixes(self) -> list[np.ndarray]:
        """Return the prefix hashes of all suffixes, one array per length from one word to the full anchor phrase."""
        prefix_hashes = [np.zeros(len(self.positions), np.uint64)]
        for depth in range(anchor_phrase_length(self.window)):
            prefix_hashes.append(
                mix64(
                    prefix_hashes[-1] * GOLDEN_GAMMA
                    + self.hashes[self.positions + depth]
                )
            )
        return prefix_hashes[1:]

    def leaves(
        self, ids: np.ndarray, variants: np.ndarray, hot_prefixes: np.ndarray
    ) -> tuple[Leaves, np.ndarray]:
        """Return the leaves and the hash of each one's shortest prefix not in the sorted array `hot_prefixes`.

        If the full anchor phrase is hot, each window gets its own leaf and the hash covers the whole window.
        """
        prefixes, *longer_prefixes = self.prefixes()
        for extended in longer_prefixes:
            prefixes = np.where(
                _isin_sorted(prefixes, hot_prefixes), extended, prefixes
            )
        is_hot = _isin_sorted(prefixes, hot_prefixes)
        splits = np.where(is_hot, self.counts, 1)
        anchor_indices = np.repeat(np.arange(len(prefixes)), splits)
        starts = concat_ranges(self.firsts, splits)
        prefixes = prefixes[anchor_indices]
        is_split = is_hot[anchor_indices]
        for offset in range(self.window if is_split.any() else 0):
            prefixes[is_split] = mix64(
                prefixes[is_split] + self.hashes[starts[is_split] + offset]
            )

        doc_indices = np.searchsorted(self.words.bounds, starts, "right") - 1
        positions = np.empty(len(starts), POSITION_DTYPE)
        positions["id"], positions["variant"] = ids[doc_indices], variants[doc_indices]
        positions["start"], positions["anchor"] = (
            starts - self.words.bounds[doc_indices],
            self.positions[anchor_indices] - starts,
        )
        positions["length"] = (
            np.where(is_split, 1, self.counts[anchor_indices]) + self.window - 1
        )
        data, bounds = self.words.spaced()
        splits = map(
            slice,
            bounds[starts].tolist(),
            bounds[starts + positions["length"]].tolist(),
        )
        return (
            Leaves(
                positions,
                pa.array(
                    list(map(data.tobytes().__getitem__, splits)), pa.large_binary()
                ),
            ),
            prefixes,
        )


def find_repeats(leaves: Leaves, window: int) -> np.ndarray:
    """Return the positions of spans that also occur in earlier leaves. Leaves must be distinct and in corpus order.

    The subtree is stored as a suffix array and a longest common prefix (LCP) array; each run of LCP values of at
    least d is a node at depth d. The leaves under it share d words, and those that also share the
    `window - d` words before the anchor are occurrences of the same window.
    """
    words = TokenizedTexts.of(leaves.texts)
    token_ids = words.symbols()
    positions = leaves.places
    anchors = words.bounds[:-1] + positions["anchor"]
    order, lcp = _build_suffix_array(token_ids, anchors, words.bounds[1:], window)
    is_deep = lcp >= anchor_phrase_length(window)
    below_deep_node = is_deep | np.roll(is_deep, -1)
    order = order[below_deep_node]
    lcp = lcp[below_deep_node]

    positions = positions[order]
    anchors = anchors[order]
    min_lookback = np.full(len(order), window)
    max_lookback = np.full(len(order), -1)
    context_ids = np.zeros(len(order), np.int64)
    for lookback in range(window - anchor_phrase_length(window) + 1):
        node_ids = np.cumsum(lcp < window - lookback)
        candidates = np.flatnonzero(positions["anchor"] >= lookback)
        candidates = candidates[
            np.lexsort(
                (order[candidates], context_ids[candidates], node_ids[candidates])
            )
        ]
        duplicates = np.delete(
            candidates, run_bounds(node_ids[candidates], context_ids[candidates])[:-1]
        )
        min_lookback[duplicates], max_lookback[duplicates] = (
            np.minimum(min_lookback[duplicates], lookback),
            lookback,
        )
        context_ids = np.unique(
            context_ids << 32 | token_ids.take(anchors - lookback - 1, mode="clip"),
            return_inverse=True,
        )[1]

    # Every window of a leaf contains its anchor, so the repeated windows form one contiguous span.
    positions["start"] += positions["anchor"] - max_lookback
    positions["length"] = window + max_lookback - min_lookback
    return positions[max_lookback >= 0]


def _build_suffix_array(
    token_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the sort order of suffixes truncated to `depth` words, and each one's LCP length with its predecessor."""
    positions = starts[:, None] + np.arange(depth)
    suffixes = np.where(
        positions < ends[:, None], token_ids.take(positions, mode="clip"), 0
    )
    order = np.argsort(suffixes.astype(">u4").view(f"S{4 * depth}").ravel())
    suffixes = suffixes[order]
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.logical_and.accumulate(
        (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] > 0), axis=1
    ).sum(axis=1)
    return order, lcp


def _sliding_minima(keys: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )

"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    to_byte_strings,
    mix64,
    concat_ranges,
    text_bytes,
)

SPACE = 0x20
# Translation tables normalize each byte; bytes mapped to a space act as word delimiters.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TRANSLATION = WHITESPACE_TRANSLATION.lower()

_BLOCK_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word i is `data[starts[i]:ends[i]]`, followed by a space. Text t contains words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
    ) -> TokenizedTexts:
        """Split texts into words. Null texts produce no words."""
        raw, byte_bounds = text_bytes(texts)
        # Surround each text with spaces, and pad the end so an 8-byte read of the last word stays in bounds.
        padded = (
            np.insert(raw, byte_bounds, SPACE).tobytes().translate(translation_table)
            + b" " * 8
        )
        data = np.frombuffer(padded, np.uint8)
        is_word_byte = data != SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, byte_bounds + np.arange(len(byte_bounds))),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        word_hashes = (
            mix64(blocks[self.starts] & _BLOCK_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _BLOCK_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            word_hashes,
            word_indices,
            mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
        )
        return word_hashes

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their byte offsets in it."""
        is_word_byte = self.data != SPACE
        return self.data[1:][is_word_byte[1:] | is_word_byte[:-1]], lengths_to_bounds(
            self.ends - self.starts + 1
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as token IDs starting at 1. Only equal words share an ID."""
        return (
            to_byte_strings(*self.spaced()).dictionary_encode().indices.to_numpy() + 1
        )


def hash_phrases(word_hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Hash the phrase at the given offsets from each word. Callers must skip phrases that cross a text boundary."""
    phrase_hashes = np.zeros_like(word_hashes)
    for offset in offsets:
        shifted_hashes = word_hashes[offset:]
        phrase_hashes *= GOLDEN_GAMMA
        phrase_hashes[: len(shifted_hashes)] += shifted_hashes
    return mix64(phrase_hashes)

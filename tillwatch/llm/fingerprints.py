"""Document fingerprinting based on locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

Each text is parsed bottom-up, from bytes to a single root. At each level, repeated symbols are run-length
encoded, deterministic coin tossing (Cole and Vishkin, 1986) splits the result into short phrases, and each
phrase is hashed (the hash is its `name`). Boundaries depend only on nearby symbols, so identical substrings
have the same interior phrases at any offset, and an edit changes only a few hashes per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    col,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    when,
)

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    concat_ranges,
    run_bounds,
    runs,
    text_bytes,
)
from tillwatch.llm.frames import let

SKETCH_SIZE = 64
MIN_PHRASE_BYTES = 8
# Each level is parsed in chunks of this many symbols to bound temporary array sizes for long texts.
PIECE_SYMBOLS = 1 << 17

_ROOT_DIGITS, _NAME_DIGITS = 16, 8
# Four rounds reduce 64-bit hashes to six labels, so a phrase has fewer than 16 symbols.
_COIN_TOSS_ROUNDS = 4
# Chunk overlap in symbols. Exceeds one phrase plus the neighbours that determine its boundaries.
_MARGIN = 32
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA)
_POSITION_WEIGHTS = mix64(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)


class ParseLevel(NamedTuple):
    """Phrases at one parse level for a batch of texts. Offsets are byte positions in the concatenated texts."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_root: np.ndarray


def fingerprint(
    text: Column, sketch_size: int = SKETCH_SIZE, min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Return a hexadecimal fingerprint of the full text, treating null as empty.

    The root hash comes first and identifies exact duplicates. It is followed by a bottom-k sketch for
    `fingerprint_similarity`: the `sketch_size` smallest hashes among phrases of at least `min_bytes` bytes.
    """

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fp
                for chunk_slice in runs(texts)
                for fp in _compute_fingerprints(
                    texts[chunk_slice], sketch_size, min_bytes
                )
            ],
            "string",
        )

    return fingerprint_udf(text.cast("string"))


def fingerprint_similarity(
    left: Column, right: Column, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate phrase-level Jaccard similarity from two fingerprints: 1 if they are equal, null if either is null."""

    def parse_sketch(fp: Column) -> Column:
        return regexp_extract_all(
            substr(fp, lit(_ROOT_DIGITS + 1)), lit("." * _NAME_DIGITS), 0
        )

    def estimate_jaccard(sketches: Column) -> Column:
        bottom_k = F.slice(
            sort_array(array_union(sketches[0], sketches[1])), 1, sketch_size
        )
        intersection = array_intersect(sketches[0], sketches[1])
        return let(
            bottom_k,
            lambda sample: size(array_intersect(intersection, sample))
            / greatest(size(sample), lit(1)),
        )

    return when(left == right, 1.0).when(
        left != right,
        let(array(parse_sketch(left), parse_sketch(right)), estimate_jaccard),
    )


def compute_signatures(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return one row per phrase of at least `min_bytes` bytes.

    The columns are `doc_id`, `level`, `start` and `end` (byte offsets), and `name` (the phrase hash).
    Documents that share a passage share its interior phrase hashes. Null or empty text produces no rows.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in runs(batch["text"])
        ):
            data, bounds = text_bytes(chunk["text"])
            for level_num, level in enumerate(parse(data, bounds), 1):
                hashes, starts, ends, _ = (
                    field[level.ends - level.starts >= min_bytes] for field in level
                )
                text_idx = np.searchsorted(bounds, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(text_idx),
                        "level": np.full_like(text_idx, level_num),
                        "start": starts - bounds[text_idx],
                        "end": ends - bounds[text_idx],
                        "name": hashes.view(np.int64),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        extract_phrases,
        "doc_id bigint, level bigint, start bigint, end bigint, name bigint",
    )


def parse(data: np.ndarray, bounds: np.ndarray) -> Iterator[ParseLevel]:
    """Yield parse levels bottom-up from concatenated bytes and text offsets, dropping each text after its root."""
    symbols, starts = data, np.arange(len(data) + 1, dtype=np.int32)
    starts, ends, is_text_start = starts[:-1], starts[1:], np.zeros(len(data), bool)
    is_text_start[bounds[bounds < len(data)]] = True
    while len(symbols):
        phrase_starts, symbols = map(
            np.concatenate, zip(*_iter_phrases(symbols, is_text_start))
        )
        starts, ends, is_text_start = (
            starts[phrase_starts],
            ends[np.roll(phrase_starts, -1) - 1],
            is_text_start[phrase_starts],
        )
        is_root = is_text_start & np.roll(is_text_start, -1)
        yield ParseLevel(symbols, starts, ends, is_root)
        if is_root.any():
            symbols, starts, ends, is_text_start = (
                field[~is_root] for field in (symbols, starts, ends, is_text_start)
            )


def _iter_phrases(
    symbols: np.ndarray, is_text_start: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrase start indices and hashes for each chunk of `symbols` (bytes or the previous level's hashes).

    Chunks overlap on both sides, so the result is the same as parsing the whole level at once.
    """
    is_run_edge = np.append(is_text_start, True)
    is_run_edge[1:-1] |= symbols[1:] != symbols[:-1]
    run_edges = np.arange(len(is_run_edge), dtype=np.int32)[is_run_edge]
    for start in range(0, len(run_edges) - 1, PIECE_SYMBOLS):
        left_margin = min(start, _MARGIN)
        chunk_edges = run_edges[
            start - left_margin : start + PIECE_SYMBOLS + _MARGIN
        ].astype(np.intp)
        run_starts = chunk_edges[:-1]
        run_lengths = np.diff(chunk_edges)
        hashes = (
            _BYTE_HASHES.take(symbols[run_starts])
            if symbols.dtype == np.uint8
            else symbols[run_starts]
        )
        repeat_idx = np.flatnonzero(run_lengths > 1)
        hashes[repeat_idx] = mix64(
            hashes[repeat_idx] + run_lengths[repeat_idx].view(np.uint64) * GOLDEN_GAMMA
        )

        landmarks = _find_landmarks(
            hashes, np.append(True, is_text_start[run_starts[1:]])
        )
        hashes *= _POSITION_WEIGHTS.take(
            concat_ranges(0, np.diff(landmarks, append=len(hashes))), mode="clip"
        )
        interior = slice(
            *np.searchsorted(landmarks, [left_margin, left_margin + PIECE_SYMBOLS])
        )
        yield run_starts[landmarks[interior]], mix64(
            np.add.reduceat(hashes, landmarks)[interior]
        )


def _find_landmarks(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return phrase start indices: the start of each text and the local maxima of the coin-tossing labels.

    Each round relabels a symbol with the position and value of the lowest bit that differs from its
    predecessor. Adjacent symbols that are distinct remain distinct.
    """
    labels = symbols
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    # Never isolate a text's first or last symbol, so every level at least halves the symbol count.
    return np.flatnonzero(
        is_text_start
        | is_local_max & ~np.roll(is_text_start, 1) & ~np.roll(is_text_start, -1)
    )


def _compute_fingerprints(
    texts: pa.Array, sketch_size: int, min_bytes: int
) -> Iterator[str]:
    data, bounds = text_bytes(texts)
    key_prefixes = np.arange(len(bounds), dtype=np.uint64) << np.uint64(32)
    root_hashes = np.zeros(len(texts), np.uint64)
    keys = [np.empty(0, np.uint64)]
    for level in parse(data, bounds):
        root_hashes[
            np.searchsorted(bounds, level.starts[level.is_root], "right") - 1
        ] = level.names[level.is_root]
        eligible_idx = np.flatnonzero(level.ends - level.starts >= min_bytes)
        phrase_counts = np.diff(np.searchsorted(level.starts[eligible_idx], bounds))
        keys.append(
            np.repeat(key_prefixes[:-1], phrase_counts)
            | level.names[eligible_idx] >> np.uint64(32)
        )
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[run_bounds(sorted_keys)[:-1]]
    truncated_hashes = distinct_keys.astype(">u4")
    offsets = np.searchsorted(distinct_keys, key_prefixes).tolist()
    for root_hash, start, end in zip(root_hashes.tolist(), offsets, offsets[1:]):
        yield f"{root_hash:0{_ROOT_DIGITS}x}{truncated_hashes[start:end][:sketch_size].tobytes().hex()}"

"""Detect benchmark contamination in training documents, allowing for a few word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes only the words at the 1 positions of a mask, so it tolerates
mismatches at the 0 positions. Benchmark seeds are joined with corpus seeds, and each hit is verified against
its surrounding words. A size-capped Bloom filter drops nearly all corpus seeds before the join.

A seed from a template shared by many items would pair every document containing it with all of those items.
Around these high-frequency (`crowded`) seeds, both sides switch to full masks, which cover every word required
for an overlap. This bounds the join fan-out per hit without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillwatch.llm.arrays import to_list_array, mix64, runs
from tillwatch.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    unpack_columns,
    sanitize_utf8,
)
from tillwatch.llm.words import SPACE, TokenizedTexts, hash_phrases
from tillwatch.operators.skew import HotKeys, salted_join
from tillwatch.sources.folders import Scratch, materialize

# Bloom filter size cap in 64-bit words (32 MB). A very large benchmark only adds false positives to the join.
MAX_FILTER_WORDS = 1 << 22
# A seed is high-frequency if it occurs in more than this many distinct benchmark passages.
MAX_PASSAGES = 64
_FILTER_SHIFTS = (40, 46, 52, 58)
# Sentinels for a missing word and a masked-out word. Word hashes in a context are odd, so they cannot collide.
_ABSENT, _IGNORED = 0, 2
_ALPHANUMERIC = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_OTHER_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: `window` consecutive words of a benchmark item, with at most `substitutions` replaced.

    Items shorter than `window` must match exactly and in full. Items shorter than `min_words` are skipped because
    they could match by chance. The masks are validated to detect every possible placement of substitutions.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self) -> None:
        if not any(
            "0" not in mask and len(mask) <= self.min_words for mask in self.masks
        ):
            raise ValueError(
                "one mask must have no gaps and at most min_words positions"
            )
        if self.reach + self.window > 32:
            raise ValueError("the window is too long for the shortest mask")
        seeds = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seeds):
                raise ValueError(
                    f"the masks miss an overlap whose words {substituted} are replaced"
                )

    @property
    def reach(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def full_masks(self) -> list[str]:
        """One mask per combination of substitution positions in a window, plus one per short item length."""
        offsets = range(self.window)
        substitution_sets = combinations(offsets, self.substitutions)
        gapped = [
            "".join("0" if i in substituted else "1" for i in offsets)
            for substituted in substitution_sets
        ]
        return gapped + ["1" * length for length in range(self.min_words, self.window)]


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add `contaminated`, `n_quoted_words` and `item_ids` (the sorted IDs of the matched benchmark items).

    `benchmark` needs an integer `item_id` and a `text` column. Matching ignores case, punctuation and whitespace.
    A word that matches several items is attributed to the lowest ID. Items with a null ID count as matches but
    are omitted from `item_ids`. Null or empty text never matches, and an empty benchmark flags no documents.
    """
    keyed_docs = with_document_key(docs)
    items = benchmark.select(col("item_id").cast("long"), "text")
    with Scratch(docs.sparkSession) as scratch:
        passage_counts = (
            _build_benchmark_index(items, overlap, crowded=np.zeros(1, np.int64))
            .groupBy("seed")
            .count()
        )
        crowded = _build_bloom_filter(
            *scratch.counted(passage_counts.filter(col("count") > MAX_PASSAGES))
        )
        passages = collect_list(struct("item_id", "item_context", "item_words")).alias(
            "passages"
        )
        index, seed_count = scratch.counted(
            _build_benchmark_index(items, overlap, crowded)
            .groupBy("seed")
            .agg(passages)
        )
        hits, hit_count = scratch.counted(
            _extract_seeds(
                keyed_docs.drop("row"),
                overlap,
                crowded,
                _build_bloom_filter(index, seed_count),
            )
        )
        hot_keys = HotKeys.find(hits, "seed", hit_count)
        candidates = salted_join(
            hits,
            index,
            "seed",
            spread_by=struct(*DOCUMENT_KEY, "position"),
            how="inner",
            hot=hot_keys,
        )
        verified_hits = _verified(
            candidates.select(*DOCUMENT_KEY, "position", "context", inline("passages")),
            overlap,
        )
        doc_matches = materialize(_aggregate_hits_by_document(verified_hits))
    return unpack_columns(
        keyed_docs.join(doc_matches, DOCUMENT_KEY, "left"),
        docs,
        contaminated=col("n_quoted_words").isNotNull(),
        n_quoted_words=coalesce("n_quoted_words", lit(0)),
        item_ids=coalesce("item_ids", array()),
    )


def _build_benchmark_index(
    items: DataFrame, overlap: OverlapConfig, crowded: np.ndarray
) -> DataFrame:
    """Extract benchmark seeds and deduplicate by `seed` and `item_context`, keeping the lowest `item_id`."""
    eligible_seeds = _extract_seeds(items, overlap, crowded).filter(
        col("words") >= overlap.min_words
    )
    by_passage = eligible_seeds.groupBy(
        "seed", col("context").alias("item_context"), col("words").alias("item_words")
    )
    return by_passage.agg(F.min("item_id").alias("item_id"))


def _extract_seeds(
    rows: DataFrame,
    overlap: OverlapConfig,
    crowded: np.ndarray,
    wanted: np.ndarray | None = None,
) -> DataFrame:
    """Explode `text` into one row per `seed` that passes the optional Bloom filter `wanted`.

    `position` is the seed's word offset. `context` holds the hashes of the surrounding words (for a full mask,
    only those at its 1 positions). `words` is the text's word count, capped at the window size.
    """
    context_offsets = np.arange(-overlap.reach, overlap.window)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in runs(batch["text"])
        ):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(chunk["text"]), _OTHER_PUNCTUATION, " "
            )
            words = TokenizedTexts.of(normalized, _ALPHANUMERIC)
            hashes = words.hashes()
            for mask, is_full_mask, starts, seeds in _iter_masked_seeds(
                hashes, overlap, crowded, wanted
            ):
                text_idx = np.searchsorted(words.bounds, starts, "right") - 1
                fits_in_text = starts + len(mask) <= words.bounds[text_idx + 1]
                starts, text_idx = starts[fits_in_text], text_idx[fits_in_text]
                context_idx = starts[:, None] + context_offsets
                in_bounds = (context_idx >= words.bounds[text_idx, None]) & (
                    context_idx < words.bounds[text_idx + 1, None]
                )
                context = np.where(
                    in_bounds,
                    hashes.take(context_idx, mode="clip").astype(np.int32) | 1,
                    _ABSENT,
                )
                if is_full_mask:
                    context[:, ~np.isin(context_offsets, _mask_offsets(mask))] = (
                        _IGNORED
                    )
                    context[
                        :, (context_offsets < 0) | (context_offsets >= len(mask))
                    ] = _ABSENT
                seed_columns = {
                    "seed": seeds[fits_in_text],
                    "position": starts - words.bounds[text_idx],
                    "words": np.minimum(words.counts[text_idx], overlap.window),
                    "context": to_list_array(
                        context.ravel(),
                        np.arange(len(starts) + 1) * len(context_offsets),
                    ),
                }
                yield pa.record_batch(
                    {name: chunk[name].take(text_idx) for name in key_types}
                    | seed_columns
                )

    key_types = {name: dtype for name, dtype in rows.dtypes if name != "text"}
    key_schema = "".join(f"{name} {dtype}, " for name, dtype in key_types.items())
    texts = rows.withColumn("text", sanitize_utf8())
    return texts.mapInArrow(
        extract_partition,
        key_schema + "seed bigint, position bigint, words bigint, context array<int>",
    )


def _iter_masked_seeds(
    hashes: np.ndarray,
    overlap: OverlapConfig,
    crowded: np.ndarray,
    wanted: np.ndarray | None,
) -> Iterator[tuple[str, bool, np.ndarray, np.ndarray]]:
    """Yield `(mask, is_full_mask, starts, seeds)` per mask, keeping only seeds that pass `wanted`, if given.

    False positives in the `crowded` Bloom filter affect the benchmark and corpus equally, so no overlap is lost.
    """

    def select_indices(seeds: np.ndarray) -> np.ndarray:
        return (
            np.arange(len(seeds))
            if wanted is None
            else _probe_bloom_filter(seeds, wanted)
        )

    needs_full_masks = np.zeros(len(hashes), bool)
    for mask_idx, mask in enumerate(overlap.masks):
        seeds = hash_phrases(hashes, _mask_offsets(mask)).view(np.int64) ^ mask_idx
        frequent_idx = _probe_bloom_filter(seeds, crowded)
        needs_full_masks[
            (frequent_idx[:, None] - np.arange(overlap.window - len(mask) + 1)).clip(0)
        ] = True
        indices = np.setdiff1d(select_indices(seeds), frequent_idx, assume_unique=True)
        yield mask, False, indices, seeds[indices]

    starts = np.flatnonzero(needs_full_masks)
    if len(starts):
        offsets = np.arange(overlap.window)
        positional_hashes = mix64(
            hashes.take(offsets[:, None] + starts, mode="clip")
            + offsets[:, None].astype(np.uint64)
        )
        for mask in overlap.full_masks:
            seeds = positional_hashes[_mask_offsets(mask)].sum(axis=0).view(
                np.int64
            ) ^ len(mask)
            if len(indices := select_indices(seeds)):
                yield mask, True, starts[indices], seeds[indices]


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's low bits select a 64-bit block and its high bits set four bits in it."""
    num_blocks = min(1 << (4 * seed_count).bit_length(), MAX_FILTER_WORDS)
    seed = col("seed")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    blocks = (
        seeds.groupBy(seed.bitwiseAND(num_blocks - 1).alias("word"))
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_blocks, np.int64)
    bloom[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks = bloom.take(seeds & (len(bloom) - 1))
    indices = np.flatnonzero(blocks)
    for shift in _FILTER_SHIFTS:
        indices = indices[blocks[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _verified(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Verify hits and add `quoted`, a bitmask of the context words that match the item within a valid overlap."""

    def build_bitmask(predicate) -> Column:
        pairs = (
            (col("context")[i], col("item_context")[i])
            for i in range(overlap.reach + overlap.window)
        )
        return sum(
            predicate(doc_hash, item_hash).cast("long") * (1 << i)
            for i, (doc_hash, item_hash) in enumerate(pairs)
        )

    compared = hits.select(
        *DOCUMENT_KEY,
        "position",
        "item_id",
        "item_words",
        build_bitmask(
            lambda doc_hash, item_hash: (doc_hash != _ABSENT) & (item_hash != _ABSENT)
        ).alias("aligned"),
        build_bitmask(
            lambda doc_hash, item_hash: ~doc_hash.isin(_ABSENT, _IGNORED)
            & (doc_hash == item_hash)
        ).alias("equal"),
    )
    aligned, equal = col("aligned"), col("equal")
    is_short_exact_match = (col("item_words") < overlap.window) & (
        bit_count(equal) == col("item_words")
    )
    match_masks = [when(is_short_exact_match, equal).otherwise(0)]
    for shift in range(overlap.reach + 1):
        window_mask = (1 << overlap.window) - 1 << shift
        matches = equal.bitwiseAND(window_mask)
        meets_threshold = bit_count(matches) >= overlap.window - overlap.substitutions
        match_masks.append(
            when(
                (aligned.bitwiseAND(window_mask) == window_mask) & meets_threshold,
                matches,
            ).otherwise(0)
        )
    return compared.withColumn(
        "quoted", reduce(lambda acc, bits: acc.bitwiseOR(bits), match_masks)
    )


def _aggregate_hits_by_document(verified_hits: DataFrame) -> DataFrame:
    """Aggregate matches per document, deduplicating word positions by OR-ing hit bitmasks in 32-word tiles."""
    shifted = verified_hits.withColumn(
        "quoted", expr("shiftleft(quoted, int(position % 32))")
    )
    halves = array(col("quoted").bitwiseAND(0xFFFFFFFF), shiftright("quoted", 32))
    tiles = (
        shifted.select(
            *DOCUMENT_KEY,
            "position",
            "item_id",
            posexplode(halves).alias("half", "bits"),
        )
        .filter("bits != 0")
        .groupBy(*DOCUMENT_KEY, "item_id", expr("position DIV 32 + half").alias("tile"))
        .agg(bit_or("bits").alias("bits"))
    )
    set_bits = F.filter(lit(list(range(32))), lambda bit: bit_get("bits", bit) == 1)
    by_word = (
        tiles.repartition(*DOCUMENT_KEY)
        .withColumn("bit", explode(set_bits))
        .groupBy(*DOCUMENT_KEY, "tile", "bit")
    )
    item_ids = sort_array(collect_set("item_id"))
    matched_words = by_word.agg(F.min("item_id").alias("item_id"))
    return matched_words.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_quoted_words"), item_ids.alias("item_ids")
    )

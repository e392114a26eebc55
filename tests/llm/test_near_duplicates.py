"""Test near-duplicate groups against an exact pairwise comparison, and test SetSketch properties."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    random_words,
    words_of,
)
from tillwatch.llm import jobs, set_sketch
from tillwatch.llm.arrays import lengths_to_bounds
from tillwatch.llm.link_search import LinkSearch
from tillwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)


def components(texts: list[str | None], shingle_size: int) -> list[tuple[int, int]]:
    """Return each text's shingle count and the lowest index in its connected component.

    Compares every pair of texts that share a shingle.
    """
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, text in enumerate(texts):
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    labels = list(range(len(texts)))
    for a, b in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if labels[a] != labels[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 80 * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(len(shingles), label) for shingles, label in zip(shingle_sets, labels)]


def test_components_match_brute_force_with_small_tiles(spark):
    rng = random.Random(1)
    base_words = random_words(rng, 150)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(160):
        changed_positions = set(rng.sample(range(150), rng.randrange(7)))
        texts.append(
            " ".join(
                rng.choice("xy") if i in changed_positions else word
                for i, word in enumerate(base_words)
            )
        )
    # Add a transitive chain with disjoint endpoints, and pairs with Jaccard similarity at and just below 0.8.
    chain_words = random_words(rng, 400)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 105)
    texts += [
        " ".join(chain_words[i : i + 100]) for i in rng.sample(range(0, 300, 10), 30)
    ]
    texts += map(
        " ".join,
        (at_threshold, at_threshold[:84], below_threshold, below_threshold[:84]),
    )
    texts += [
        "Two WORDS",
        "two\n words",
        "\u00c9 b",
        "\u00e9 b",
        "ha " * 50,
        "ha " * 5,
        "ha ha",
    ]
    rows = sort_by_id(mark_near_duplicates(documents(spark, texts), block_nodes=16))
    assert [(row["n_shingles"], row["component_id"]) for row in rows] == components(
        texts, 5
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_pages_sharing_only_a_template_skip_pairwise_comparison(spark, monkeypatch):
    rng, tile_sizes = random.Random(2), []
    template = random_words(rng, 160)
    texts = [" ".join(template + random_words(rng, 30)) for _ in range(1000)]
    texts += [text + " again" for text in texts[:5]]
    original_method = LinkSearch._stray_tiles

    def record_tile_sizes(search, labels):
        tiles = original_method(search, labels)
        tile_sizes.extend(count for _, count in tiles.groupBy("tile").count().collect())
        return tiles

    monkeypatch.setattr(LinkSearch, "_stray_tiles", record_tile_sizes)
    rows = sort_by_id(mark_near_duplicates(documents(spark, texts)))
    assert [row["component_id"] for row in rows] == [*range(1000), *range(5)]
    # Each LSH band has a bucket of about 400 pages. Only the ten with a near-duplicate may appear
    # in a tile, once on each side of the comparison.
    assert max(tile_sizes) <= 20


def test_near_dedup_job_matches_brute_force(spark, sample_dir):
    texts = [row["text"] for row in sort_by_id(jobs.read_corpus(spark, sample_dir))]
    rows = sort_by_id(jobs.near_dedup(spark, sample_dir))
    assert [(row["n_shingles"], row["component_id"]) for row in rows] == components(
        texts, 4
    )


def test_keeps_one_row_per_component(spark):
    docs = documents(
        spark,
        ["a b", "a b", "A b", "c", "c", "", ""],
        ids=[5, 5, None, None, None, 1, 2],
    )
    deduplicated_rows = [
        tuple(row.values()) for row in sort_by_id(drop_near_duplicates(docs))
    ]
    assert deduplicated_rows == [(1, ""), (2, ""), (5, "a b"), (None, "c")]


def test_rejects_lsh_config_with_low_recall():
    with pytest.raises(ValueError, match="miss links"):
        SimilarityConfig(threshold=0.5)


def build_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return set_sketch.sketches(
        np.concatenate(hash_sets),
        lengths_to_bounds([len(hashes) for hashes in hash_sets]),
        200,
    )


def test_merged_sketches_equal_sketch_of_union():
    hashes = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    small, large, union, empty = build_sketches(
        hashes[:3], hashes[2:], hashes, hashes[:0]
    )
    assert (set_sketch.merged(small, large) == union).all() and not empty.any()
    assert (build_sketches(hashes[:3])[0] == small).all()


@pytest.mark.parametrize(
    "shift, similarity, passes", [(0, 1.0, True), (20, 0.8, True), (90, 1 / 3, False)]
)
def test_jaccard_estimate_is_accurate_and_rejects_only_dissimilar_pairs(
    shift, similarity, passes
):
    hashes = np.random.default_rng(shift).integers(
        0, 2**64, (400, 180 + shift), np.uint64
    )
    pair_args = (
        build_sketches(*hashes[:, :180]),
        build_sketches(*hashes[:, shift:]),
        np.full(400, 180),
        np.full(400, 180),
    )
    estimates = set_sketch.estimate_jaccard(*pair_args)
    assert abs(estimates.mean() - similarity) < 0.01 and estimates.std() < 0.04
    assert (set_sketch.may_reach_threshold(0.8, *pair_args) == passes).all()

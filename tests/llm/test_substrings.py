"""Test that substring deduplication removes the same words as a brute-force sliding window scan."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    random_words,
    words_of,
)
from tillwatch.llm import jobs
from tillwatch.llm.substrings import remove_repeats
from tillwatch.llm.suffix_tree import Anchors


def expected_removed_positions(texts: list[str | None], window: int) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


def generate_overlapping_texts() -> list[str | None]:
    rng = random.Random(1)
    passage = random_words(rng, 90)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(250):
        start = rng.choice([0, 0, rng.randrange(70)])
        words = (
            random_words(rng, rng.randrange(30))
            + passage[start:][: rng.randint(8, 45)]
            + random_words(rng, rng.randrange(9))
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words)
        )
    small_vocab_texts = [
        " ".join(random_words(rng, 3000, vocabulary=2)) for _ in range(3)
    ]
    return [
        *texts,
        *small_vocab_texts,
        "la " * 500,
        "do re mi " * 40,
        texts[20],
        " ".join(passage).upper(),
    ]


@pytest.mark.parametrize(
    "window, group_bytes", [(20, 1 << 20), (20, 600), (7, 5000), (1, 1 << 20)]
)
def test_spans_and_texts_match_brute_force(spark, window, group_bytes):
    texts = generate_overlapping_texts()
    rows = sort_by_id(remove_repeats(documents(spark, texts), window, group_bytes))
    for row, text, removed in zip(
        rows, texts, expected_removed_positions(texts, window), strict=True
    ):
        words, spans = words_of(text), row["removed_spans"]
        assert [
            i for span in spans for i in range(span["start"], span["end"])
        ] == sorted(removed)
        assert all(
            previous["end"] < current["start"]
            for previous, current in zip(spans, spans[1:])
        )
        assert words_of(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert removed or row["text"] == text


def test_identical_rows_do_not_match_each_other_and_null_ids_sort_last(spark):
    text = " ".join(random_words(random.Random(2), 25))
    rows = sort_by_id(remove_repeats(documents(spark, [text] * 4, ids=[None, 7, 7, 9])))
    assert [(row["doc_id"], row["n_removed"]) for row in rows] == [
        (7, 0),
        (7, 0),
        (9, 25),
        (None, 25),
    ]


def test_extending_hot_prefixes_reduces_skew():
    rng = random.Random(3)
    phrase = random_words(rng, 18)
    texts = pa.array(
        [
            " ".join(random_words(rng, 20) + phrase + random_words(rng, 20))
            for _ in range(300)
        ]
    )
    anchors, ids = Anchors(texts, 20), np.arange(300)
    prefix_counts = Counter(np.concatenate(anchors.prefixes()).tolist())
    hot_prefixes = np.array(
        sorted(prefix for prefix, count in prefix_counts.items() if count > 20),
        np.uint64,
    )
    max_group_sizes = [
        max(Counter(anchors.leaves(ids, ids, prefixes)[1].tolist()).values())
        for prefixes in (hot_prefixes[:0], hot_prefixes)
    ]
    assert max_group_sizes[0] > 100 and max_group_sizes[1] <= 20


def test_substring_dedup_job_hashes_retained_words(spark, sample_dir):
    texts = [row["text"] for row in sort_by_id(jobs.read_corpus(spark, sample_dir))]
    for row, text, removed in zip(
        sort_by_id(jobs.substring_dedup(spark, sample_dir)),
        texts,
        expected_removed_positions(texts, 20),
    ):
        expected_text = " ".join(
            word for i, word in enumerate(words_of(text)) if i not in removed
        )
        assert (row["n_removed"], row["kept_sha256"]) == (
            len(removed),
            hashlib.sha256(expected_text.encode()).hexdigest(),
        )

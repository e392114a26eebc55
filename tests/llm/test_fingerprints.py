"""Test that parsing is locally consistent and that fingerprint similarity tracks text overlap."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, random_words
from tillwatch.llm.arrays import text_bytes
from tillwatch.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    parse,
    compute_signatures,
)


def parse_phrases(text: str) -> set[tuple[int, int, int]]:
    levels = parse(*text_bytes(pa.array([text])))
    return {
        phrase
        for level in levels
        for phrase in zip(*(field.tolist() for field in level[:3]))
    }


def test_each_level_covers_text_and_at_least_halves_phrase_count():
    for text in (
        " ".join(random_words(random.Random(1), 2000)),
        "a" * 999,
        "ab" * 999,
        "z",
    ):
        phrase_count = len(text)
        for level in parse(*text_bytes(pa.array([text]))):
            assert [*level.starts, len(text)] == [0, *level.ends] and len(
                level.names
            ) <= max(phrase_count // 2, 1)
            phrase_count = len(level.names)
        assert phrase_count == 1


def test_equal_phrase_names_imply_equal_substrings():
    text = " ".join(random_words(random.Random(2), 3000, vocabulary=5))
    substring_by_name = {}
    assert all(
        substring_by_name.setdefault(name, text[start:end]) == text[start:end]
        for name, start, end in parse_phrases(text)
    )


def test_interior_phrases_are_shift_invariant():
    rng = random.Random(3)
    passage = " ".join(random_words(rng, 3000))
    baseline = parse_phrases(passage)
    for offset in (1, 2, 7, 1000):
        embedded = parse_phrases(("qz" * 500)[:offset] + passage + "!")
        shifted = {
            (name, start - offset, end - offset) for name, start, end in embedded
        }
        assert len(baseline - shifted) < 80 < len(baseline) / 100


@pytest.mark.parametrize("piece_symbols", [1, 7, 100])
def test_phrases_are_independent_of_chunk_size(monkeypatch, piece_symbols):
    rng = random.Random(6)
    texts = [
        " ".join(random_words(rng, 300)),
        "".join(rng.choice("ab") * rng.choice([1, 1, 2, 90]) for _ in range(400)),
        "z",
    ]
    expected = [parse_phrases(text) for text in texts]
    monkeypatch.setattr("tillwatch.llm.fingerprints.PIECE_SYMBOLS", piece_symbols)
    assert [parse_phrases(text) for text in texts] == expected


def test_parse_peak_memory_is_under_20x_input_size():
    data, bounds = text_bytes(
        pa.array([" ".join(random_words(random.Random(7), 1000) * 600)])
    )
    tracemalloc.start()
    assert sum(level.is_root.sum() for level in parse(data, bounds)) == 1
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * len(data)


def test_similarity_tracks_text_overlap(spark):
    rng = random.Random(4)
    words = random_words(rng, 2000)
    variants = [
        " ".join(random_words(rng, 2000 - n_shared) + words[:n_shared])
        for n_shared in (2000, 1900, 1000, 0)
    ]
    base_fingerprint = fingerprint(lit(" ".join(words)))
    rows = sort_by_id(
        documents(spark, variants).withColumn(
            "near", fingerprint_similarity(fingerprint(col("text")), base_fingerprint)
        )
    )
    full_overlap, high_overlap, half_overlap, no_overlap = (row["near"] for row in rows)
    assert (
        full_overlap == 1
        and high_overlap > 0.75
        and 0.2 < half_overlap < 0.55
        and no_overlap < 0.15
    )


def test_fingerprints_match_only_for_equal_texts_regardless_of_adjacent_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "aa",
        "aaa",
        "ab",
        "ba",
        "x" * 700_000,
        "x" * 700_001,
    ] * 3
    rows = (
        documents(spark, texts)
        .select(coalesce("text", lit("")), fingerprint(col("text")))
        .collect()
    )
    assert (
        len(set(rows))
        == len({text for text, _ in rows})
        == len({value for _, value in rows})
    )


def test_signatures_locate_a_shared_passage(spark):
    rng = random.Random(5)
    passage = " ".join(random_words(rng, 400))
    texts = [None, "", passage, "Preface. " + passage]
    signatures_df = compute_signatures(documents(spark, texts))
    stats_df = signatures_df.groupBy("name").agg(
        count("*").alias("holders"), F.max("start") - F.min("start")
    )
    shared_signatures = stats_df.filter("holders = 2").collect()
    assert len(shared_signatures) > 10 and {row[2] for row in shared_signatures} == {
        len("Preface. ")
    }

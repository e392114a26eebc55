"""Test decontamination against a brute-force comparison of all n-gram windows."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, random_words
from tillwatch.llm import decontamination, jobs
from tillwatch.llm.decontamination import OverlapConfig, mark_contaminated


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def quoted(text: str | None, items: list[str | None]) -> tuple[int, list[int]]:
    words = re.findall(r"\w+", (text or "").lower())
    item_id_by_position = {}
    for item_id, item_words in enumerate(
        re.findall(r"\w+", (item or "").lower()) for item in items
    ):
        window_size, min_matches = (
            (13, 11)
            if len(item_words) >= 13
            else (len(item_words), max(len(item_words), 8))
        )
        for doc_start in range(len(words) - window_size + 1):
            for item_start in range(len(item_words) - window_size + 1):
                matched_positions = {
                    doc_start + k
                    for k in range(window_size)
                    if words[doc_start + k] == item_words[item_start + k]
                }
                if len(matched_positions) >= min_matches:
                    item_id_by_position = (
                        dict.fromkeys(matched_positions, item_id) | item_id_by_position
                    )
    return len(item_id_by_position), sorted(set(item_id_by_position.values()))


@pytest.mark.parametrize("filter_words", [1 << 22, 1])
def test_overlaps_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    items, texts = [
        random_words(rng, size) for size in (7, 8, 12, 13, 14, 25, 70)
    ], list(EDGE_CASE_TEXTS)
    for _ in range(200):
        item, noise_rate = rng.choice(items), rng.choice([0, 0.1, 0.25])
        word_variants = (
            rng.choice([word, word.upper(), f"\u201c{word}\u201d,"])
            for word in item[rng.choice([0, 0, 2]) :]
        )
        quote = [word if rng.random() > noise_rate else "zz" for word in word_variants]
        texts.append(
            " ".join(
                random_words(rng, rng.choice([0, 31]))
                + quote
                + random_words(rng, rng.randrange(3))
            )
        )
    texts += [
        " ".join(items[5][:12]),
        " ".join(items[5][13:]),
        " ".join(items[3] + items[4]),
    ]
    item_texts = [*map(" ".join, items), None, ""]
    rows = sort_by_id(
        mark_contaminated(documents(spark, texts), benchmark(spark, item_texts))
    )
    assert [(row["n_quoted_words"], row["item_ids"]) for row in rows] == [
        quoted(text, item_texts) for text in texts
    ]
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in rows)
    assert 50 < sum(row["contaminated"] for row in rows) < 170


@pytest.mark.parametrize(
    ("max_passages", "filter_words"),
    [(64, 1 << 22), (2, 1 << 22), (0, 1 << 22), (2, 1)],
)
def test_templated_item_overlaps_match_brute_force_regardless_of_hot_seeds(
    spark, monkeypatch, max_passages, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_PASSAGES", max_passages)
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(3)
    templates = [random_words(rng, size) for size in (6, 10, 16)]
    items = [
        random_words(rng, rng.choice([0, 2])) + template + random_words(rng, suffix_len)
        for template in templates
        for suffix_len in (0, 2, 2, 3, 9)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(150):
        noise_rate = rng.choice([0, 0.1, 0.2])
        quote = [
            word if rng.random() > noise_rate else "zz"
            for word in rng.choice(items + templates)
        ]
        texts.append(
            " ".join(
                random_words(rng, rng.choice([0, 1, 29]))
                + quote
                + random_words(rng, rng.randrange(3))
            )
        )
    item_texts = [*map(" ".join, items)]
    rows = sort_by_id(
        mark_contaminated(documents(spark, texts), benchmark(spark, item_texts))
    )
    assert [(row["n_quoted_words"], row["item_ids"]) for row in rows] == [
        quoted(text, item_texts) for text in texts
    ]
    assert 40 < sum(row["contaminated"] for row in rows) < 130


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    rng = random.Random(4)
    original_verify = decontamination._verified
    candidate_counts = []
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda hits, overlap: candidate_counts.append(hits.count())
        or original_verify(hits, overlap),
    )
    template = random_words(rng, 9)
    items, texts = (
        [" ".join(template + random_words(rng, 12)) for _ in range(500)]
        for _ in range(2)
    )
    flagged_df = mark_contaminated(
        documents(spark, [*texts, items[7]]), benchmark(spark, items)
    )
    assert flagged_df.filter("contaminated").select(
        "doc_id", "n_quoted_words", "item_ids"
    ).collect() == [(500, 21, [7])]
    assert candidate_counts[0] < 10 * len(texts)


def test_items_with_null_id_match_and_empty_benchmark_flags_nothing(spark):
    text = " ".join(random_words(random.Random(2), 20))
    docs = documents(spark, [text, text], ids=[1, 1])
    flagged_df = mark_contaminated(docs, benchmark(spark, [text], [None]))
    assert (
        flagged_df.select("contaminated", "n_quoted_words", "item_ids").collect()
        == [(True, 20, [])] * 2
    )
    assert (
        mark_contaminated(docs, benchmark(spark, [])).filter("contaminated").isEmpty()
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("111111",))


def test_job_flags_only_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in jobs.read_corpus(spark, sample_dir, "benchmark").collect()
    ]
    texts = [
        normalize(row["text"])
        for row in sort_by_id(jobs.read_corpus(spark, sample_dir))
    ]
    flags = [
        row["contaminated"]
        for row in sort_by_id(jobs.benchmark_overlap(spark, sample_dir))
    ]
    assert flags == [any(item in text for item in items) for text in texts] and any(
        flags
    )
